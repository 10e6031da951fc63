"""Language model scoring with a probabilistic suffix tree.

The tree's nodes are contexts: the last bytes of a text, of varying length.
A context of more than ``SHORT`` bytes is kept if it is common enough and its
next-byte distribution, or that of a longer context, departs from that of the
next shorter one.  Every distribution is smoothed with the shorter context's.  A
text is scored byte by byte, each from the longest context kept that ends there.

N-grams and words are counted over all training documents.  The least count of a
context is fixed, so the tree grows with the corpus and stays a table: a row for
every n-gram of the scored and the training texts.  An n-gram reaches no further
back than its contexts are common.  Counts travel packed, those of n-grams with the
same ``SHORT`` bytes of context together.  The commonest n-grams and words are
shipped, the others meet their scores and counts in a join.

Texts are read as words, A-Z made small, joined by one space, and an end mark.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import slices, text_bytes

DEPTH = 6
END = b"\n"

#: Longest context that is always kept.  N-grams that share one are scored by one task.
SHORT = 3

#: Fewest times a context is found; fewer could hardly reach ``LEAST_DIVERGENCE``.
LEAST_COUNT = 5

#: Times a string is found from which n-grams reach back over it.
COMMON_COUNT = 100

#: Evidence (nats) against the shorter context's distribution that keeps a context.
LEAST_DIVERGENCE = 20.0

#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 8.0

#: Commonest words whose counts are shipped, and commonest n-grams whose scores are.
COMMON_WORDS = 65_536
COMMON_GRAMS = 3 << 20

#: Distinct words, and n-grams, that a counting task gathers before it hands them on.
GATHERED_WORDS = 500_000
GATHERED_GRAMS = 1_600_000

#: Bytes of text whose n-grams are worked out at once, and n-grams counted at once.
BLOCK = 1 << 17
COUNTED = 1 << 20

#: Rows handed on at once.
ROWS = 1 << 16

#: Groups that n-grams are dealt into by their last ``SHORT`` bytes of context.
GROUPS = 4096

#: Bits and factor of the hash by which a task looks common contexts and n-grams up, and
#: of a second one for n-grams that find their slot taken.
SLOTS = ((22, 0x9E3779B97F4A7C15), (21, 0xC2B2AE3D27D4EB4F))
SLOT_BITS = SLOTS[0][0]


def read(text: bytes) -> tuple[list[bytes], bytes]:
    words = text.lower().split()
    return words, b" ".join(words) + END


def word_numbers(lines: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of lines, their ends among them, each with the space after it, and
    for every word in turn its place among these and its line."""
    data = b"".join([line[:-1] + b" " + END + b" " if len(line) > 1 else END + b" " for line in lines])
    stops = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    offsets = np.concatenate(([0], stops))
    words = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    number = words.indices.to_numpy()
    ends = number == words.dictionary.index(pa.scalar(END + b" ", pa.large_binary())).as_py()
    return words.dictionary, number, np.cumsum(ends) - ends


def _slot(codes: np.ndarray, table: int = 0) -> np.ndarray:
    bits, factor = SLOTS[table]
    return ((codes.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - bits)).view(np.int64)


def _last(codes: np.ndarray, size: int) -> np.ndarray:
    return codes & ((np.int64(1) << 8 * size) - 1)


def grams(texts: list[bytes], common: np.ndarray | None = None) -> np.ndarray:
    """Every byte with the bytes before it, packed into one number, whose highest byte
    tells how many those are: ``SHORT`` + 1, or with ``common``, ``SHORT`` at least,
    ``DEPTH`` at most, and as many as make up common strings.  ``common`` tells by slot
    which strings of ``SHORT`` + 1 and of ``SHORT`` + 2 bytes are.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    size, starts = len(joined), np.cumsum([0, *map(len, texts)])[:-1]
    # Read backwards, a byte and those before it are a number already.
    data = np.zeros(size + 8, np.uint8)
    data[:size] = joined[::-1]
    data[data == END[0]] = 0
    code = _last(np.ndarray(size, "<i8", data, size - 1, (-1,)), DEPTH + 1)
    for back in range(DEPTH):
        at = starts + back
        at = at[at < size]
        code[at] = _last(code[at], back + 1)
    if common is None:
        return _last(code, SHORT + 2) | np.int64(SHORT + 1) << 56

    def one_back(found: np.ndarray, row: int) -> np.ndarray:
        moved = np.concatenate((found[:1], found[:-1]))
        moved[starts] = common[row][0]
        return moved

    going = one_back(common[0][_slot(_last(code, SHORT + 1))], 0)
    further = common[1][_slot(_last(code, SHORT + 2))]
    reach = going.astype(np.uint8)
    for _ in range(DEPTH - SHORT - 1):
        further = one_back(further, 1)
        going &= further
        reach += going
    sizes = np.arange(SHORT, DEPTH + 1, dtype=np.int64)
    return code & ((np.int64(1) << 8 * (sizes + 1)) - 1)[reach] | (sizes << 56)[reach]


def _summed(codes: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct codes in order, and the sums of their counts."""
    if not len(codes):
        return codes, *counts
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[first], *(np.add.reduceat(c[order], first) for c in counts)


class _Gathered:
    """N-grams in order with their counts in the ``learned`` and in the ``scored`` texts."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size, self.most = 0, 2 * GATHERED_GRAMS

    def add(self, code: np.ndarray, n: np.ndarray, uses: np.ndarray) -> None:
        self.parts.append((code, n, uses))
        self.size += len(code)
        if self.size > self.most:
            self.most = max(2 * GATHERED_GRAMS, 2 * len(self.sums()[0]))

    def sums(self) -> tuple[np.ndarray, ...]:
        if len(self.parts) != 1:
            columns = [np.concatenate(c) for c in zip(*self.parts)] or [np.zeros(0, np.int64)] * 3
            self.parts.clear()
            self.parts.append(_summed(*columns))
            self.size = len(self.parts[0][0])
        return self.parts[0]


class _Words:
    """Words with their counts."""

    def __init__(self) -> None:
        self.parts: list[pa.Table] = []
        self.size, self.most = 0, 2 * GATHERED_WORDS

    def add(self, word: pa.Array, n: np.ndarray | pa.Array) -> None:
        self.parts.append(pa.table({"word": word.cast(pa.binary()), "n": n}))
        self.size += len(word)
        if self.size > self.most:
            self.most = max(2 * GATHERED_WORDS, 2 * len(self.sums()))

    def sums(self) -> pa.Table:
        none = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        whole = pa.concat_tables([none, *self.parts]).group_by("word", use_threads=False).aggregate([("n", "sum")])
        self.parts = [whole.select(["word", "n_sum"]).rename_columns(["word", "n"]).combine_chunks()]
        self.size = len(whole)
        return self.parts[0]

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for part in self.sums().to_batches():
            yield from _batches(schema, len(part), word=part["word"], n=part["n"])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of ascending codes and of counts, as bytes that compress well: steps from
    code to code, and all lowest bytes first."""
    code, *counts = columns
    table = np.stack([np.diff(code, prepend=0), *counts])
    return table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _unpacked(data: bytes, columns: int = 3) -> tuple[np.ndarray, ...]:
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, -1)
    code, *counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
    return np.cumsum(code), *counts


def _batches(schema: pa.Schema, size: int, **columns: list | np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows in batches; a column that is not given is NULL."""
    whole = pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)
    for a in range(0, size, ROWS):
        yield whole.slice(a, ROWS)


def corpus_counts(texts: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """(part, word, n, grams): how often words and n-grams occur in the ``learned`` and in the
    ``scored`` ones of the texts, in parts to be added up, dealt out by ``part``.  A row has a
    word or packed n-grams.  With ``common`` contexts, no words are counted."""
    packed = None if common is None else np.packbits(common)
    schema = pa.schema([("part", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("grams", pa.binary())])

    def gram_rows(code: np.ndarray, *counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        group = (_slot(_last(code >> 8, SHORT)) % GROUPS).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        columns, group = [c[order] for c in (code, *counts)], group[order]
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(code)]
        for i in range(0, len(cuts) - 1, 256):
            own = cuts[i : i + 257]
            blobs = [_packed(*(c[a:b] for c in columns)) for a, b in zip(own, own[1:])]
            yield from _batches(schema, len(blobs), part=group[own[:-1]], grams=blobs)

    def count(batches):
        table = None if packed is None else np.unpackbits(packed).view(bool).reshape(2, -1)
        words, gathered = _Words(), _Gathered()
        lines, codes, size, ready = defaultdict(list), defaultdict(list), Counter(), Counter()

        def tally(kind: tuple[bool, bool]) -> None:
            learned, scored = kind
            code, n = np.unique(np.concatenate(codes.pop(kind)), return_counts=True)
            ready[kind] = 0
            gathered.add(code, n * learned, n * scored)

        def take(kind: tuple[bool, bool]) -> None:
            own = lines.pop(kind)
            size[kind] = 0
            if table is None:
                told, number, _ = word_numbers(own)
                words.add(told, np.bincount(number))
            codes[kind].append(grams(own, table))
            ready[kind] += len(codes[kind][-1])
            if ready[kind] > COUNTED:
                tally(kind)

        for batch in batches:
            for t, *kind in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kind, line = tuple(kind), read(t.as_py())[1]
                lines[kind].append(line)
                size[kind] += len(line)
                if size[kind] > BLOCK:
                    take(kind)
                    if gathered.size > 2 * GATHERED_GRAMS:
                        yield from gram_rows(*gathered.sums())
                        gathered = _Gathered()
                    if words.size > 2 * GATHERED_WORDS:
                        yield from words.rows(schema)
                        words = _Words()
        for kind in list(lines):
            take(kind)
        for kind in list(codes):
            tally(kind)
        yield from gram_rows(*gathered.sums())
        yield from words.rows(schema)
        # The Python worker is used again, and others need the memory meanwhile.
        del gathered, lines, codes, words
        pa.default_memory_pool().release_unused()

    counted = texts.select("text", "learned", "scored").mapInArrow(count, "part bigint, word binary, n bigint, grams binary")
    return counted.repartition(F.coalesce("part", F.xxhash64("word")))


def training_counts(texts: DataFrame) -> DataFrame:
    """(word, gram, slot, n): how often every word and every n-gram with ``SHORT`` bytes of
    context occurs, and the slots of all strings of ``SHORT`` + 1 and of ``SHORT`` + 2 bytes
    found ``COMMON_COUNT`` times.  Each row has one of the three."""
    schema = pa.schema([("word", pa.binary()), ("gram", pa.int64()), ("slot", pa.int64()), ("n", pa.int64())])

    def add_up(batches):
        words, gathered = _Words(), _Gathered()
        for batch in batches:
            _, word, n, packed = batch.columns
            words.add(word.drop_null(), n.drop_null())
            for data in packed.drop_null().to_numpy(zero_copy_only=False):
                gathered.add(*_unpacked(data))
        yield from words.rows(schema)
        code, n, _ = gathered.sums()
        short, short_n = _summed(_last(code, SHORT + 1), n)
        yield from _batches(schema, len(short), gram=short, n=short_n)
        for row, strings in enumerate((_last(code >> 8, SHORT + 1), _last(code, SHORT + 2))):
            string, times = _summed(strings, n)
            slot = np.unique(_slot(string[times >= COMMON_COUNT])) + (row << SLOT_BITS)
            yield from _batches(schema, len(slot), slot=slot)

    return corpus_counts(texts).mapInArrow(add_up, "word binary, gram bigint, slot bigint, n bigint")


def common_contexts(counts: DataFrame) -> np.ndarray:
    """By slot, whether a string of ``SHORT`` + 1, and of ``SHORT`` + 2 bytes is common."""
    table = np.zeros(2 << SLOT_BITS, bool)
    table[counts.where(F.col("slot").isNotNull()).select("slot").distinct().toArrow()["slot"].to_numpy()] = True
    return table.reshape(2, -1)


def _found(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """How often each of the ``wanted`` codes is found."""
    known, n = table
    if not len(known):
        return np.zeros(len(wanted))
    at = np.searchsorted(known, wanted).clip(max=len(known) - 1)
    return np.where(known[at] == wanted, n[at], 0)


def short_contexts(code: np.ndarray, n: np.ndarray) -> list[tuple]:
    """Counts of contexts of 0, 1, ... ``SHORT`` bytes and of the n-grams that they begin,
    from the training n-grams with ``SHORT`` bytes of context."""
    return [(_summed(_last(code >> 8, size), n), _summed(_last(code, size + 1), n)) for size in range(SHORT + 1)]


def gram_scores(code: np.ndarray, n: np.ndarray, short: list[tuple]) -> np.ndarray:
    """log10 probability of the last byte of each distinct n-gram, found ``n`` times in training.

    All n-grams that share their last ``SHORT`` bytes of context must be there.
    ``short`` holds the counts of shorter contexts.
    """
    p = (_found(short[0][1], _last(code, 1)) + 1) / (short[0][1][1].sum() + 256)
    for length in range(1, SHORT + 1):
        total, own = _found(short[length][0], _last(code >> 8, length)), _found(short[length][1], _last(code, length + 1))
        p = np.where(total >= LEAST_COUNT, (own + SMOOTHING * p) / (total + SMOOTHING), p)
    score, levels = p.copy(), []
    for length in range(SHORT + 1, DEPTH + 1):
        rows = np.flatnonzero(code >> 56 >= length)
        times, above = n[rows], p[rows]
        context = np.unique(_last(code[rows] >> 8, length), return_inverse=True)[1]
        gram = np.unique(_last(code[rows], length + 1), return_inverse=True)[1]
        total, own = np.bincount(context, times), np.bincount(gram, times)[gram]
        told = np.bincount(context, times * np.log(np.where(times > 0, own / np.maximum(total[context], 1) / above, 1)))
        p = p.copy()
        p[rows] = np.where(total[context] >= LEAST_COUNT, (own + SMOOTHING * above) / (total[context] + SMOOTHING), above)
        levels.append((rows, context, (total >= LEAST_COUNT) & (told >= LEAST_DIVERGENCE), p))
    scored = np.zeros(len(code), bool)
    for rows, context, kept, p in reversed(levels):
        here = (kept | (np.bincount(context, scored[rows]) > 0))[context]
        score[rows] = np.where(here & ~scored[rows], p[rows], score[rows])
        scored[rows] |= here
    return np.log10(score)


def score_grams(texts: DataFrame, counts: DataFrame, common: np.ndarray) -> DataFrame:
    """(gram, uses, score): every n-gram of the texts, how often the ``scored`` ones use it
    and its log10 probability by the ``learned`` ones."""
    table = counts.where(F.col("gram").isNotNull()).select("gram", "n").toArrow()
    short = short_contexts(table["gram"].to_numpy(), table["n"].to_numpy())
    schema = pa.schema([("gram", pa.int64()), ("uses", pa.int64()), ("score", pa.float64())])

    def score(batches):
        gathered = _Gathered()
        for batch in batches:
            for packed in batch.column(3):
                gathered.add(*_unpacked(packed.as_py()))
        code, n, uses = gathered.sums()
        yield from _batches(schema, len(code), gram=code, uses=uses, score=gram_scores(code, n, short))

    return corpus_counts(texts, common).where(F.col("part").isNotNull()).mapInArrow(score, "gram bigint, uses bigint, score double")


def common_grams(scored: DataFrame, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The commonest n-grams, ``most`` at the most, and their scores, for each table of slots.
    Of those that share a slot, the commonest has it, and the others try the next table."""
    step = F.floor(8 * F.log2("uses"))
    left, least = most, None
    for r in sorted(scored.where("uses > 0").groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        least = r["step"]
    if least is None:
        return [(np.zeros(0, np.int64), np.zeros(0, np.float32))] * len(SLOTS)
    table = scored.where((F.col("uses") > 0) & (step >= least)).select("gram", "uses", F.col("score").cast("float")).toArrow()
    order = np.argsort(-table["uses"].to_numpy())
    code, score = table["gram"].to_numpy()[order], table["score"].to_numpy()[order]
    placed = []
    for i in range(len(SLOTS)):
        first = np.unique(_slot(code, i), return_index=True)[1]
        placed.append((code[first], score[first]))
        code, score = np.delete(code, first), np.delete(score, first)
    return placed


def score_texts(
    documents: DataFrame, training: DataFrame | Column, common_words: int = COMMON_WORDS,
    most_grams: int = COMMON_GRAMS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every document with a tree and a word table learned from ``training``: other
    documents, or a condition that picks some of ``documents``, which are then read once.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies) and ``score`` (by the suffix tree).  A NULL text is an empty one.
    Repeated rows are scored one by one.
    """
    if isinstance(training, Column):
        texts = documents.select(text_bytes(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    else:
        texts = documents.select(text_bytes(text).alias("text"), F.lit(False).alias("learned"), F.lit(True).alias("scored")).unionAll(
            training.select(text_bytes(text), F.lit(True), F.lit(False))
        )
    counts = training_counts(texts.where("learned")).checkpoint()
    vocabulary = counts.where(F.col("word").isNotNull()).select("word", F.col("n").alias("seen"))
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    contexts = common_contexts(counts)
    scored = score_grams(texts, counts, contexts).checkpoint()
    shipped = common_grams(scored, most_grams)
    common = {bytes(w): n for w, n in vocabulary.orderBy(F.desc("seen"), "word").limit(common_words).collect()}
    logs = {w: float(np.log10(n + 1)) for w, n in common.items()}
    names = ["row", "key", "word", "gram", "times", "known", "told", "score"]

    def record(row, key, word, gram, times, known, told, score) -> pa.RecordBatch:
        columns = zip((row, key, word, gram, times, known, told, score), (
            pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))
        return pa.RecordBatch.from_arrays([c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in columns], names)

    def score(batches):
        tables = []
        for (bits, _), (code, cost) in zip(SLOTS, shipped):
            codes, costs = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            slot = _slot(code, len(tables))
            codes[slot], costs[slot] = code, cost
            tables.append((codes, costs))
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2), BLOCK):
                part = batch.slice(at, len(texts))
                at += len(texts)
                rows, lines = part.column(0).to_numpy(), [read(t.as_py())[1] for t in texts]
                words, number, line = word_numbers(lines)
                words = words.to_numpy(zero_copy_only=False)
                log = np.array([logs.get(w, np.nan) for w in words])[number]
                common = ~np.isnan(log)
                sizes, known = np.bincount(line, minlength=len(rows)), np.bincount(line, common, len(rows)).astype(np.int64)
                told = np.bincount(line, np.where(common, log, 0), len(rows))
                code = grams(lines, contexts)
                by_text = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
                own, rest = np.zeros(len(code), np.float32), slice(None)
                for i, (codes, costs) in enumerate(tables):
                    wanted = code[rest]
                    slot = _slot(wanted, i)
                    found = codes[slot] == wanted
                    own[rest] = np.where(found, costs[slot], 0)
                    rest = np.flatnonzero(~found) if i == 0 else rest[~found]
                # A document's own row carries a word that cannot occur, spread over all partitions.
                none = [None] * len(rows)
                yield record(rows, part.column(1), [b" %d" % r for r in rows], none, sizes, known, told, np.bincount(by_text, own, len(rows)))
                pair, times = np.unique(line[~common] * len(words) + number[~common], return_counts=True)
                if len(pair):
                    none = pa.nulls(len(pair))
                    yield record(rows[pair // len(words)], none, words[pair % len(words)], none, times, none, none, none)
                for b in range(0, len(rest), ROWS):
                    some = rest[b : b + ROWS]
                    none = pa.nulls(len(some))
                    yield record(rows[by_text[some]], none, none, code[some], np.ones(len(some), np.int64), none, none, none)

    told = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"), text_bytes(text).alias("text")
    ).mapInArrow(score, "row bigint, key bigint, word binary, gram bigint, times bigint, known bigint, told double, score double")
    model = vocabulary.select(F.lit(None).cast("bigint").alias("__gram"), F.col("word").alias("__word"), "seen", F.lit(None).cast("double").alias("cost"))
    model = model.unionAll(scored.where("uses > 0").select("gram", F.lit(None).cast("binary"), F.lit(None).cast("bigint"), "score"))
    own, gram = F.col("known").isNotNull(), F.col("gram").isNotNull()
    rare = ~own & ~gram
    met = told.join(model.hint("shuffle_hash"), F.col("gram").eqNullSafe(F.col("__gram")) & F.col("word").eqNullSafe(F.col("__word")), "left").groupBy("row").agg(
        F.max("key").alias(key),
        F.max(F.when(own, F.col("times"))).alias("n_tokens"),
        F.sum(F.when(rare & F.col("seen").isNotNull(), F.col("times")).otherwise(F.coalesce("known", F.lit(0)))).alias("n_known"),
        F.sum(F.when(rare, F.col("times") * F.log10(F.coalesce("seen", F.lit(0)) + 1)).otherwise(F.col("told"))).alias("told"),
        F.sum(F.when(gram, F.col("cost")).otherwise(F.col("score"))).alias("score"),
    )
    floor = float(np.log10(tokens + distinct + 1))
    return met.select(
        key, "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("told") - F.col("n_tokens") * F.lit(floor)).alias("base_score"), "score",
    )
