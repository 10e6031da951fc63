"""Benchmark decontamination by a prefix-filtered containment join.

Benchmark items are cut into windows of consecutive words.  A document holds a
window only if it holds the window's rarest word, so that word alone joins the
two: windows are indexed by it, and documents look up their words.  A match is
kept if the window fits into the document at that place (position and length)
and every word agrees.

The index covers the benchmark, not the corpus.  It is built and shipped in
blocks of bounded size, each of which scans the documents, so a larger
benchmark takes more steps and not more memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import text_bytes

#: Bytes to words: capitals become small, all but letters, digits and non-ASCII becomes space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

WINDOW = 10

#: Benchmark text shipped to the executors at once.
BLOCK_BYTES = 16 << 20

FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"
KIND = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def windows_of(items: list[tuple[str | None, bytes]], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every window with the items it comes from; an item shorter than a window is one itself."""
    found = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            found[tuple(words[i : i + window])].update([] if item is None else [item])
    return found


def word_counts(documents: DataFrame, wanted: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How many documents hold each wanted word, over all documents."""

    def count(batches):
        total: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch.column(0):
                total.update(wanted.intersection(words_of(t.as_py())))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(total.keys(), pa.binary()), "n": pa.array(total.values(), pa.int64())}
        )

    counts = documents.select(text_bytes(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(w): n for w, n in counts.groupBy("word").agg(F.sum("n")).collect()}


def _scan(text: Column, windows: dict[tuple[bytes, ...], set[str]], counts: dict[bytes, int]) -> Column:
    index = defaultdict(list)
    for words, items in windows.items():
        at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i]))
        if counts.get(words[at]):
            index[words[at]].append((at, list(words), sorted(items)))
    index = dict(index)

    def search(text: bytes) -> tuple:
        words = words_of(text)
        spans, items = [], set()
        present = index.keys() & set(words)
        for place in [i for i, w in enumerate(words) if w in present] if present else []:
            for at, window, sources in index[words[place]]:
                start = place - at
                if start >= 0 and words[start : start + len(window)] == window:
                    spans.append({"start": start, "end": start + len(window)})
                    items.update(sources)
        return len(words), spans, sorted(items)

    @F.arrow_udf(FOUND)
    def apply(texts: pa.Array) -> pa.Array:
        columns = zip(*[search(t.as_py()) for t in texts]) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, KIND)], fields=list(KIND))

    return apply(text)


def covered(spans: Column) -> Column:
    """Number of words in at least one span."""
    return F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["to"], x["end"]).alias("to"),
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["to"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
    text: str = "text", item: str = "item_id", into: str = "leaks",
) -> DataFrame:
    """Every document with a struct ``into``: its number of words, the spans of
    words that a benchmark window covers, how many words those are (``n_hit``)
    and the ids of the items they come from.

    NULL texts have no words and hold nothing.  Windows of an item without id
    count as hits but name no item.  Items with equal text are all named.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), text_bytes(text).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, parts, out = -(-size // block_bytes) or 1, [], documents
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = windows_of([(r["item"], bytes(r["text"])) for r in rows], window)
        counts = word_counts(documents, {w for words in windows for w in words}, text)
        parts.append(f"__leaks_{block}")
        out = out.withColumn(parts[-1], _scan(text_bytes(text), windows, counts))
    spans = F.flatten(F.array(*[F.col(p)["spans"] for p in parts]))
    named = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
    result = F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), covered(spans).cast("bigint").alias("n_hit"),
        spans.alias("spans"), named.alias("items"),
    )
    return out.withColumn(into, result).drop(*parts)
