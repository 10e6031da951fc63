"""Removal of repeated passages by de Bruijn compaction.

Every run of ``window`` words is a path of word k-mers, the edges of a de
Bruijn graph.  A window goes by its smallest edge, so equal windows meet at the
same edge wherever they stand, and neighbouring windows mostly share it: they
travel as one stretch of path instead of one by one.

Stretches are joined on their edge in Spark, each edge's in document order.  A
window that was there before is a repeat, and consecutive repeats whose sources
are consecutive too, a path without a branch, compact into one span with the
place it was first seen.  The spans then return to their documents.

Windows are compared by a 64-bit edge and 48 more bits of their own.  Repeats
within one batch of documents are settled before anything is shuffled, so a
passage in a third of all documents costs a row a batch, not a row a document.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import slices, text_bytes

WINDOW = 20
EDGE = 8

#: Text whose windows are worked out at once.
BLOCK = 4 << 20

#: Bytes of a window's own hash that travel with it.
MARK = 6

MULTIPLIER = 0x9E3779B97F4A7C15
NO_KEY = -(1 << 63)

STRETCH = "edge bigint, doc bigint, body bigint, start int, n int, path binary"
SPAN = "doc bigint, body bigint, start int, n int, source bigint, source_start int"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Hashes:
    """Hashes of any run of words in a list, from sums over its bytes."""

    def __init__(self, words: list[bytes]) -> None:
        data = np.frombuffer(b" ".join(words), np.uint8)
        table = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
        inverse = pow(MULTIPLIER, -1, 1 << 64)
        powers = np.full(len(data) + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * powers[:-1], dtype=np.uint64)])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        back = np.full(len(data) + 1, inverse, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)[self.starts]

    def runs(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from every word on that has as many."""
        if len(self.starts) < n:
            return np.zeros(0, np.uint64)
        last = len(self.starts) - n + 1
        return _mixed((self.sums[self.ends[n - 1 :]] - self.sums[self.starts[:last]]) * self.back[:last])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _cuts(*columns: np.ndarray, follow: tuple[np.ndarray, ...] = ()) -> np.ndarray:
    """First place of every run in which ``columns`` stay and ``follow`` count up by one."""
    if not len(columns[0]):
        return np.zeros(0, int)
    new = np.zeros(len(columns[0]) - 1, bool)
    for c in columns:
        new |= c[1:] != c[:-1]
    for c in follow:
        new |= c[1:] != c[:-1] + 1
    return np.flatnonzero(np.append(True, new))


def _stretches(texts: pa.Array, doc: np.ndarray, body: np.ndarray, window: int, edge: int) -> list[pa.Array]:
    """Stretches of path of some documents.  Windows that stand earlier in these very
    documents come without a path: they are repeats already."""
    words = [t.as_py().split() for t in texts]
    count = np.fromiter(map(len, words), np.int64, len(words))
    hashes = _Hashes(list(chain.from_iterable(words)))
    per_text = np.maximum(count - window + 1, 0)
    row = np.repeat(np.arange(len(words)), per_text)
    start = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = start + np.repeat(np.cumsum(count) - count, per_text)
    own = hashes.runs(window)[at]
    least = _smallest(hashes.runs(edge), window - edge + 1)[at] if len(at) else own
    order = np.argsort(own, kind="stable")
    first = _cuts(own[order])
    origin = np.empty(len(own), np.int64)
    origin[order] = np.repeat(order[first], np.diff(np.append(first, len(own))))
    known = (doc[row] > doc[row[origin]]) | ((doc[row] == doc[row[origin]]) & (start > start[origin]))
    cut = _cuts(row, least, known, follow=(start,))
    size = np.diff(np.append(cut, len(own)))
    marks = np.ascontiguousarray(own[~known]).view(np.uint8).reshape(-1, 8)[:, :MARK].tobytes()
    ends = np.cumsum(np.where(known[cut], 0, size)) * MARK
    path = pa.BinaryArray.from_buffers(
        pa.binary(), len(cut), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(marks)]
    )
    return [
        pa.array(least[cut].view(np.int64)), pa.array(doc[row[cut]]), pa.array(body[row[cut]]),
        pa.array(start[cut].astype(np.int32)), pa.array(size.astype(np.int32)), path,
    ]


def _find(batches):
    """Spans of repeats from stretches sorted by edge, document and start.  Of the edge
    at hand, the first place of every window is held over to the next batch."""
    names = [c.split()[0] for c in SPAN.split(", ")]
    held_edge, held = None, None
    for batch in batches:
        edge, doc, body, start, size = (np.asarray(c) for c in batch.columns[:5])
        path = batch.column(5)
        if not len(edge):
            continue
        offsets = np.frombuffer(path.buffers()[1], np.int32)[path.offset : path.offset + len(path) + 1]
        marks = np.frombuffer(path.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(-1, MARK)
        settled = offsets[1:] == offsets[:-1]
        if settled.any():
            empty = pa.nulls(int(settled.sum()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[settled]) for c in (doc, body, start, size)), empty.cast(pa.int64()), empty.cast(pa.int32())],
                names,
            )
        live = np.flatnonzero(~settled)
        row = np.repeat(live, size[live])
        own = np.zeros((len(marks), 8), np.uint8)
        own[:, :MARK] = marks
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size[live]) - size[live], size[live])
        key, e, d = own.view(np.uint64).ravel(), edge[row], doc[row]
        old = 0
        if held is not None and held_edge == edge[0]:
            old = len(held[0])
            key, d, place = (np.concatenate(x) for x in zip(held, (key, d, place)))
            e = np.concatenate([np.full(old, held_edge), e])
        order = np.lexsort((place, d, key, e))
        first = _cuts(e[order], key[order])
        origin = np.empty(len(key), np.int64)
        origin[order] = np.repeat(order[first], np.diff(np.append(first, len(key))))
        last = order[first][e[order[first]] == edge[-1]]
        held_edge, held = edge[-1], (key[last], d[last], place[last])
        again = np.flatnonzero((d > d[origin]) | ((d == d[origin]) & (place > place[origin])))
        again = again[again >= old]
        source, source_at, row = d[origin[again]], place[origin[again]], row[again - old]
        cut = _cuts(row, source, follow=(place[again], source_at))
        if len(cut):
            n = np.diff(np.append(cut, len(again))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[row[cut]]), pa.array(body[row[cut]]), pa.array(place[again][cut].astype(np.int32)),
                pa.array(n), pa.array(source[cut]), pa.array(source_at[cut].astype(np.int32)),
            ], names)


def repeated_spans(
    documents: DataFrame, window: int = WINDOW, edge: int = EDGE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Starts of repeated windows, compacted: ``n`` windows from word ``start`` on, first
    seen from word ``source_start`` of document ``source`` on (NULL where both lie in one
    batch).  ``body`` tells rows with one key but several texts apart.  Rows without a key
    come before all others."""

    def unroll(batches):
        names = [c.split()[0] for c in STRETCH.split(", ")]
        for batch in batches:
            order = np.argsort(np.asarray(batch.column(0)), kind="stable")
            batch = batch.take(pa.array(order))
            at = 0
            for part in slices(batch.column(2), BLOCK):
                doc, body = (np.asarray(batch.column(i))[at : at + len(part)] for i in (0, 1))
                at += len(part)
                yield pa.RecordBatch.from_arrays(_stretches(part, doc, body, window, edge), names)

    stretches = _keyed(documents, key, text).select("doc", "body", text_bytes("text").alias("text"))
    stretches = stretches.mapInArrow(unroll, STRETCH)
    return stretches.repartition("edge").sortWithinPartitions("edge", "doc", "start").mapInArrow(_find, SPAN)


def _keyed(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("doc"), F.xxhash64(text).alias("body"),
        F.col(text).alias("text"),
    )


def _cut(text: Column, spans: Column, window: int) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def apply(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for t, a, n in zip(texts, starts, sizes):
            words = t.as_py().split()
            total = len(words)
            if a.is_valid and len(a):
                covered = np.zeros(total + 1, np.int64)
                first, size = np.asarray(a.values), np.asarray(n.values)
                np.add.at(covered, first, 1)
                np.add.at(covered, first + size + window - 1, -1)
                keep = np.cumsum(covered[:-1]) == 0
                words = [w for w, k in zip(words, keep.tolist()) if k]
            out.append({"n_words": total, "n_removed": total - len(words), "kept": b" ".join(words).decode("utf-8", "replace")})
        return pa.array(out, kind)

    return apply(text_bytes(text), spans["start"], spans["n"])


def without_repeats(
    documents: DataFrame, window: int = WINDOW, edge: int = EDGE, key: str = "doc_id", text: str = "text",
    into: str = "repeats",
) -> DataFrame:
    """Every document with a struct ``into``: ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by one space.

    A word goes if a window over it starts earlier too: in a document with a
    smaller key, or before in the same one.  Equal rows with one key are not
    earlier than each other.  NULL texts have no words.
    """
    spans = repeated_spans(documents, window, edge, key, text).groupBy("doc", "body").agg(
        F.collect_list("start").alias("start"), F.collect_list("n").alias("n")
    ).select(F.col("doc").alias("__doc"), F.col("body").alias("__body"), F.struct("start", "n").alias("__spans"))
    own = F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY))
    joined = documents.withColumns({"__own": own, "__text": F.xxhash64(text)}).join(
        spans, (F.col("__own") == F.col("__doc")) & (F.col("__text") == F.col("__body")), "left"
    )
    return joined.withColumn(into, _cut(F.col(text), F.col("__spans"), window)).drop(
        "__own", "__text", "__doc", "__body", "__spans"
    )
