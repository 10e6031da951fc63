"""SimHash near-duplicates through a hierarchical index in Gray order.

Each document gets a 64-bit fingerprint, the majority vote of its shingles'
hashes.  Fingerprints that differ in few bits link, and linked ones form a
group.

Of the fingerprint's ``distance + 1`` blocks of bits, two linked fingerprints
share at least one whole.  So the fingerprints are dealt out once per block, by
that block's value, and each bucket is sorted by the Gray rank of the other
bits, which puts similar patterns side by side.  Runs that share their leading
bits become upper nodes.  The search compares node with node, adds up the
differences from level to level and drops a pair of nodes, with all below it,
once they exceed the distance.

Copies share a fingerprint and are merged first, so a group of copies of any
size is one entry.  A task returns one link a fingerprint, to the smallest one
it is connected with there, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import text_bytes

SHINGLE = 3
DISTANCE = 2
SEED = 42

#: Hashes turned into bits at once, and pairs of nodes compared at once.
CHUNK = 1 << 16
PAIRS = 1 << 20


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash of a text as a signed number.

    A-Z become small, words are split at ASCII white space, and every shingle
    of ``shingle`` words counts as often as it occurs.  Fewer words form one
    shingle; a text without words has fingerprint 0.  A bit is set if more
    than half of the hashes have it.
    """

    def vote(text: bytes) -> int:
        words = text.lower().split()
        if not words:
            return 0
        digest, joined = xxhash.xxh64_intdigest, b" ".join(words)
        ends, at = [], -1
        for w in words:
            at += len(w) + 1
            ends.append(at)
        starts = [0, *[e + 1 for e in ends[:-1]]]
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
        votes = np.zeros(64, np.int64)
        for i in range(0, len(hashes), CHUNK):
            part = np.array(hashes[i : i + CHUNK], ">u8")
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
        return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])

    @F.arrow_udf("bigint")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([vote(t.as_py()) for t in texts], pa.int64())

    return apply(text_bytes(text))


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence where neighbours differ in one bit."""
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(codes: np.ndarray, distance: int) -> np.ndarray:
    """Index pairs (2, n) of distinct codes that differ in at most ``distance`` bits."""
    order = np.argsort(gray_rank(codes), kind="stable")
    ordered = codes[order]
    levels = [np.uint64(64 - bits) for bits in (8, 16, 24, 32, 48)]
    found = []

    def descend(left: np.ndarray, right: np.ndarray, nodes: np.ndarray, depth: int) -> None:
        """Compare the children of paired nodes; ``nodes`` holds each node's first entry."""
        ends = np.append(nodes[1:], len(ordered))
        starts = np.arange(len(ordered))
        if depth < len(levels):
            top = ordered >> levels[depth]
            starts = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
        first, last = np.searchsorted(starts, nodes), np.searchsorted(starts, ends)
        wide = (last - first)[right]
        many = (last - first)[left] * wide
        cuts = np.searchsorted(np.cumsum(many), np.arange(PAIRS, many.sum() + PAIRS, PAIRS), "right")
        for a, b in zip([0, *cuts], [*cuts, len(many)]):
            b = max(b, a)
            n = many[a:b]
            if not len(n) or not n.sum():
                continue
            pair = np.repeat(np.arange(a, b), n)
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            x, y = first[left[pair]] + inner // wide[pair], first[right[pair]] + inner % wide[pair]
            apart = ordered[starts[x]] ^ ordered[starts[y]]
            if depth < len(levels):
                near = (x <= y) & (np.bitwise_count(apart >> levels[depth]) <= distance)
                descend(x[near], y[near], starts, depth + 1)
            else:
                near = (x < y) & (np.bitwise_count(apart) <= distance)
                found.append(np.stack([order[x[near]], order[y[near]]]))

    if len(codes) > 1:
        descend(np.zeros(1, int), np.zeros(1, int), np.zeros(1, int), 0)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)


def _roots(size: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest index that each index is connected with."""
    root = np.arange(size)
    while len(pairs[0]):
        low = np.minimum(root[pairs[0]], root[pairs[1]])
        before = root.copy()
        np.minimum.at(root, pairs[0], low)
        np.minimum.at(root, pairs[1], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _blocks(distance: int) -> list[tuple[int, int]]:
    """Shift and width of ``distance + 1`` blocks that make up 64 bits."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE, column: str = "fingerprint") -> DataFrame:
    """Links (a, b), a > b, that connect all fingerprints within ``distance`` bits.
    ``fingerprints`` must hold each fingerprint once."""
    own = F.col(column)
    places = F.array(*[
        F.struct(
            F.lit(i).alias("block"), F.shiftrightunsigned(own, shift).bitwiseAND((1 << width) - 1).alias("value")
        )
        for i, (shift, width) in enumerate(_blocks(distance))
    ])
    dealt = fingerprints.select(own.alias("code"), F.explode(places).alias("place")).select("code", "place.*")
    buckets = dealt.repartition("block", "value").sortWithinPartitions("block", "value")

    def link(codes: np.ndarray) -> pa.RecordBatch:
        codes = np.sort(codes)
        root = _roots(len(codes), linked_pairs(codes.view(np.uint64), distance))
        moved = np.flatnonzero(root != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[root[moved]])], ["a", "b"])

    def search(batches):
        held, key = [], None
        for batch in batches:
            code, block, value = (np.asarray(c) for c in batch.columns)
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (value[1:] != value[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(code)]):
                if a == b:
                    continue
                if key != (block[a], value[a]):
                    if sum(map(len, held)) > 1:
                        yield link(np.concatenate(held))
                    held, key = [], (block[a], value[a])
                held.append(code[a:b])
        if sum(map(len, held)) > 1:
            yield link(np.concatenate(held))

    return buckets.select("code", "block", "value").mapInArrow(search, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, ``root`` the smallest node connected with it.

    Each round hands the smallest root over every link and then takes the
    root's own root, which halves the way left.  The rounds end when nothing
    changes.  Their tables are cut off from their past in the folder that
    ``spark.checkpoint.dir`` names.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        told = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("told"))
        nearer = roots.join(told, roots["node"] == told["a"]).select("node", "root", F.least("root", "told").alias("new"))
        jump = nearer.select(F.col("node").alias("via"), F.col("new").alias("next"))
        after = nearer.join(jump, nearer["new"] == jump["via"]).select("node", "root", F.least("new", "next").alias("new"))
        after = after.checkpoint()
        roots = after.select("node", F.col("new").alias("root"))
        if after.where("new < root").isEmpty():
            return roots


def near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component) of every document.

    ``component`` is the smallest key of all documents reachable over links of
    at most ``distance`` differing bits.  Documents without words share
    fingerprint 0 and link like any other.  A row without a key belongs to a
    group but never names it; a group of such rows alone has component NULL.
    """
    marked = documents.select(F.col(key), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(fingerprint_links(distinct, distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(grouped.join(names, "root").select("fingerprint", "component"), "fingerprint").select(
        key, "fingerprint", "component"
    )
