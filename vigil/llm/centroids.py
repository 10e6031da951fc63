"""K-means over whole-number vectors, through dictionaries of subvectors.

A vector's components are cut into blocks of a few dimensions.  Vectors are
stored in chunks; a chunk keeps every distinct subvector of a block once and a
short code for each vector, so nothing is lost.  In every round a chunk works
out the exact distance of each of its distinct subvectors to the centroids
once, and a vector's distance is the sum over its codes.

Chunks are dealt with on their own.  Only one row per centroid and task is
shuffled and only the centroids reach Spark's driver, so neither a large
cluster nor many copies of a vector make a heavy task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vigil.session import stored

#: Dimensions of a block.  Longer blocks share fewer subvectors, shorter ones need more sums.
BLOCK = 2

#: Most vectors of a chunk: its codes fit 16 bits.
CHUNK = 1 << 16

#: Components are kept within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has that many components, all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def grid(values: np.ndarray, scale: int) -> np.ndarray:
    """Real numbers as whole ones: floor(scale * x), within ``LARGEST``."""
    return np.floor(values * scale).clip(-LARGEST, LARGEST).astype(np.int64)


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes of every vector, a row a block, and each block's distinct subvectors."""
    codes, parts = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        part, code = np.unique(vectors[:, start : start + BLOCK], axis=0, return_inverse=True)
        codes.append(code.reshape(-1).astype(np.uint16))
        parts.append(part)
    return np.array(codes), parts


def nearest(codes: np.ndarray, parts: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smallest of equals, and the squared distance."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for i, (code, part) in enumerate(zip(codes, parts)):
        near = centroids[:, i * BLOCK : (i + 1) * BLOCK]
        total += ((part[:, None, :] - near[None]) ** 2).sum(2)[code]
    best = total.argmin(1)
    return best, total[np.arange(len(best)), best]


def chunks_of(vectors: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as rows (keys, codes, sizes, parts), a row a chunk."""
    kind = vectors.schema[key].dataType
    rows = vectors.where(usable(F.col(vector), dimensions)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    keys_type = pa.list_(to_arrow_type(kind))

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["vector"].chunks])
        codes, parts = encoded(grid(values.reshape(-1, dimensions), scale))
        return pa.RecordBatch.from_arrays([
            pa.array([table["key"].to_pylist()], keys_type), pa.array([codes.tobytes()], pa.binary()),
            pa.array([[len(p) for p in parts]], pa.list_(pa.int32())), pa.array([np.concatenate(parts, axis=None).tobytes()], pa.binary()),
        ], ["keys", "codes", "sizes", "parts"])

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, CHUNK - size)
                batch = batch.slice(len(part))
                held.append(part)
                size += len(part)
                if size == CHUNK:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return rows.mapInArrow(pack, f"keys array<{kind.simpleString()}>, codes binary, sizes array<int>, parts binary")


def _unpacked(batches, dimensions: int):
    """Keys, codes and distinct subvectors of every chunk."""
    widths = [min(BLOCK, dimensions - start) for start in range(0, dimensions, BLOCK)]
    for batch in batches:
        for row in range(len(batch)):
            keys, codes, sizes, parts = (column[row] for column in batch.columns)
            ends = np.cumsum([n * w for n, w in zip(sizes.as_py(), widths)])
            flat = np.split(np.frombuffer(parts.as_py(), np.int64), ends[:-1])
            yield (
                keys.values, np.frombuffer(codes.as_py(), np.uint16).reshape(len(widths), -1),
                [f.reshape(-1, w) for f, w in zip(flat, widths)],
            )


def _gathered(chunks: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
    """(centroid, vectors, sum of distances, sum of components) of every centroid with vectors."""
    k, dimensions = centroids.shape

    def gather(batches):
        count, inertia, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, codes, parts in _unpacked(batches, dimensions):
            best, distance = nearest(codes, parts, centroids)
            count += np.bincount(best, minlength=k)
            np.add.at(inertia, best, distance)
            for i, (code, part) in enumerate(zip(codes, parts)):
                uses = np.bincount(best * len(part) + code, minlength=k * len(part)).reshape(k, -1)
                total[:, i * BLOCK : (i + 1) * BLOCK] += uses @ part
        own = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own), pa.array(count[own]), pa.array(inertia[own]), pa.array(list(total[own]), pa.list_(pa.int64()))],
            ["cluster", "n", "inertia", "total"],
        )

    parts = chunks.mapInArrow(gather, "cluster bigint, n bigint, inertia bigint, total array<bigint>")
    sums = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(dimensions)]
    found = parts.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), *sums).collect()
    return [(r[0], r[1], r[2], list(r[3:])) for r in found]


def cluster_vectors(
    vectors: DataFrame, seeds: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
    order: Column | None = None, key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]], list[int]]:
    """Cluster vectors by ``rounds`` of k-means in whole numbers.

    Components count as floor(``scale`` * x); beyond 2^26 they count as 2^26.
    The first centroids are the ``seeds`` vectors that come first by ``order``
    (default: a hash of the key), ties by key and vector.  A vector belongs to
    the nearest centroid, of equally near ones to the one with the smaller
    number.  A centroid becomes the floor of its vectors' mean; one without
    vectors stays.

    Returns the rows (key, cluster, distance), the centroids, and each
    cluster's sum of distances.  Vectors that are NULL, of another length or
    with a component that is NULL or not finite are left out.  Repeated rows
    count and are returned one by one.  Of fewer vectors than ``seeds`` each is
    a centroid; without any there are no rows.  Other columns are ignored.
    """
    order = F.xxhash64(key) if order is None else order
    first = (
        vectors.where(usable(F.col(vector), dimensions))
        .select(order.alias("order"), F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        .orderBy("order", "key", "vector").limit(seeds).collect()
    )
    centroids = grid(np.array([r["vector"] for r in first], float).reshape(-1, dimensions), scale)
    kind = vectors.schema[key].dataType.simpleString()
    if not first:
        empty = vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance bigint")
        return empty, [], []
    chunks = stored(chunks_of(vectors, key, vector, dimensions, scale))
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, n, _, total in _gathered(chunks, centroids):
            moved[cluster] = [t // n for t in total]
        centroids = moved
    inertia = [0] * len(centroids)
    for cluster, _, told, _ in _gathered(chunks, centroids):
        inertia[cluster] = told

    def assign(batches):
        for keys, codes, parts in _unpacked(batches, dimensions):
            best, distance = nearest(codes, parts, centroids)
            yield pa.RecordBatch.from_arrays([keys, pa.array(best.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    return chunks.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance bigint"), centroids.tolist(), inertia
