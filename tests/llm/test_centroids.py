"""K-means through subvector dictionaries against plain numpy, on small vectors made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import centroids
from vigil.llm.centroids import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, seeds, rounds):
    """Clusters by comparing every vector with every centroid."""
    kept = [
        (i, np.floor(np.array(v, float) * 256).clip(-(2**26), 2**26).astype(np.int64))
        for i, v, _ in rows if v is not None and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v)
    ]
    near = np.array([v for _, v in sorted(kept, key=lambda r: (r[0] is not None, r[0] or 0, tuple(r[1])))][:seeds])
    x = np.array([v for _, v in kept])
    for step in range(rounds + 1):
        distance = ((x[:, None] - near[None]) ** 2).sum(2)
        best = distance.argmin(1)
        if step < rounds:
            for k in set(best.tolist()):
                near[k] = [int(t) // int((best == k).sum()) for t in x[best == k].sum(0)]
    told = distance[np.arange(len(x)), best]
    return Counter((i, int(k), int(d)) for (i, _), k, d in zip(kept, best, told)), near.tolist(), [int(told[best == k].sum()) for k in range(len(near))]


@pytest.mark.parametrize("chunk", [1 << 16, 7])
def test_equals_plain_kmeans(spark, monkeypatch, chunk):
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(i % 4, 0.4, 5)).round(2).tolist(), "x") for i in range(120)]
    rows += [(200, [0.5] * 5, None)] * 60
    rows += [(300, None, "x"), (301, [], "x"), (302, [1.0] * 4, "x"), (303, [1.0, None, 1.0, 1.0, 1.0], "x")]
    rows += [(304, [float("nan")] * 5, "x"), (305, [float("inf")] * 5, "x"), (306, [3e38, -3e38, 0.0, 0.0, 0.0], "x"), (None, [1.0] * 5, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got, near, inertia = cluster_vectors(vectors, seeds=6, rounds=4, dimensions=5, order=F.lit(0))
    want = plain(rows, 6, 4)
    assert (Counter(map(tuple, got.collect())), near, inertia) == want


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [5.0, 5.0], "b")], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(few, dimensions=2)[0].collect()) == [0, 0]
    got, near, inertia = cluster_vectors(few.where("false"), dimensions=2)
    assert (got.columns, got.count(), near, inertia) == (["vec_id", "cluster", "distance"], 0, [], [])
