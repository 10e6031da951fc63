"""The range-partitioned previous-row helper against a plain sort."""

import datetime as dt
import random
from collections import Counter

from vigil.functions.ordered import with_previous


def test_previous_matches_sorted_list(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    # Made-up log rows with repeated times.
    rows = [(i, base + dt.timedelta(seconds=rng.randint(0, 500)), f"s{rng.randint(0, 9)}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz, session string").repartition(7)
    got = {r["id"]: r["prev"] for r in with_previous(df, ["ts", "session", "id"], "ts", "prev", num_partitions=5).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    want = {r[0]: (ordered[i - 1][1] if i else None) for i, r in enumerate(ordered)}
    assert got == want


def test_empty_and_single(spark):
    df = spark.createDataFrame([], "id int, ts timestamp_ntz")
    assert with_previous(df, ["ts", "id"], "ts", "prev").count() == 0
    one = spark.createDataFrame([(1, dt.datetime(2025, 1, 1))], "id int, ts timestamp_ntz")
    assert [r["prev"] for r in with_previous(one, ["ts", "id"], "ts", "prev").collect()] == [None]


def test_hot_tie_group_is_split(spark):
    from pyspark.sql import functions as F

    base = dt.datetime(2025, 1, 1)
    # Made-up rows: half of them are copies of one row.
    rows = [(0, base)] * 3000 + [(i, base + dt.timedelta(seconds=i)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz").repartition(6)
    out = with_previous(df, ["ts", "id"], "ts", "prev", num_partitions=6)
    sizes = [r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) <= 2 * len(rows) / 6
    got = Counter((r["id"], r["ts"], r["prev"]) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = Counter((r[0], r[1], ordered[i - 1][1] if i else None) for i, r in enumerate(ordered))
    assert got == want
