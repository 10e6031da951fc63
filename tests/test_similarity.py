"""The native LCS score against a plain dynamic program."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.functions.similarity import lcs_length, lower_score, similarity_score


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def spark_scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(lcs_length(F.col("a"), F.col("b")).alias("l"), lower_score(F.col("a"), F.col("b")).alias("s")).collect()
    return [(r["l"], r["s"]) for r in rows]


def test_known_scores(spark):
    pairs = [("mis", "miss"), ("mrs.", "mrs."), ("mrs.", "mr."), ("ff", "f"), ("20", "2"), ("apples", "apple"), ("Ms", "Ms.")]
    assert [s for _, s in spark_scores(spark, pairs)] == [86, 100, 86, 67, 67, 91, 80]


def test_empty_strings(spark):
    df = spark.createDataFrame([("", ""), ("abc", ""), ("", "x")], "a string, b string")
    got = [r[0] for r in df.select(similarity_score(F.col("a"), F.col("b"), empty_pair=100)).collect()]
    assert got == [100, 0, 0]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text("abcé ", max_size=7), st.text("abcé ", max_size=7)), min_size=1, max_size=20))
def test_lcs_matches_plain_dp(spark, pairs):
    got = spark_scores(spark, pairs)
    for (a, b), (length, _) in zip(pairs, got):
        assert length == lcs(a, b)
        assert length == lcs(b, a)
