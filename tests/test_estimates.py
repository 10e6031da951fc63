"""Estimates stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from vigil.operators.reports import approx_column_profile, sampled_pass_rate


def test_sampled_pass_rate(spark):
    rows = spark.range(40_000).select(
        F.lit("run").alias("validation_id"), F.lit("T").alias("table_name"), F.lit("C").alias("column_name"),
        F.when(F.col("id") < 100, "few").otherwise("many").alias("rule_code"),
        (F.col("id") % 4 == 0).alias("is_valid"), F.lit(None).cast("string").alias("error_message"),
    )
    got = {r.rule_code: r for r in sampled_pass_rate(rows, "run", sample_size=5_000).collect()}
    assert (got["few"].sample_size, got["few"].est_pass_rate) == (100, 0.25)
    assert got["many"].sample_size == 5_000
    # Five standard errors of a share of a quarter.
    assert got["many"].est_pass_rate == pytest.approx(0.25, abs=0.031)


def test_approx_column_profile(spark):
    rows = spark.range(50_000).select(
        "id", (F.col("id") % 700).alias("few"), F.when(F.col("id") % 5 > 0, F.col("id") % 3).alias("gaps")
    )
    got = {r.column_name: (r.n_rows, r.n_null, r.approx_distinct) for r in approx_column_profile(rows).collect()}
    assert got["few"] == (50_000, 0, 700) and got["gaps"] == (50_000, 10_000, 3)
    assert got["id"][2] == pytest.approx(50_000, rel=0.05)
