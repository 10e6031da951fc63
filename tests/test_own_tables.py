"""Runs on tables that the caller names, and reports from the store they share."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vigil.operators.reports import rule_scorecard, validation_summary
from vigil.plans import common as cm
from vigil.plans import reporting, validation
from vigil.sources.store import VerdictStore


@pytest.fixture
def folder(spark, sf, tmp_path):
    """The control tables with tags for a third table, whose rows are made up for the test."""
    for name in ("check_rules", "lov_rules"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    tags = spark.read.parquet(f"{sf}/column_tags.parquet")
    tag = tags.where("tag_name = 'DATA_QUALITY_RULE' AND tag_value = 'R003'").limit(1)
    tag.withColumns({"object_name": F.lit("PARTNER"), "column_name": F.lit("LABEL")}).write.parquet(f"{tmp_path}/column_tags.parquet")
    for name in ("crm_customer", "crm_address"):
        spark.read.parquet(f"{sf}/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(1, 10, "north"), (2, 20, " "), (3, 30, None)]
    spark.createDataFrame(rows, "line int, partner_id int, label string").write.parquet(f"{tmp_path}/partner.parquet")
    return str(tmp_path)


def test_run_and_report_on_a_named_table(spark, folder, tmp_path):
    store = VerdictStore(spark, f"{tmp_path}/verdicts")
    start = dt.datetime(2025, 1, 1)
    for day in range(2):
        validation.validate_into(spark, folder, store, "partner", ["partner_id"], start + dt.timedelta(days=day))
    assert len(store.run_ids()) == 2 and store.read().count() == 6
    assert {r.record_id for r in store.read().collect()} == {"10", "20", "30"}
    summary = validation_summary(store.read()).first()
    assert (summary.table_name, summary.total_records, summary.valid_records) == ("PARTNER", 3, 1)
    card = rule_scorecard(store.read(), spark.read.parquet(f"{folder}/check_rules.parquet")).first()
    assert (card.rule_code, card.valid_count, card.success_percentage) == ("R003", 1, 33.33)
    with pytest.raises(FileNotFoundError):
        validation.validate_into(spark, folder, store, "absent")


def test_schema_run_finds_every_tagged_table(spark, folder):
    found = validation.validate_schema_run_job(spark, folder).collect()
    assert sorted((r.table_name, r.record_id, r.is_valid) for r in found) == [
        ("PARTNER", "1", True), ("PARTNER", "2", False), ("PARTNER", "3", False)
    ]


def test_new_run_is_reported_from_the_store(spark, sf):
    first, second = (reporting.validate_and_report_job(spark, sf) for _ in range(2))
    for card in (first, second):
        assert_same(card, duck(sf), reporting.NEW_RUN_SCORECARD_SQL, drop=("validation_id",))
    ids = {r[0] for card in (first, second) for r in card.select("validation_id").collect()}
    assert len(ids) == 2


def test_incremental_runs_go_on_from_the_last(spark, folder, tmp_path):
    """Two nights under one run id: the second checks only the new row, and the first night's verdicts stay."""
    rows = [(1, "north", dt.datetime(2025, 1, 1)), (2, " ", dt.datetime(2025, 1, 2))]
    schema = "line int, label string, seen timestamp_ntz"
    own = f"{tmp_path}/own"
    for name in ("check_rules", "lov_rules", "column_tags"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{own}/{name}.parquet")
    path = f"{own}/partner.parquet"
    night = lambda: validation.validate_changed(spark, own, f"{tmp_path}/kept", "PARTNER", "seen", cm.run_context()).verdicts.collect()
    spark.createDataFrame(rows, schema).write.parquet(path)
    assert sorted(r.record_id for r in night()) == ["1", "2"]
    spark.createDataFrame([(3, None, dt.datetime(2025, 1, 3))], schema).write.mode("append").parquet(path)
    assert sorted(r.record_id for r in night()) == ["1", "2", "3"]
    assert len(night()) == 3
