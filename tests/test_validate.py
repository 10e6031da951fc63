"""Validation runs on the five-customer worked example (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.functions.checks import CheckRegistry
from vigil.operators.catalog import Check, Skipped
from vigil.operators.validate import (
    RunContext, TableInput, run_status, run_validation, validate_table, validation_summary_of,
)
from vigil.sources.store import VerdictStore

AS_OF = dt.datetime(2025, 3, 1)


def customers(spark):
    # Made up for the test: every check fails on one or two of them.
    rows = [
        (1, "t.bakker@mail.test", "0611223344", dt.date(2024, 5, 2), "Tess Bakker", "active"),
        (2, "no at sign", "+31611223344", dt.date(2019, 11, 30), "Omar Vos", "blocked"),
        (3, "omar@vos.test", "0610", dt.date(2024, 10, 8), "  ", "active"),
        (4, " ", "0699887766", dt.date(2025, 2, 11), "Noor de Wit", "active"),
        (5, "noor+news@wit.test", "0655443322", dt.date(2024, 4, 19), "Front Desk", "pending"),
    ]
    return spark.createDataFrame(rows, "id bigint, email string, phone string, registration_date date, name string, status string")


CHECKS = [
    Check("CUSTOMERS", "EMAIL", "DATA_QUALITY_RULE", "R001", "FUNCTION", function_name="VALID_EMAIL"),
    Check("CUSTOMERS", "EMAIL", "DATA_QUALITY_RULE_2", "R003", "FUNCTION", function_name="NOT_BLANK"),
    Check("CUSTOMERS", "PHONE", "DATA_QUALITY_RULE", "R004", "FUNCTION", function_name="VALID_MOBILE"),
    Check("CUSTOMERS", "REGISTRATION_DATE", "DATA_QUALITY_RULE", "R002", "FUNCTION", function_name="MAX_ONE_YEAR_OLD"),
    Check("CUSTOMERS", "NAME", "DATA_QUALITY_RULE", "R003", "FUNCTION", function_name="NOT_BLANK"),
]


def test_worked_example(spark):
    ctx = RunContext("DQ_1", AS_OF)
    verdicts, errors = validate_table(customers(spark), "CUSTOMERS", ["id"], CHECKS, CheckRegistry(spark), ctx)
    assert not errors and verdicts.count() == 25
    summary = {(r["column_name"], r["rule_code"]): (r["valid_records"], r["invalid_records"]) for r in validation_summary_of(verdicts).collect()}
    assert summary == {
        ("EMAIL", "R001"): (3, 2), ("EMAIL", "R003"): (4, 1), ("PHONE", "R004"): (3, 2),
        ("REGISTRATION_DATE", "R002"): (4, 1), ("NAME", "R003"): (4, 1),
    }
    failing = sorted(r["record_id"] for r in verdicts.where(~F.col("is_valid") & (F.col("column_name") == "PHONE")).collect())
    assert failing == ["2", "3"]


def test_one_scan_no_exchange(spark):
    verdicts, _ = validate_table(customers(spark), "CUSTOMERS", ["id"], CHECKS, CheckRegistry(spark), RunContext("DQ_1", AS_OF))
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" in plan and "Python" not in plan


def test_errors_isolated_and_rerun_replaces(spark, tmp_path):
    bad = CHECKS + [
        Check("CUSTOMERS", "EMAIL", "DATA_QUALITY_RULE_9", "R009", "FUNCTION", function_name="NO_SUCH_CHECK"),
        Check("CUSTOMERS", "MISSING", "DATA_QUALITY_RULE", "R003", "FUNCTION", function_name="NOT_BLANK"),
    ]
    store = VerdictStore(spark, str(tmp_path / "store"))
    ctx = RunContext("DQ_7", AS_OF)
    tables = {"CUSTOMERS": TableInput(customers(spark), ["id"])}
    skipped = [Skipped("CUSTOMERS", "STATUS", "DATA_QUALITY_RULE", "R099", "RULE_NOT_FOUND")]
    out = run_validation(tables, bad, skipped, CheckRegistry(spark), ctx, store)
    first = out.verdicts.count()
    again = run_validation(tables, bad, skipped, CheckRegistry(spark), ctx, store)
    rows = store.read().collect()
    assert len(rows) == 27 and sum(r["record_id"] == "ERROR" for r in rows) == 2
    assert again.verdicts.count() == first == 27
    status = run_status(store.read()).first()
    assert (status["records_processed"], status["rules_in_error"], status["status"]) == (25, 2, "COMPLETED")
    steps = [r["step_name"] for r in out.log.collect()]
    assert steps[0] == "START" and steps[-1] == "COMPLETE"
    assert steps.count("RULE_ERROR") == 2 and steps.count("RULE_NOT_FOUND") == 1 and steps.count("RULE_COMPLETE") == 5


def test_verdict_flips_on_made_up_history(spark):
    import datetime as dt

    from vigil.operators.reports import newest_runs, verdict_flips

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    # Made-up verdict history of two runs.
    rows = [
        ("A", "T", "C", "R1", "1", True, None, t1), ("B", "T", "C", "R1", "1", False, None, t2),  # valid -> invalid
        ("A", "T", "C", "R1", "2", False, None, t1), ("B", "T", "C", "R1", "2", True, None, t2),  # invalid -> valid
        ("A", "T", "C", "R1", "3", True, None, t1), ("B", "T", "C", "R1", "3", True, None, t2),   # unchanged
        ("B", "T", "C", "R1", "3", True, None, t2),                                                # a copy
        ("A", "T", "C", "R1", "4", True, None, t1), ("B", "T", "C", "R1", "4", True, None, t2),
        ("B", "T", "C", "R1", "4", False, None, t2),                                               # copies disagree
        ("A", "T", "C", "R1", "5", True, None, t1), ("B", "T", "C", "R1", "5", None, None, t2),   # NULL verdict
        ("A", "T", "C", "R1", "ERROR", True, None, t1), ("B", "T", "C", "R1", "ERROR", False, "boom", t2),
        ("B", "T", "C", "R1", "6", False, None, t2),                                               # only in one run
    ]
    df = spark.createDataFrame(
        rows, "validation_id string, table_name string, column_name string, rule_code string, record_id string, "
        "is_valid boolean, error_message string, validation_timestamp timestamp_ntz",
    )
    assert newest_runs(df, 2) == ["A", "B"]
    got = {(r["record_id"], r["was_valid"], r["now_valid"]) for r in verdict_flips(df, "A", "B").collect()}
    assert got == {("1", True, False), ("2", False, True), ("4", True, False)}
