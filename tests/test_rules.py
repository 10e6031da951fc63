"""Rules with any operator, and tables brought under new rules.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from vigil.operators.catalog import Check
from vigil.operators.conditions import ConditionRule, check_conditions
from vigil.plans import rules
from vigil.sources.store import SnapshotTable, VerdictStore

SCHEMA = "id int, name string, size int, price double, day date, `When` timestamp_ntz"
ROWS = [
    (1, "ada", 3, 1.5, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 12)),
    (2, "O'Neil", 12, -2.0, dt.date(2024, 2, 29), None),
    (3, "a\\b_%", None, None, None, dt.datetime(2024, 1, 1)),
    (3, None, 0, 0.0, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)),
]
CASES = [
    ("NAME", "IN", "('ada', 'O''Neil')", [3]), ("name", "not  in", "('ada')", [1]), ("NAME", None, "('ada')", [2, 3]),
    ("NAME", "=", "'ada'", [2, 3]), ("NAME", "<>", "'ada'", [1]), ("NAME", "LIKE", "'a%'", [2]), ("NAME", "NOT LIKE", "'%\\b%'", [3]),
    ("SIZE", ">=", "3", [3]), ("SIZE", "<", "3.5", [2]), ("SIZE", "BETWEEN", "0 and 3", [2]), ("SIZE", "NOT BETWEEN", "0 AND 3", [1, 3]),
    ("PRICE", ">", "-1e0", [2]), ("DAY", "<=", "'2024-12-31'", [1, 3]), ("when", "!=", "'2025-01-01'", [3]),
]
REFUSED = [
    ("NAME", "RESEMBLES", "'ada'"), ("NAME", "IN", "(SELECT 1)"), ("NAME", "=", "'a' OR 1 = 1"), ("SIZE", "=", "'six'"), ("SIZE", "LIKE", "'1%'"),
    ("DAY", "<", "'2024-13-01'"), ("NAME", "IN", None), ("ABSENT", "=", "1"), ("SIZE", "BETWEEN", "1"),
]


def test_operators(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    given = [ConditionRule(f"A{i:02d}", c, op, text) for i, (c, op, text, _) in enumerate(CASES)]
    given += [ConditionRule(f"B{i:02d}", *rule) for i, rule in enumerate(REFUSED)]
    report, violations = check_conditions(df, "id", given)
    found = violations.collect()
    for row in report.collect():
        if row.rule_code.startswith("B"):
            assert (row.supported, row.nb_rows_checked, row.nb_rows_invalid) == (False, None, None) and row.problem
            continue
        column, _, _, want = CASES[int(row.rule_code[1:])]
        assert sorted(int(v.record_id) for v in found if v.rule_code == row.rule_code) == want, row
        at = [f.lower() for f in df.columns].index(column.lower())
        assert (row.supported, row.nb_rows_checked, row.nb_rows_invalid) == (True, sum(r[at] is not None for r in ROWS), len(want))
    report, violations = check_conditions(df.limit(0), "id", given[-2:])
    assert report.count() == 2 and violations.count() == 0


def test_onboarding(spark, sf, tmp_path):
    rows = [("k1", "north", "0612345678"), ("k2", "nort", None), ("k3", None, "12"), ("k4", "elsewhere", "0612345678")]
    df = spark.createDataFrame(rows, "code string, region string, tel string")
    store, target = VerdictStore(spark, f"{tmp_path}/verdicts"), SnapshotTable(spark, f"{tmp_path}/partner")
    check_rules = spark.read.parquet(f"{sf}/check_rules.parquet")
    tags = [("TEL", "R004"), ("tel", "R007"), ("region", "R003"), ("region", "R006"), ("absent", "R003"), ("region", "R999")]
    lists = [rules.ListRule("L1", "region", ("north", "south")), rules.ListRule("L2", "absent", ("x",))]
    runs = [
        rules.onboard(df, "partner", ["code"], check_rules, tags, lists, store, target, dt.datetime(2025, 1, 1)) for _ in range(2)
    ]
    assert {tuple(r) for r in runs[0].report.collect()} == {
        ("PARTNER", "TEL", "R004", 4, 2, 1, 0, 0), ("PARTNER", "REGION", "R003", 4, 3, 1, 0, 0), ("PARTNER", "REGION", "R006", 1, 0, 0, 1, 0),
        ("PARTNER", "ABSENT", "R003", 1, 0, 0, 1, 0), ("PARTNER", "REGION", "L1", 4, 1, 2, 0, 1), ("PARTNER", "ABSENT", "L2", 1, 0, 0, 1, 0),
    }
    assert sorted((r.code, r.region) for r in runs[0].cleaned.collect()) == [("k1", "north"), ("k2", "north"), ("k3", None), ("k4", "elsewhere")]
    assert len({r.run_id for r in runs}) == 2 and sorted(store.run_ids()) == sorted(r.run_id for r in runs)
    assert {r.record_id for r in store.read_run(runs[1].run_id).collect()} == {"k1", "k2", "k3", "k4", "ERROR"}


def test_preview_names_the_records_that_change(spark, odd):
    counts, changed = rules.preview_rules(spark, odd, rules.PROPOSED_RULES, ["crm_customer", "crm_address"])
    told = {(r.table_name, r.column_name, r.rule_code): (r.newly_failing, r.no_longer_failing) for r in counts.collect()}
    found = Counter((r.table_name, r.column_name, r.rule_code, r.fails_after) for r in changed.collect())
    assert told and told == {k: (found[*k, True], found[*k, False]) for k in told}
