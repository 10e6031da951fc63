"""Gates, corrections and merges on customers, by the laws they keep and against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_similarity import lcs
from vigil.operators import entity
from vigil.operators.catalog import Check
from vigil.operators.prepare import Correction, patch_rows
from vigil.operators.versions import due_checks, gate
from vigil.plans import cleaning, matching, versions
from vigil.plans import common as cm
from vigil.sources.tables import TableFolder


def test_published_customers_pass_again(spark, odd):
    sides = versions.publish_valid(spark, odd, "crm_customer", "c_customer_sk", "updated_at")
    customers = TableFolder(spark, odd)("crm_customer")
    assert sides.accepted.columns == customers.columns and sides.quarantined.columns == [*customers.columns, "failed_checks"]
    keys = [r[0] for side in (sides.accepted, sides.quarantined) for r in side.select("c_customer_sk").collect()]
    assert len(keys) == len(set(keys)) == customers.select("c_customer_sk").distinct().count()
    checks, _ = cm.validator_checks(TableFolder(spark, odd), cm.CUSTOMER)
    again, _ = gate(sides.accepted, checks, cm.registry(spark), cm.run_context())
    assert again.where("not accepted").count() == 0


def test_corrections_apply_in_order(spark, sf):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, None, 7)], "id int, name string, n int")
    steps = [
        Correction("first", F.col("name") == "a", {"name": F.lit("b"), "n": F.lit(None)}),
        Correction("second", (F.col("name") == "b") & F.col("n").isNull(), {"n": F.lit("9")}),
    ]
    fixed, report = patch_rows(df, steps)
    assert fixed.schema == df.schema
    assert sorted(map(tuple, fixed.collect())) == [(1, "b", 9), (2, "b", 9), (3, None, 7)]
    assert {tuple(r) for r in report.collect()} == {("first", 1), ("second", 2)}
    assert patch_rows(df, [])[1].count() == 0
    once, _ = cleaning.correct_rows(spark, sf, "crm_customer", cleaning.customer_corrections())
    twice, _ = patch_rows(once, cleaning.customer_corrections())
    assert once.exceptAll(twice).count() == 0


def close(a, b):
    return round(200 * lcs(a, b) / (len(a) + len(b))) >= 90 if a or b else True


def test_merge_equals_plain_python(spark):
    # People made up for the test: chains of near-equal names, equal names, blanks, ties and NULLs.
    names = ["Johannes Vermeer", "Johanness Vermeer", "Johannesss Vermeer", "Johannes Vermeer ", "Ada Quist", "ada quist", "Ada Quistt", "Bo Li", " ", None]
    rows = [
        (10 + i, 1970 + (i // 10) % 2, f"{name}" if name is not None else None, ["Kelmor", "Kelmorr", "kelmor"][i % 3], ["", None, f"m{i}", "  "][i % 4], i % 5)
        for i, name in enumerate(names * 4)
    ]
    people = spark.createDataFrame(rows, "sk bigint, born int, first string, last string, mail string, v int").repartition(4)
    group = {r[0]: r[0] for r in rows}
    known = [r for r in rows if r[2] is not None]
    for a in known:
        for b in known:
            if a[1] == b[1] and close(a[2].strip(" ").lower(), b[2].strip(" ").lower()) and close(a[3].lower(), b[3].lower()):
                old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    members = defaultdict(list)
    for r in rows:
        members[group[r[0]]].append(r)
    want = set()
    for one, own in members.items():
        own.sort(key=lambda r: (-r[5], r[0]))
        best = [next((r[i] for r in own if r[i] is not None and str(r[i]).strip(" ")), None) for i in range(1, 5)]
        want.add((one, len(own), *best, own[0][5]))
    found = entity.duplicate_groups(people, "sk", ["born"], "first", "last", 90)
    merged, keys = entity.merge_groups(people, found, "sk", "v")
    assert {tuple(r) for r in merged.collect()} == want
    assert {tuple(r) for r in keys.collect()} == set(group.items())


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_merged_customers_cover_all_keys(spark, request, where):
    folder = request.getfixturevalue(where)
    merged = matching.merge_duplicate_customers_job(spark, folder)
    total = TableFolder(spark, folder)("crm_customer").select("c_customer_sk").distinct().count()
    assert merged.agg(F.sum("n_members")).first()[0] == total
    pairs = matching.fuzzy_duplicate_customers_job(spark, folder).select("sk_a", "sk_b").collect()
    survivors = {r[0] for r in merged.select("surviving_sk").collect()}
    assert pairs and not any(b in survivors for _, b in pairs)


def test_only_changed_columns_make_checks_due(spark):
    # Made-up customers: 1 checked after its last change, 2 changed since, 3 never checked, 4 changed in another column.
    day = lambda d: dt.datetime(2025, 1, d)
    people = [(1, "a", "x", day(1)), (2, "a", "x", day(1)), (2, None, "x", day(9)), (3, "a", "x", day(1)), (4, "a", "x", day(1)), (4, "a", "y", day(9)), (4, "a", "y", day(9))]
    seen = [("1", day(5)), ("2", day(5)), ("4", day(5))]
    results = spark.createDataFrame(
        [("NAME", "R1", r, t, e) for r, t in seen for e in (None,)] + [("NAME", "R1", "3", day(20), "broken")],
        "column_name string, rule_code string, record_id string, validation_timestamp timestamp_ntz, error_message string",
    )
    frame = spark.createDataFrame(people, "sk bigint, name string, city string, v timestamp_ntz")
    checks = [Check("P", "NAME", "T", "R1", "FUNCTION", "NOT_BLANK"), Check("P", "NAME", "T", "R2", "FUNCTION", "UNKNOWN")]
    due = due_checks(frame, "sk", "v", results, checks, cm.registry(spark), cm.run_context())
    assert sorted(map(tuple, due.collect())) == [(2, "NAME", "R1", day(9), day(5), False), (3, "NAME", "R1", day(1), None, True)]
    assert due_checks(frame, "sk", "v", results, [], cm.registry(spark), cm.run_context()).count() == 0
