"""Reports, previews and logs of list repair against a plain Python cleaner, on tables with NULLs and repeated rows."""

import os
from collections import Counter, defaultdict

import pytest

from tests.test_similarity import lcs
from vigil.plans import cleaning, profiling, versions
from vigil.plans import common as cm
from vigil.sources.tables import TableFolder


def as_text(value):
    return None if value is None else str(value)


def repaired(text, check):
    """What cleaning writes for a value, the value itself if it fits the list or nothing is close."""
    if check.value_type == "NUMBER":
        numbers = [(float(x), x) for x in check.allowed_values]
        if float(text) in [n for n, _ in numbers]:
            return text
        return min(numbers, key=lambda n: abs(float(text) - n[0]))[1]
    if text in check.allowed_values or check.value_type != "STRING":
        return text
    scores = [(round(200 * lcs(text.lower(), x.lower()) / max(len(text) + len(x), 1)), x) for x in check.allowed_values]
    passing = [s for s in scores if check.threshold is not None and s[0] >= check.threshold]
    return max(passing, key=lambda s: s[0])[1] if passing else text


@pytest.fixture(scope="module")
def cleaner(spark):
    """(folder, violations) of both tables: (table, column, rule, key, old, new), one a row and check."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables, told, memory = TableFolder(spark, folder), [], {}
    checks, _ = cm.cleaner_checks(tables, "LOV")
    for table in (cm.CUSTOMER, cm.ADDRESS):
        mine = [c for c in checks if c.object_name == table]
        rows = tables(table).select(cleaning.TABLE_KEY_COLUMN[table], *{c.column_name: 0 for c in mine}).collect()
        for check in mine:
            for row in rows:
                text = as_text(row[check.column_name])
                fits = text is None or (
                    float(text) in map(float, check.allowed_values) if check.value_type == "NUMBER" else text in check.allowed_values
                )
                if not fits:
                    at = (check, text)
                    if at not in memory:
                        memory[at] = repaired(text, check)
                    told.append((table, check.column_name, check.rule_code, row[0], text, memory[at]))
    return folder, told, checks


def test_preview(spark, cleaner):
    folder, told, _ = cleaner
    assert Counter(map(tuple, cleaning.preview_repairs_job(spark, folder).collect())) == Counter(told)


def test_reports_and_log(spark, cleaner):
    folder, told, checks = cleaner
    cleaned, changed = Counter(t[:3] for t in told), Counter()
    for table, column, code, _, old, new in told:
        same = old == new or (column == "CA_GMT_OFFSET" and float(old) == float(new))
        changed[table, column, code] += not same
    want = {(c.object_name, c.column_name, c.rule_code): 0 for c in checks if c.object_name in (cm.CUSTOMER, cm.ADDRESS)}
    want = {(*k, cleaned[k], changed[k]) for k in want}
    assert {tuple(r) for r in cleaning.clean_schema_lov_run_job(spark, folder).collect()} == want
    report = {tuple(r) for r in cleaning.master_clean_table_run_job(spark, folder).collect()}
    assert {r[1:] for r in report if r[0] == "LOV"} == {w for w in want if w[0] == cm.CUSTOMER}
    customers = TableFolder(spark, folder)("crm_customer")
    removed = customers.count() - customers.select("c_customer_sk").distinct().count()
    assert [r for r in report if r[0] == "DEDUP"] == [("DEDUP", cm.CUSTOMER, None, None, removed, removed)]
    log = cleaning.cleaning_audit_trail_job(spark, folder).collect()
    staged = [int(r.value) for r in log if r.step == "rows staged"]
    assert staged == [w[3] for w in sorted(want) if w[0] == cm.CUSTOMER] and log[0].step == "report table reset"
    effect = {(r.column_name, r.rule_code): r for r in versions.validate_after_repair_job(spark, folder).collect() if r.rule_set == "CLEANER"}
    for _, column, code, n, _ in (w for w in want if w[0] == cm.CUSTOMER):
        row = effect[column, code]
        assert row.invalid_before == n and row.valid_after == row.valid_before + row.fixed_records
        assert row.valid_before + row.invalid_before == row.valid_after + row.invalid_after


def test_unmatched_values(spark, cleaner):
    folder, told, _ = cleaner
    stuck = defaultdict(Counter)
    for table, column, code, _, old, new in told:
        if old == new:
            stuck[table, column, code][old] += 1
    for row in profiling.top_unmatched_lov_values_job(spark, folder).collect():
        assert stuck[row.table_name, row.column_name, row.rule_code][row.value] == row.n_rows


def test_named_table(spark, sf):
    result = cleaning.clean_table(spark, sf, "crm_address")
    assert {r.stage for r in result.report.collect()} == {"LOV", "PATTERN", "DEDUP"}
    assert result.rows.columns == TableFolder(spark, sf)("crm_address").columns and not result.refused
    orders = cleaning.clean_table(spark, sf, "orders", version=None)
    assert orders.rows.count() == TableFolder(spark, sf)("orders").select("o_orderkey").distinct().count()


def test_working_customers_and_fixed_point(spark, odd):
    before = TableFolder(spark, odd)("crm_customer")
    after = cleaning.prepare_working_customer_job(spark, odd)
    assert after.where("uuid is null").count() == 0 and after.drop("uuid").exceptAll(before.drop("uuid")).count() == 0
    assert before.where("uuid is not null").exceptAll(after).count() == 0
    stable = cleaning.clean_to_fixed_point_job(spark, odd).drop("passes")
    assert stable.count() == before.count()
    assert stable.where("status != lower(trim(status)) or c_first_name != trim(c_first_name)").count() == 0
