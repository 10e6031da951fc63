"""Drafted rules against a count of every value in plain Python."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.profile import draft_rules
from vigil.plans.profiling import draft_rules_job
from vigil.sources.tables import TableFolder


def expected(df, table):
    rows = df.collect()
    for field in df.schema:
        text = isinstance(field.dataType, T.StringType)
        if not text and not isinstance(field.dataType, T.IntegralType):
            continue
        filled = [str(r[field.name]) for r in rows if r[field.name] is not None and str(r[field.name]).strip(" ")]
        counts, n = Counter(filled), len(filled)
        if not n:
            continue
        name = (table.upper(), field.name.upper())
        if n == len(rows) == len(counts):
            yield (*name, "KEY", None, None, 0)
        if not text:
            continue
        if 100 * n >= 95 * len(rows):
            yield (*name, "NOT_BLANK", None, None, len(rows) - n)
        listed = sorted(v for v, c in counts.items() if c >= 2 and 100 * c >= n)
        covered = sum(counts[v] for v in listed)
        shape, shaped = Counter(re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", v))) for v in filled).most_common(1)[0]
        if 100 * covered >= 95 * n:
            yield (*name, "LOV", tuple(listed), None, n - covered)
        elif 100 * shaped >= 95 * n:
            yield (*name, "PAT", None, shape, n - shaped)


def told(df):
    return sorted(((*r[:3], r[3] and tuple(r[3]), *r[4:]) for r in df.collect()), key=str)


@pytest.mark.parametrize("table", ["customer", "supplier", "part", "orders", "nation", "crm_customer"])
def test_drafts_equal_plain_python(spark, odd, table):
    df = TableFolder(spark, odd)(table)
    assert told(draft_rules(df, table)) == sorted(expected(df, table), key=str)


def test_drafts_of_odd_columns(spark, sf):
    # Made-up rows: a code of one shape with an outlier, a list with a rare value, blanks, and a column without values.
    rows = [(i, f"K{i:03}-x" if i else "?", "yes" if i % 2 else "no", None, " " if i % 4 else "é") for i in range(99)] + [(99, "K999-x", "maybe", None, None)]
    df = spark.createDataFrame(rows, "id int, code string, answer string, nothing string, `mostly blank` string")
    got = told(draft_rules(df, "t"))
    assert got == sorted(expected(df, "t"), key=str)
    assert ("T", "CODE", "PAT", None, "A999-a", 1) in got and ("T", "ANSWER", "LOV", ("no", "yes"), None, 1) in got
    assert draft_rules(df.limit(0), "t").count() == 0 and draft_rules(df.select(df.id.cast("double")), "t").count() == 0
    assert {r.table_name for r in draft_rules_job(spark, sf).collect()} == {"CUSTOMER", "SUPPLIER", "PART", "ORDERS", "LINEITEM"}


def test_drafts_of_a_table_with_many_rows(spark):
    # 95 times this many rows is more than a 32-bit integer holds.
    n = 23_000_000
    df = spark.range(n).select(F.when(F.col("id") > 0, "yes").alias("answer"))
    assert told(draft_rules(df, "t")) == [("T", "ANSWER", "LOV", ("yes",), None, 0), ("T", "ANSWER", "NOT_BLANK", None, None, 1)]
