"""Column checks on small made-up values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions import checks as chk


def run(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["ok"] for r in df.orderBy("i").select(fn(F.col("v")).alias("ok")).collect()]


def test_not_blank(spark):
    values = [None, "", " ", "   ", "\t", " ", "a", " a ", "\n"]
    assert run(spark, values, chk.not_blank) == [False, False, False, False, True, True, True, True, True]


def test_email_format(spark):
    values = [
        None, "", "jan@example.com", "invalid-email", "a..b@x.com", "A@B.CO", "a@b.c", "a b@x.com",
        "a@x.com\n", "jós@x.com", "a@@x.com", "a@x.com ",
    ]
    assert run(spark, values, chk.email_format) == [
        None, False, True, False, True, True, False, False, False, False, False, False,
    ]


def test_phone_format(spark):
    values = [None, "", "0612345678", "06-123-456", "061234567", "06123456789", "+31612345678", "0612345678\n", "0712345678"]
    assert run(spark, values, chk.phone_format) == [None, False, True, False, False, False, False, False, False]


def test_freshness(spark):
    as_of = dt.datetime(2025, 3, 1)
    values = [None, dt.date(2024, 3, 1), dt.date(2024, 2, 29), dt.date(2026, 1, 1), dt.date(2020, 1, 1)]
    assert run(spark, values, lambda c: chk.freshness(c, as_of), "date") == [None, True, False, True, False]
    leap = dt.datetime(2024, 2, 29)
    assert run(spark, [dt.date(2023, 2, 28), dt.date(2023, 2, 27)], lambda c: chk.freshness(c, leap), "date") == [True, False]


def test_email_syntax(spark):
    long_local = "a" * 65 + "@x.com"
    values = [
        None, "test@gmail.com", "testgmail.com", "a..b@x.com", "a@localhost", "a b@x.com", "a@x.com.", "A@X.COM",
        long_local, "jós@x.com", "a@-x.com", "a@x-.com", "a@x.c0m", "o'brien+tag@mail.example.org",
    ]
    assert run(spark, values, chk.email_syntax) == [
        None, True, False, False, False, False, False, True, False, False, False, False, False, True,
    ]


@pytest.mark.parametrize("pattern,value,ok", [
    ("^[0-9]{4} [A-Z]{2}$", "1234 AB", True), ("^[0-9]{4} [A-Z]{2}$", "1234AB", False),
    ("^[0-9]{4} [A-Z]{2}$", "1234 ab", False), ("[0-9]+", "12a", False),
])
def test_full_match(spark, pattern, value, ok):
    assert run(spark, [value], lambda c: chk.full_match(c, pattern)) == [ok]


def test_registry_uses_session_function(spark):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION is_even_len(v STRING) RETURNS BOOLEAN RETURN length(v) % 2 = 0")
    reg = chk.CheckRegistry(spark)
    assert reg.known("is_even_len") and not reg.known("NO_SUCH_FUNCTION")
    ctx = chk.CheckContext(as_of=dt.datetime(2025, 3, 1))
    assert run(spark, ["ab", "abc"], lambda c: reg.build("is_even_len", c, ctx)) == [True, False]
