"""Text forms of values, and list literals stored as rule text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as rule text: integers in decimal, doubles in shortest round-trip
    form with at least one decimal (1.5, 3.0, -1.0), dates as YYYY-MM-DD,
    strings unchanged."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        as_double = c.cast("double")
        text = as_double.cast("string")
        # Spark writes large and tiny magnitudes in scientific notation; spell
        # those out through an exact decimal.
        plain = F.regexp_replace(
            F.regexp_replace(as_double.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
        )
        return F.when(text.contains("E"), plain).otherwise(text)
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def list_literal_entries(expression: Column) -> Column:
    """Entries of a list written as SQL text, such as ``('F', 'M', 'X')``.

    The outer parentheses go, the text is split at commas, and each entry loses
    surrounding blanks and single quotes; order is kept.
    """
    inner = F.regexp_replace(F.regexp_replace(expression, r"^\s*\(", ""), r"\)\s*$", "")
    return F.transform(F.split(inner, ","), lambda e: F.regexp_replace(e, r"^[\s']+|[\s']+$", ""))
