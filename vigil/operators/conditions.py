"""Checks of declarative rules with any operator: counts per rule and the rows that break them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.conditions import RefusedRule, condition
from vigil.functions.text import value_as_text

REPORT = (
    "rule_code string, column_name string, operator string, supported boolean, nb_rows_checked bigint,"
    " nb_rows_invalid bigint, problem string"
)
VIOLATIONS = "rule_code string, column_name string, record_id string, value string"


@dataclass(frozen=True)
class ConditionRule:
    """A rule ``column operator expression`` that every value of the column should meet."""

    rule_code: str
    column_name: str
    operator: str
    expression: str


def readable_rules(df: DataFrame, rules: list[ConditionRule]) -> tuple[list[tuple[ConditionRule, str, Column]], dict[str, str]]:
    """Rules that can be checked on ``df``, with their column and condition, and the problems of the others by code."""
    names, good, problems = {c.upper(): c for c in df.columns}, [], {}
    for rule in rules:
        column = names.get(rule.column_name.upper())
        try:
            if column is None:
                raise RefusedRule(f"column {rule.column_name} not found")
            good.append((rule, column, condition(F.col(column), df.schema[column].dataType, rule.operator, rule.expression)))
        except RefusedRule as reason:
            problems[rule.rule_code] = str(reason)
    return good, problems


def check_conditions(df: DataFrame, key: str, rules: list[ConditionRule]) -> tuple[DataFrame, DataFrame]:
    """Check every rule on ``df``; rule codes must differ.

    Returns the report, one row a rule, and the violating rows as (rule_code,
    column_name, record_id, value).  A value breaks a rule when it is not NULL
    and the condition is false.  A rule that cannot be read has ``supported``
    false, no counts and a ``problem``; the others still run.  All counts come
    from one scan, and so do all violations.
    """
    spark = df.sparkSession
    good, problems = readable_rules(df, rules)
    counts = [
        count for i, (_, column, holds) in enumerate(good)
        for count in (F.count(column).alias(f"n{i}"), F.count_if(~holds).alias(f"bad{i}"))
    ]
    told = df.agg(*counts).first() if counts else []
    found = {rule.rule_code: (told[2 * i], told[2 * i + 1]) for i, (rule, *_) in enumerate(good)}
    report = spark.createDataFrame([
        (r.rule_code, r.column_name.upper(), r.operator, r.rule_code in found, *found.get(r.rule_code, (None, None)), problems.get(r.rule_code))
        for r in rules
    ], REPORT)
    if not good:
        return report, spark.createDataFrame([], VIOLATIONS)
    broken = [
        F.struct(
            F.lit(rule.rule_code).alias("rule_code"), F.lit(column.upper()).alias("column_name"),
            value_as_text(F.col(column), df.schema[column].dataType).alias("value"), F.coalesce(~holds, F.lit(False)).alias("broken"),
        )
        for rule, column, holds in good
    ]
    rows = df.select(F.col(key).cast("string").alias("record_id"), F.inline(F.array(*broken))).where("broken")
    return report, rows.select("rule_code", "column_name", "record_id", "value")
