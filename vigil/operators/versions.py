"""Work on tables that keep several versions of a record: change logs, past states,
gates and before-and-after comparisons."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.checks import CheckRegistry
from vigil.functions.text import value_as_text
from vigil.operators.catalog import CLEANER, VALIDATOR, Check
from vigil.operators.pipeline import pattern_test
from vigil.operators.repair import clean_lov, readable_checks, violates
from vigil.operators.validate import CheckError, RunContext, plan_checks


def change_log(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per record, version and column that changed: old and new value as text.

    Each version of a record is compared with the one before it; the first gives no rows.
    Text compares exactly and NULL equals only NULL.  Copies are dropped while they are
    counted together, before rows are shuffled.
    """
    others = [f for f in df.schema if f.name not in (key, version)]
    texts = F.array(*[value_as_text(F.col(f.name), f.dataType) for f in others])
    own = Window.partitionBy(key).orderBy(version)
    versions = df.groupBy(key, version).agg(F.max(texts).alias("new"))
    compared = versions.withColumns({"old": F.lag("new").over(own)}).where("old is not null and old != new")
    columns = F.array(*[
        F.struct(F.lit(f.name.lower()).alias("column_name"), F.col("old")[i].alias("old_value"), F.col("new")[i].alias("new_value"))
        for i, f in enumerate(others)
    ])
    return (
        compared.select(key, F.col(version).alias("changed_at"), F.inline(columns))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def quality_at(
    df: DataFrame, key: str, version: str, days: list[dt.date], checks: list[Check], registry: CheckRegistry
) -> DataFrame:
    """Pass rates of today's checks on the records as they stood at the start of each day.

    All days come from one scan.  Checks are worked out on every version before the
    shuffle, so only their results move, and of a record's versions each task sends on
    the newest for every day.  A day without records, and a check that cannot be
    evaluated, give no rows.
    """
    checks = list({(c.column_name.upper(), c.rule_code): c for c in checks}.values())
    states, planned = [], []
    for i, day in enumerate(days):
        start = dt.datetime.combine(day, dt.time())
        planned, _ = plan_checks(df, checks, registry, RunContext(run_id="", run_at=start))
        known = F.when(F.col(version) <= F.lit(start).cast("timestamp_ntz"), F.col(version))
        told = F.array(*[expression.cast("boolean") for _, expression in planned]).cast("array<boolean>")
        states.append(F.max_by(F.when(known.isNotNull(), told), known).alias(f"s{i}"))
    records = df.groupBy(key).agg(*states)
    by_day = records.select(F.inline(F.array(*[F.struct(F.lit(day).alias("as_of_date"), F.col(f"s{i}").alias("told")) for i, day in enumerate(days)])))
    names = F.array(*[F.struct(F.lit(c.column_name.upper()).alias("column_name"), F.lit(c.rule_code).alias("rule_code")) for c, _ in planned])
    counts = by_day.select("as_of_date", F.posexplode("told").alias("check", "ok")).groupBy("as_of_date", "check").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("ok").alias("valid"), F.count_if(~F.col("ok")).alias("invalid"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )
    empty = F.array().cast("array<struct<column_name:string,rule_code:string>>")
    return counts.withColumn("name", F.get(names if planned else empty, F.col("check"))).select(
        "as_of_date", "name.column_name", "name.rule_code", "customers", "valid", "invalid", "unknown",
        F.try_divide(F.col("valid"), F.col("valid") + F.col("invalid")).alias("pass_rate"),
    )


def gate(df: DataFrame, checks: list[Check], registry: CheckRegistry, ctx: RunContext) -> tuple[DataFrame, list[CheckError]]:
    """Add ``accepted`` and ``failed_checks`` (``COLUMN:CODE``, sorted) to every row.

    Only a check that is false fails a row; one that is NULL or cannot be evaluated does
    not.  The latter are returned.
    """
    planned, errors = plan_checks(df, checks, registry, ctx)
    failed = [F.when(~told.cast("boolean"), F.lit(f"{c.column_name.upper()}:{c.rule_code}")) for c, told in planned]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*failed).cast("array<string>"))))
    return df.withColumn("failed_checks", reasons).withColumn("accepted", F.size("failed_checks") == 0), errors


@dataclass(frozen=True)
class _Judge:
    """A check's verdict on a row, whatever kind of rule it is."""

    rule_set: str
    check: Check
    verdict: Column


def _judges(df: DataFrame, validator: list[Check], cleaner: list[Check], registry: CheckRegistry, ctx: RunContext) -> list[_Judge]:
    names = {c.upper(): c for c in df.columns}
    planned, _ = plan_checks(df, validator, registry, ctx)
    judges = [_Judge(VALIDATOR, c, told.cast("boolean")) for c, told in planned]
    for check in cleaner:
        column = names.get(check.column_name.upper())
        if column is None or (check.kind == "LOV" and not readable_checks(df, [check])[0]):
            continue
        c = F.col(column)
        ok = ~violates(c, df.schema[column].dataType, check) if check.kind == "LOV" else F.coalesce(pattern_test(c, check.expression), F.lit(False))
        judges.append(_Judge(CLEANER, check, F.when(c.isNotNull(), ok)))
    return judges


def repair_effect(
    df: DataFrame, table: str, key: str, validator: list[Check], cleaner: list[Check], registry: CheckRegistry, ctx: RunContext
) -> DataFrame:
    """What list repair does to every check of a table: valid and invalid rows before and after.

    The verdicts before travel with the row through the repair, so rows need no key to be
    compared and the table is read once.  Checks that cannot be evaluated give no row.
    """
    judges = _judges(df, validator, cleaner, registry, ctx)
    both = lambda: F.array(*[j.verdict for j in judges]).cast("array<boolean>")
    cleaned = clean_lov(df.withColumn("__before", both()), table, key, [c for c in cleaner if c.kind == "LOV"]).cleaned
    told = cleaned.select(F.col("__before").alias("before"), both().alias("after"))
    counts = [F.count(F.lit(1)).alias("n")]
    for i in range(len(judges)):
        before, after = F.col("before")[i], F.col("after")[i]
        counts += [
            F.count_if(c).alias(f"{name}{i}")
            for name, c in (("vb", before), ("va", after), ("ib", ~before), ("ia", ~after), ("fixed", ~before & after))
        ]
    rows = [
        F.struct(
            F.lit(j.rule_set).alias("rule_set"), F.lit(j.check.column_name.upper()).alias("column_name"), F.lit(j.check.rule_code).alias("rule_code"),
            F.col("n").alias("total_records"), F.col(f"vb{i}").alias("valid_before"), F.col(f"va{i}").alias("valid_after"),
            F.col(f"ib{i}").alias("invalid_before"), F.col(f"ia{i}").alias("invalid_after"), F.col(f"fixed{i}").alias("fixed_records"),
        )
        for i, j in enumerate(judges)
    ]
    empty = F.array().cast(
        "array<struct<rule_set:string,column_name:string,rule_code:string,total_records:bigint,valid_before:bigint,"
        "valid_after:bigint,invalid_before:bigint,invalid_after:bigint,fixed_records:bigint>>"
    )
    return told.agg(*counts).select(F.inline(F.array(*rows) if rows else empty))


def due_checks(
    df: DataFrame, key: str, version: str, results: DataFrame, checks: list[Check], registry: CheckRegistry, ctx: RunContext
) -> DataFrame:
    """Checks without a verdict since the checked column took its current value, with their result now.

    ``df`` holds the versions of the records, ``results`` this table's verdicts so far.
    A later version that leaves a column alone makes none of its checks due, nor does the
    passing of time.  Checks are worked out before the shuffle; one row a record and one
    a checked record id meet in the join.  Checks that cannot be evaluated are left out.
    """
    planned, _ = plan_checks(df, list({(c.column_name.upper(), c.rule_code): c for c in checks}.values()), registry, ctx)
    fields = {f.name.upper(): f for f in df.schema}
    texts = [value_as_text(F.col(fields[c.column_name.upper()].name), fields[c.column_name.upper()].dataType) for c, _ in planned]
    told = F.array(*[expression.cast("boolean") for _, expression in planned]).cast("array<boolean>")
    row = F.struct(F.array(*texts).cast("array<string>").alias("texts"), told.alias("told"))
    versions = df.groupBy(key, version).agg(F.max(row).alias("row")).select(key, version, "row.*")
    stepped = versions.withColumn("before", F.lag("texts").over(Window.partitionBy(key).orderBy(version)))
    since, last, due = [], [], []
    for i, (check, _) in enumerate(planned):
        moved = F.col("before").isNull() | ~F.col("before")[i].eqNullSafe(F.col("texts")[i])
        since.append(F.max(F.when(moved, F.col(version))).alias(f"since{i}"))
        own = (F.upper("column_name") == check.column_name.upper()) & (F.col("rule_code") == check.rule_code)
        last.append(F.max(F.when(own, F.col("validation_timestamp"))).alias(f"last{i}"))
        due.append(F.struct(
            F.lit(check.column_name.upper()).alias("column_name"), F.lit(check.rule_code).alias("rule_code"),
            F.col(f"since{i}").alias("value_since"), F.col(f"last{i}").alias("last_checked_at"), F.col("told")[i].alias("is_valid"),
        ))
    empty = F.array().cast(
        "array<struct<column_name:string,rule_code:string,value_since:timestamp_ntz,last_checked_at:timestamp_ntz,is_valid:boolean>>"
    )
    records = stepped.groupBy(key).agg(F.max_by("told", version).alias("told"), *since)
    checked = results.where(F.col("error_message").isNull()).groupBy("record_id").agg(F.count(F.lit(1)).alias("n"), *last)
    return (
        records.join(checked, F.col(key).cast("string") == F.col("record_id"), "left")
        .select(key, F.inline(F.array(*due) if due else empty))
        .where(F.col("last_checked_at").isNull() | (F.col("last_checked_at") < F.col("value_since")))
    )
