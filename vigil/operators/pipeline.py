"""Cleaning stages beyond list repair: transformations, patterns,
deduplication and cross-column coherence, and the stage pipeline itself."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import checks as chk
from vigil.operators.catalog import Check

#: White space removed by ``strip_blanks``: space, tab, line feed, carriage return.
STRIP_CHARS = " \t\n\r"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, line feeds and carriage returns."""
    return F.btrim(c, F.lit(STRIP_CHARS))


def to_lower(c: Column) -> Column:
    return F.lower(c)


@dataclass(frozen=True)
class Transform:
    """One ordered column transformation."""

    column: str
    fn: Callable[[Column], Column]
    name: str


def transform_columns(df: DataFrame, transforms: list[Transform]) -> tuple[DataFrame, DataFrame]:
    """Apply transformations in order; report rows changed per column.

    NULL stays NULL.  The report counts, per transformed column, rows whose
    final value differs from the input value (one aggregate, no shuffle
    beyond the final merge of partial counts).
    """
    out = df
    touched: list[str] = []
    for t in transforms:
        out = out.withColumn(t.column, t.fn(F.col(t.column)))
        if t.column not in touched:
            touched.append(t.column)
    compare = df.select(
        *[(~t_expr(transforms, c).eqNullSafe(F.col(c))).alias(c) for c in touched]
    )
    report = compare.agg(*[F.count_if(F.col(c)).alias(c) for c in touched])
    report = report.select(
        F.inline(
            F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), F.col(c).cast("bigint").alias("rows_changed")) for c in touched])
        )
    )
    return out, report


def t_expr(transforms: list[Transform], column: str) -> Column:
    """The composed expression of all transforms on one column."""
    expr = F.col(column)
    for t in transforms:
        if t.column == column:
            expr = t.fn(expr)
    return expr


#: Text normalisation of customer rows: names, status and e-mail lose outer
#: white space, then e-mail and status are lower-cased.
CUSTOMER_TRANSFORMS = [
    Transform("c_first_name", strip_blanks, "strip"),
    Transform("c_last_name", strip_blanks, "strip"),
    Transform("status", strip_blanks, "strip"),
    Transform("c_email_address", strip_blanks, "strip"),
    Transform("c_email_address", to_lower, "lower"),
    Transform("status", to_lower, "lower"),
]


def dedup_by_key(df: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by``.

    An aggregate with ``max_by`` instead of a ranking window: partial
    aggregation runs before the shuffle, so older versions and copies of a
    hot key are dropped map-side and never meet in one task.
    """
    return dedup_with_counts(df, key, order_by).drop("__rows")


def dedup_with_counts(df: DataFrame, key: list[str], order_by: str | None) -> DataFrame:
    """As ``dedup_by_key``, plus ``__rows``: how many input rows the key had.
    Without ``order_by`` the greatest row by all other columns stays."""
    others = [c for c in df.columns if c not in key]
    kept = df.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.col(order_by) if order_by else F.struct(*others)).alias("__row"), F.count(F.lit(1)).alias("__rows")
    )
    return kept.select(*key, *[F.col(f"__row.{c}").alias(c) for c in others], "__rows").select(*df.columns, "__rows")


def pattern_test(c: Column, expression: str) -> Column:
    """A pattern rule's test: ``email``, ``ssn`` or a whole-value regular expression."""
    key = (expression or "").strip().lower()
    if key == "email":
        return chk.email_syntax(c)
    if key == "ssn":
        return chk.ssn_format(c)
    return chk.full_match(c, expression)


def check_patterns(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Per pattern binding: non-NULL values checked and those failing.

    One aggregate over one scan for all bindings of the table; values are
    never changed.  Bindings on missing columns report zeros.
    """
    spark = df.sparkSession
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
         T.StructField("rule_code", T.StringType()), T.StructField("nb_rows_checked", T.LongType()),
         T.StructField("nb_rows_invalid", T.LongType())]
    )
    if not checks:
        return spark.createDataFrame([], schema)
    by_upper = {c.upper(): c for c in df.columns}
    aggs = []
    for i, check in enumerate(checks):
        col = by_upper.get(check.column_name.upper())
        if col is None:
            aggs += [F.lit(0).alias(f"n{i}"), F.lit(0).alias(f"b{i}")]
            continue
        c = F.col(col)
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(c.isNotNull() & ~F.coalesce(pattern_test(c, check.expression), F.lit(False))).alias(f"b{i}")]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name.upper()).alias("table_name"),
                F.lit(check.column_name.upper()).alias("column_name"),
                F.lit(check.rule_code).alias("rule_code"),
                F.col(f"n{i}").cast("bigint").alias("nb_rows_checked"),
                F.col(f"b{i}").cast("bigint").alias("nb_rows_invalid"),
            )
            for i, check in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


@dataclass(frozen=True)
class Predicate:
    """A named cross-column predicate; NULL means it cannot be decided."""

    name: str
    expr: Column


def check_coherence(df: DataFrame, key: str, predicates: list[Predicate]) -> DataFrame:
    """One verdict row per input row and predicate, from one scan."""
    return df.select(
        F.col(key).cast("string").alias("record_id"),
        F.inline(F.array(*[F.struct(F.lit(p.name).alias("predicate"), p.expr.cast("boolean").alias("is_valid")) for p in predicates])),
    )


def customer_predicates(as_of) -> list[Predicate]:
    """Coherence rules of customer rows.

    GENDER_MATCHES_SALUTATION: Mr. and Sir need M, Mrs., Ms. and Miss need F.
    REGISTERED_AFTER_BIRTH: registration not before 1 January of the birth year.
    BIRTH_DATE_REAL: birth year, month and day form a date not after ``as_of``.
    """
    sal = F.col("c_salutation")
    gender = F.col("cust_c_gender")
    gender_ok = (
        F.when(sal.isNull() | gender.isNull(), F.lit(None).cast("boolean"))
        .when(sal.isin("Mr.", "Sir"), gender == "M")
        .when(sal.isin("Mrs.", "Ms.", "Miss"), gender == "F")
        .otherwise(F.lit(True))
    )
    year = F.col("c_birth_year")
    reg = F.col("registration_date")
    after_birth = F.when(year.isNull() | reg.isNull(), F.lit(None).cast("boolean")).otherwise(
        reg >= F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    )
    born = F.try_make_timestamp_ntz(year, F.col("c_birth_month"), F.col("c_birth_day"), F.lit(0), F.lit(0), F.lit(0))
    any_null = year.isNull() | F.col("c_birth_month").isNull() | F.col("c_birth_day").isNull()
    day = as_of.date() if hasattr(as_of, "date") else as_of
    real = F.when(any_null, F.lit(None).cast("boolean")).otherwise(
        born.isNotNull() & (born.cast("date") <= F.lit(day))
    )
    return [
        Predicate("GENDER_MATCHES_SALUTATION", gender_ok),
        Predicate("REGISTERED_AFTER_BIRTH", after_birth),
        Predicate("BIRTH_DATE_REAL", real),
    ]


STAGE_REPORT_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType()), T.StructField("table_name", T.StringType()),
     T.StructField("column_name", T.StringType()), T.StructField("rule_code", T.StringType()),
     T.StructField("nb_rows_cleaned", T.LongType()), T.StructField("nb_rows_changed", T.LongType())]
)


@dataclass
class StageResult:
    df: DataFrame
    report: DataFrame


Stage = Callable[[DataFrame], StageResult]


def transform_stage(table_name: str, transforms: list[Transform]) -> Stage:
    def run(df: DataFrame) -> StageResult:
        out, rep = transform_columns(df, transforms)
        return StageResult(
            out,
            rep.select(
                F.lit("TRANSFORM").alias("stage"), F.lit(table_name.upper()).alias("table_name"), "column_name",
                F.lit(None).cast("string").alias("rule_code"), F.col("rows_changed").alias("nb_rows_cleaned"),
                F.col("rows_changed").alias("nb_rows_changed"),
            ),
        )

    return run


def pattern_stage(table_name: str, checks: list[Check]) -> Stage:
    def run(df: DataFrame) -> StageResult:
        rep = check_patterns(df, table_name, checks)
        return StageResult(
            df,
            rep.select(
                F.lit("PATTERN").alias("stage"), "table_name", "column_name", "rule_code",
                F.col("nb_rows_invalid").alias("nb_rows_cleaned"), F.lit(0).cast("bigint").alias("nb_rows_changed"),
            ),
        )

    return run


def dedup_stage(table_name: str, key: list[str], order_by: str | None) -> Stage:
    def run(df: DataFrame) -> StageResult:
        counted = dedup_with_counts(df, key, order_by)
        rep = counted.agg(
            (F.sum("__rows") - F.count(F.lit(1))).cast("bigint").alias("removed")
        ).select(
            F.lit("DEDUP").alias("stage"), F.lit(table_name.upper()).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("rule_code"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("nb_rows_cleaned"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("nb_rows_changed"),
        )
        return StageResult(counted.drop("__rows"), rep)

    return run


def run_stages(
    df: DataFrame, stages: list[Stage], materialize: Callable[[DataFrame, bool], DataFrame] | None = None
) -> StageResult:
    """Run stages in order, each on the previous stage's output.

    ``materialize(frame, is_last)`` (for example a write and read back)
    cuts the lineage after each stage that changed the frame, so each report
    is computed from a stored table rather than by re-running earlier
    stages.  A stage that returns its input unchanged (a check-only stage)
    is not stored again.
    """
    reports = []
    current = df
    for pos, stage in enumerate(stages):
        res = stage(current)
        reports.append(res.report.select(*[f.name for f in STAGE_REPORT_SCHEMA.fields]))
        if materialize is not None and res.df is not current:
            current = materialize(res.df, pos == len(stages) - 1)
        else:
            current = res.df
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return StageResult(current, report)
