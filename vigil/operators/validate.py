"""Validation runs: one verdict per row and check, written under one run id.

A table is validated in a single scan: every check becomes one boolean
Column, and ``inline(array(struct(...)))`` turns each input row into one
verdict row per check.  The plan is a scan and a projection, with no
exchange, so it runs at the speed of reading the table.  A check that cannot
be evaluated becomes one error verdict and the run goes on.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.checks import CheckContext, CheckRegistry
from vigil.operators.catalog import Check, Skipped
from vigil.sources.store import VERDICT_COLUMNS, VERDICT_SCHEMA, AppendLog, VerdictStore

ERROR_RECORD_ID = "ERROR"


def make_run_id(run_at: dt.datetime, unique: bool = False) -> str:
    """``DQ_`` and the epoch seconds of the run start.

    Two runs started in the same second would share that id; ``unique`` adds
    random digits so they cannot.
    """
    seconds = int(run_at.replace(tzinfo=dt.timezone.utc).timestamp())
    return f"DQ_{seconds}" + (f"{secrets.randbelow(10**6):06d}" if unique else "")


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one validation run."""

    run_id: str
    run_at: dt.datetime
    session_id: str = field(default_factory=lambda: str(secrets.randbelow(10**11) + 10**11))
    #: The date checks measure age against; the run time when not given.
    as_of: dt.datetime | None = None

    @property
    def check_context(self) -> CheckContext:
        return CheckContext(as_of=self.as_of or self.run_at)


@dataclass(frozen=True)
class CheckError:
    """A check that could not be evaluated."""

    check: Check
    message: str


def record_id(key: list[str]) -> Column:
    """The checked row's key as text: decimal for one integer key, JSON if composite."""
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.to_json(F.struct(*[F.col(k) for k in key]))


def _resolve_column(df: DataFrame, name: str) -> str | None:
    by_upper = {c.upper(): c for c in df.columns}
    return by_upper.get(name.upper())


def plan_checks(
    df: DataFrame, checks: list[Check], registry: CheckRegistry, ctx: RunContext
) -> tuple[list[tuple[Check, Column]], list[CheckError]]:
    """Build each check's Column and analyse it alone.

    Unknown functions, missing columns and expressions that fail analysis
    become errors here, so one bad check cannot stop the fused scan.
    """
    good: list[tuple[Check, Column]] = []
    errors: list[CheckError] = []
    for check in checks:
        column = _resolve_column(df, check.column_name)
        if column is None:
            errors.append(CheckError(check, f"column {check.column_name} not found in {check.object_name}"))
            continue
        if not registry.known(check.function_name):
            errors.append(CheckError(check, f"unknown check function {check.function_name}"))
            continue
        try:
            expr = registry.build(check.function_name, F.col(column), ctx.check_context)
            df.select(expr.alias("v")).schema  # analyse now
        except (AnalysisException, KeyError, TypeError, ValueError) as exc:
            errors.append(CheckError(check, f"check {check.function_name} failed: {str(exc).splitlines()[0]}"))
            continue
        good.append((check, expr))
    return good, errors


def verdict_rows(
    df: DataFrame, table_name: str, key: list[str], planned: list[tuple[Check, Column]], ctx: RunContext
) -> DataFrame:
    """One verdict per input row and planned check, from a single scan."""
    spark = df.sparkSession
    if not planned:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    # Check values are projected first and exploded after, so session SQL
    # functions (which may not sit inside a generator) work like built-ins.
    values = df.select(
        record_id(key).alias("record_id"), *[expr.alias(f"__v{i}") for i, (_, expr) in enumerate(planned)]
    )
    per_check = F.array(
        *[
            F.struct(
                F.lit(check.column_name.upper()).alias("column_name"),
                F.lit(check.rule_code).alias("rule_code"),
                F.col(f"__v{i}").cast("boolean").alias("is_valid"),
            )
            for i, (check, _) in enumerate(planned)
        ]
    )
    exploded = values.select("record_id", F.inline(per_check))
    return exploded.select(
        F.lit(ctx.run_id).alias("validation_id"),
        F.lit(table_name.upper()).alias("table_name"),
        "column_name",
        "rule_code",
        "record_id",
        "is_valid",
        F.lit(None).cast("string").alias("error_message"),
        F.lit(ctx.run_at).cast("timestamp_ntz").alias("validation_timestamp"),
    )


def error_rows(spark: SparkSession, errors: list[CheckError], ctx: RunContext) -> DataFrame:
    """One error verdict per failed check: record ``ERROR``, invalid, with a message."""
    rows = [
        (ctx.run_id, e.check.object_name.upper(), e.check.column_name.upper(), e.check.rule_code,
         ERROR_RECORD_ID, False, e.message, ctx.run_at)
        for e in errors
    ]
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def validate_table(
    df: DataFrame, table_name: str, key: list[str], checks: list[Check], registry: CheckRegistry,
    ctx: RunContext,
) -> tuple[DataFrame, list[CheckError]]:
    """Verdicts for one table (lazy), and the checks that could not be planned.

    The returned DataFrame holds the verdict rows and one error row per
    failed check.
    """
    planned, errors = plan_checks(df, checks, registry, ctx)
    verdicts = verdict_rows(df, table_name, key, planned, ctx)
    if errors:
        verdicts = verdicts.unionByName(error_rows(df.sparkSession, errors, ctx))
    return verdicts, errors


@dataclass
class TableInput:
    """A subject table of a schema run: its rows and its key columns."""

    df: DataFrame
    key: list[str]


def validate_schema(
    tables: dict[str, TableInput], checks: list[Check], registry: CheckRegistry, ctx: RunContext
) -> tuple[DataFrame, list[CheckError]]:
    """Validate every table that has checks, under one run id.

    Checks on objects missing from ``tables`` become error rows.
    """
    by_object: dict[str, list[Check]] = {}
    for check in checks:
        by_object.setdefault(check.object_name.upper(), []).append(check)
    spark = next(iter(tables.values())).df.sparkSession if tables else None
    parts: list[DataFrame] = []
    all_errors: list[CheckError] = []
    known = {name.upper(): t for name, t in tables.items()}
    for obj, obj_checks in sorted(by_object.items()):
        if obj not in known:
            missing = [CheckError(c, f"table {obj} not found") for c in obj_checks]
            all_errors.extend(missing)
            if spark is not None:
                parts.append(error_rows(spark, missing, ctx))
            continue
        verdicts, errors = validate_table(known[obj].df, obj, known[obj].key, obj_checks, registry, ctx)
        parts.append(verdicts)
        all_errors.extend(errors)
    if not parts:
        if spark is None:
            raise ValueError("no tables to validate")
        return spark.createDataFrame([], VERDICT_SCHEMA), all_errors
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, all_errors


def run_status(results: DataFrame) -> DataFrame:
    """Per run: verdicts written, checks in error, time range and status.

    Two aggregation levels (per check, then per run) keep the distinct count
    of failing checks a plain partial aggregate.
    """
    per_check = results.groupBy("validation_id", "table_name", "column_name", "rule_code").agg(
        F.count_if(F.col("record_id") != ERROR_RECORD_ID).alias("n_records"),
        F.max((F.col("record_id") == ERROR_RECORD_ID).cast("int")).alias("has_error"),
        F.min("validation_timestamp").alias("started_at"),
        F.max("validation_timestamp").alias("finished_at"),
    )
    per_run = per_check.groupBy("validation_id").agg(
        F.sum("n_records").cast("bigint").alias("records_processed"),
        F.sum("has_error").cast("bigint").alias("rules_in_error"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )
    return per_run.withColumn(
        "status",
        F.when((F.col("records_processed") > 0) | (F.col("rules_in_error") > 0), F.lit("COMPLETED")).otherwise(
            F.lit("NO_RULES_FOUND")
        ),
    )


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule_code", T.StringType()),
        T.StructField("verdicts", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_log_rows(
    spark: SparkSession, ctx: RunContext, checks: list[Check], skipped: list[Skipped],
    errors: list[CheckError], counts: dict[tuple[str, str, str], int], procedure: str = "VALIDATE_DATA_QUALITY",
) -> DataFrame:
    """The step log of one run: start, each binding found or skipped, each check
    completed or failed, and the end.  ``counts`` maps (table, column, rule) to
    the verdicts written for that check."""
    rows: list[tuple] = []
    failed = {(e.check.object_name.upper(), e.check.column_name.upper(), e.check.rule_code) for e in errors}

    def add(step, level, obj, col, code, verdicts, message):
        rows.append((step, level, obj, col, code, verdicts, message))

    add("START", "INFO", None, None, None, None, f"validation run {ctx.run_id} started")
    bindings = [(c.object_name, c.column_name, c.rule_code, "OK", c) for c in checks] + [
        (s.object_name, s.column_name, s.rule_code, s.status, None) for s in skipped
    ]
    for obj, col, code, status, check in sorted(bindings, key=lambda b: (b[0], b[1], b[2] or "")):
        if status == "OK":
            add("RULE_FOUND", "INFO", obj, col, code, None, f"rule {code} uses {check.function_name}")
        else:
            reason = "is inactive" if status == "INACTIVE" else "was not found"
            add("RULE_NOT_FOUND", "WARNING", obj, col, code, None, f"rule {code} {reason}; binding skipped")
    for check in sorted(checks, key=lambda c: (c.object_name, c.column_name, c.rule_code)):
        k = (check.object_name.upper(), check.column_name.upper(), check.rule_code)
        if k in failed:
            msg = next(e.message for e in errors if (e.check.object_name.upper(), e.check.column_name.upper(), e.check.rule_code) == k)
            add("RULE_ERROR", "ERROR", *k, None, msg)
        else:
            n = counts.get(k, 0)
            add("RULE_COMPLETE", "INFO", *k, n, f"{n} verdicts written")
    total = sum(n for k, n in counts.items() if k not in failed)
    add("COMPLETE", "INFO", None, None, None, total, f"validation run {ctx.run_id} completed: {total} verdicts")
    logged = [
        (ctx.session_id, i + 1, ctx.run_at + dt.timedelta(microseconds=i), procedure, *r)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(logged, RUN_LOG_SCHEMA)


@dataclass
class RunOutcome:
    """What a written run leaves behind.

    ``verdicts`` reads the run's partition as written; a later write of the
    same run id replaces those files, so read it again after a rerun.
    """

    verdicts: DataFrame
    status: DataFrame
    log: DataFrame
    errors: list[CheckError]


def _runtime_isolated(
    tables: dict[str, TableInput], checks: list[Check], registry: CheckRegistry, ctx: RunContext,
    store: VerdictStore, add: bool = False,
) -> list[CheckError]:
    """Write check by check after the fused write failed at run time.

    Each check that still fails is replaced by its single error row; the
    others are written.  Only reached on failure, so the normal path keeps
    its single scan.
    """
    spark = next(iter(tables.values())).df.sparkSession
    good_parts: list[DataFrame] = []
    errors: list[CheckError] = []
    known = {name.upper(): t for name, t in tables.items()}
    for check in checks:
        t = known.get(check.object_name.upper())
        if t is None:
            errors.append(CheckError(check, f"table {check.object_name} not found"))
            continue
        verdicts, errs = validate_table(t.df, check.object_name, t.key, [check], registry, ctx)
        if errs:
            errors.extend(errs)
            continue
        try:
            verdicts.write.format("noop").mode("overwrite").save()
            good_parts.append(verdicts)
        except Exception as exc:
            errors.append(CheckError(check, f"check {check.function_name} failed while running: {str(exc).splitlines()[0]}"))
    out = error_rows(spark, errors, ctx)
    for p in good_parts:
        out = out.unionByName(p)
    store.write_run(out, add)
    return errors


def run_validation(
    tables: dict[str, TableInput], checks: list[Check], skipped: list[Skipped], registry: CheckRegistry,
    ctx: RunContext, store: VerdictStore, run_log: AppendLog | None = None, add: bool = False,
) -> RunOutcome:
    """Validate, write the run's partition of the store, log the steps.

    Re-running with the same run id replaces that run's partition only.  With
    ``add`` the verdicts join those that the run id already has.
    """
    verdicts, errors = validate_schema(tables, checks, registry, ctx)
    try:
        store.write_run(verdicts, add)
    except Exception:
        errors = _runtime_isolated(tables, checks, registry, ctx, store, add)
    written = store.read_run(ctx.run_id)
    counts = {
        (r["table_name"], r["column_name"], r["rule_code"]): r["n"]
        for r in written.where(F.col("record_id") != ERROR_RECORD_ID)
        .groupBy("table_name", "column_name", "rule_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    spark = written.sparkSession
    log = run_log_rows(spark, ctx, checks, skipped, errors, counts)
    if run_log is not None:
        run_log.append(log)
    return RunOutcome(verdicts=written, status=run_status(written), log=log, errors=errors)


def resume_validation(
    tables: dict[str, TableInput], checks: list[Check], skipped: list[Skipped], registry: CheckRegistry,
    ctx: RunContext, store: VerdictStore, run_log: AppendLog | None = None,
) -> tuple[RunOutcome, bool]:
    """Run again under the same run id after a stop part way.

    A run whose id already has a partition in the store is unfinished (or
    being repeated); the new attempt replaces exactly that partition, so the
    store ends with one complete verdict set and every other run untouched.
    Returns the outcome and whether an earlier attempt was found.
    """
    restarted = ctx.run_id in store.run_ids()
    if restarted and run_log is not None:
        spark = next(iter(tables.values())).df.sparkSession
        note = [(ctx.session_id, 0, ctx.run_at, "VALIDATE_DATA_QUALITY", "RESTART", "WARNING", None, None, None, None,
                 f"run {ctx.run_id} found unfinished; its partial verdicts are replaced")]
        run_log.append(spark.createDataFrame(note, RUN_LOG_SCHEMA))
    return run_validation(tables, checks, skipped, registry, ctx, store, run_log), restarted


def failing_changes(
    df: DataFrame, table_name: str, key: list[str], before: list[Check], after: list[Check],
    bindings: list[tuple[str, str]], registry: CheckRegistry, ctx: RunContext,
) -> tuple[DataFrame, DataFrame]:
    """What a change of rules does to a table: counts per binding, and the rows concerned.

    ``bindings`` are (column, rule code) pairs; ``before`` and ``after`` hold their checks
    under the old and the new rules, if they have one.  A row fails if its check is
    false.  A binding without a check, or with one that cannot be evaluated, fails none.
    The second table has a row for each record that starts or stops failing a check.
    """
    sides = []
    for checks in (before, after):
        planned, _ = plan_checks(df, checks, registry, ctx)
        sides.append({(c.column_name.upper(), c.rule_code): (c, told) for c, told in planned})
    fails = [
        F.coalesce(~side[b][1].cast("boolean"), F.lit(False)).alias(f"{name}{i}") if b in side else F.lit(False).alias(f"{name}{i}")
        for name, side in zip("ba", sides) for i, b in enumerate(bindings)
    ]
    functions = [{(c.column_name.upper(), c.rule_code): c.function_name for c in checks} for checks in (before, after)]
    told = df.select(record_id(key).alias("record_id"), *fails)
    sums, rows, changes = [], [], []
    for i, (column, code) in enumerate(bindings):
        old, new = F.col(f"b{i}"), F.col(f"a{i}")
        name = [F.lit(table_name.upper()).alias("table_name"), F.lit(column).alias("column_name"), F.lit(code).alias("rule_code")]
        counts = {"failing_before": old, "failing_after": new, "newly_failing": new & ~old, "no_longer_failing": old & ~new}
        sums += [F.count_if(c).alias(f"{n}{i}") for n, c in counts.items()]
        rows.append(F.struct(
            *name, *[F.lit(f.get((column, code))).cast("string").alias(f"function_{n}") for n, f in zip(("before", "after"), functions)],
            *[F.col(f"{n}{i}").alias(n) for n in counts],
        ))
        changes.append(F.struct(*name, old.alias("failed_before"), new.alias("fails_after")))
    changed = told.select("record_id", F.inline(F.array(*changes))).where("failed_before != fails_after")
    return told.agg(*sums).select(F.inline(F.array(*rows))), changed


def validation_summary_of(verdicts: DataFrame) -> DataFrame:
    """Total, valid, invalid and error verdicts per table, column and rule."""
    no_error = F.col("error_message").isNull()
    return (
        verdicts.groupBy("table_name", "column_name", "rule_code")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("is_valid") & no_error).alias("valid_records"),
            F.count_if(~F.col("is_valid") & no_error).alias("invalid_records"),
            F.count_if(~no_error).alias("error_records"),
        )
        .orderBy("table_name", "column_name", "rule_code")
    )


__all__ = [
    "VERDICT_COLUMNS", "RunContext", "CheckError", "TableInput", "RunOutcome", "make_run_id",
    "plan_checks", "verdict_rows", "error_rows", "validate_table", "validate_schema", "run_status",
    "run_log_rows", "run_validation", "resume_validation", "validation_summary_of", "record_id",
]
