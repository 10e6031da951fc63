"""Reports over the verdict store: run summaries, scorecards, drill-downs,
trends and integrity checks.

Reports with few groups are aggregates with map-side partial aggregation;
those with nearly as many groups as verdicts deal the verdicts out by record
first (``dealt``).  Distinct counts are written as two aggregation levels so
no single task sees more than one group's partial results.  Joins to subject tables pre-aggregate
verdicts first and join on the integer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ordered import millis_between
from vigil.operators.sizing import broadcast_within, dealt
from vigil.operators.validate import ERROR_RECORD_ID, validation_summary_of

CHECK_KEY = ["table_name", "column_name", "rule_code"]


def validation_summary(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """Total, valid, invalid and error verdicts per check of one run (by default the latest), sorted."""
    rows = latest_run_rows(results) if run_id is None else results.where(F.col("validation_id") == F.lit(run_id))
    return validation_summary_of(rows)


def latest_run(results: DataFrame) -> DataFrame:
    """The run with the newest verdict (ties: greater id) and its row count."""
    per_run = results.groupBy("validation_id").agg(
        F.max("validation_timestamp").alias("last_verdict_at"), F.count(F.lit(1)).alias("total_checks")
    )
    return per_run.orderBy(F.desc("last_verdict_at"), F.desc("validation_id")).limit(1)


def latest_run_rows(results: DataFrame) -> DataFrame:
    """The verdict rows of the latest run (semi-join on a one-row result)."""
    latest = latest_run(results).select("validation_id")
    # ``latest`` is one row by construction.
    return results.join(F.broadcast(latest), "validation_id", "left_semi")


def current_check_rules(check_rules: DataFrame) -> DataFrame:
    """One row per validator rule code: latest created_date, ties larger function name."""
    return (
        check_rules.groupBy("rule_code")
        .agg(F.max_by(F.struct(*check_rules.columns), F.struct("created_date", "function_name")).alias("r"))
        .select("r.*")
    )


def rule_scorecard(results: DataFrame, check_rules: DataFrame) -> DataFrame:
    """Counts per check of the latest run, the rule's description and success %."""
    rows = latest_run_rows(results)
    per_check = rows.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
        F.count_if(F.col("error_message").isNotNull()).alias("error_count"),
    )
    rules = current_check_rules(check_rules).select("rule_code", "description")
    pct = F.round(
        F.col("valid_count").cast("decimal(20,0)") * F.lit(100) / F.col("total_records").cast("decimal(20,0)"), 2
    ).cast("double")
    return per_check.join(broadcast_within(rules), "rule_code").select(
        *CHECK_KEY, "description", "total_records", "valid_count", "invalid_count", "error_count",
        pct.alias("success_percentage"),
    )


def _record_key(col: str = "record_id"):
    return F.col(col).try_cast("bigint")


def join_to_subject(verdicts: DataFrame, subject: DataFrame, key: str) -> DataFrame:
    """Verdicts joined to subject rows on ``record_id`` = key as decimal text.

    The equi-join runs on the integer form of the record id (so a subject
    side already partitioned by its key is not shuffled again); the text
    comparison keeps exact text semantics (``007`` matches no key).
    """
    v = verdicts.withColumn("__rk", _record_key())
    joined = v.join(subject, (F.col("__rk") == subject[key]) & (F.col("record_id") == subject[key].cast("string")))
    return joined.drop("__rk")


def invalid_records(results: DataFrame, customers_newest: DataFrame, table_name: str = "CRM_CUSTOMER") -> DataFrame:
    """Failed verdicts of the latest run next to the customer's current values."""
    failed = latest_run_rows(results).where(
        (F.col("table_name") == table_name) & (F.col("is_valid") == F.lit(False)) & F.col("error_message").isNull()
    ).select(*CHECK_KEY, "record_id")
    cust = customers_newest.select("c_customer_sk", "c_email_address", "phone", "c_last_name", "registration_date")
    return join_to_subject(failed, cust, "c_customer_sk").select(
        *CHECK_KEY, "record_id", "c_email_address", "phone", "c_last_name", "registration_date"
    )


def pass_rate_trend(results: DataFrame) -> DataFrame:
    """Daily verdict outcomes per check over the whole history."""
    no_err = F.col("error_message").isNull()
    agg = results.groupBy(F.to_date("validation_timestamp").alias("day"), *CHECK_KEY).agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("is_valid") & no_err).alias("valid"),
        F.count_if(~F.col("is_valid") & no_err).alias("invalid"),
        F.count_if(F.col("is_valid").isNull()).alias("unknown"),
        F.count_if(~no_err).alias("errors"),
    )
    decided = F.col("valid") + F.col("invalid")
    return agg.withColumn(
        "pass_rate", F.when(decided > 0, F.col("valid") / decided).cast("double")
    )


def run_over_run_regressions(results: DataFrame) -> DataFrame:
    """Valid verdicts immediately followed by an invalid one, per record and check.

    The previous verdict is a lag per (check, record).  Copies of a verdict are
    neighbours in that order, as it covers all columns, so a copy follows a verdict
    like its own and adds no regression.
    """
    key = CHECK_KEY + ["record_id"]
    rows = results.where((F.col("record_id") != ERROR_RECORD_ID) & F.col("is_valid").isNotNull())
    order = ["validation_timestamp", "validation_id", "is_valid", "error_message"]
    marked = dealt(rows.select(*key, *order), *key)
    w = Window.partitionBy(*key).orderBy(*order)
    prev = marked.select(
        *key, "validation_id", "validation_timestamp", "is_valid",
        F.lag("is_valid").over(w).alias("prev_valid"),
        F.lag("validation_id").over(w).alias("prev_run"),
    )
    return prev.where(F.col("prev_valid") & ~F.col("is_valid")).select(
        *key, F.col("prev_run").alias("from_run"), F.col("validation_id").alias("to_run"),
        F.col("validation_timestamp").alias("to_at"),
    )


def newest_runs(results: DataFrame, n: int = 2) -> list[str]:
    """Ids of the ``n`` newest runs (by their newest verdict, ties to the
    greater id), oldest first.  One row per run reaches the driver."""
    per_run = results.groupBy("validation_id").agg(F.max("validation_timestamp").alias("t"))
    top = per_run.orderBy(F.desc("t"), F.desc("validation_id")).limit(n).collect()
    return [r["validation_id"] for r in reversed(top)]


def verdict_flips(results: DataFrame, older_run: str, newer_run: str) -> DataFrame:
    """Records whose verdict on a check differs between two runs.

    A run's verdict on a record is valid when every stored copy of it is
    valid; NULL verdicts and error rows do not count, and a record must be
    judged in both runs.  One aggregate per (check, record) gives both runs'
    verdicts; it combines map-side, so copies never travel more than once
    per task.  Columns: check, record_id, from_run, to_run, was_valid,
    now_valid.
    """
    run = F.col("validation_id")
    rows = results.where(
        run.isin(older_run, newer_run) & (F.col("record_id") != ERROR_RECORD_ID)
        & F.col("is_valid").isNotNull() & F.col("error_message").isNull()
    )
    both = rows.groupBy(*CHECK_KEY, "record_id").agg(
        F.bool_and(F.when(run == older_run, F.col("is_valid"))).alias("was_valid"),
        F.bool_and(F.when(run == newer_run, F.col("is_valid"))).alias("now_valid"),
    )
    return both.where(
        F.col("was_valid").isNotNull() & F.col("now_valid").isNotNull() & (F.col("was_valid") != F.col("now_valid"))
    ).select(
        *CHECK_KEY, "record_id", F.lit(older_run).alias("from_run"), F.lit(newer_run).alias("to_run"),
        "was_valid", "now_valid",
    )


def run_diff(results: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Records whose verdict on a check differs between two runs, with the values each run saw.

    ``results`` holds the checked value beside each verdict.  Verdicts count as in
    ``verdict_flips``.  Values are distinct and sorted, without NULLs.  Copies are
    combined before rows are shuffled.
    """
    run = F.col("validation_id")
    rows = results.where(
        run.isin(run_a, run_b) & (F.col("record_id") != ERROR_RECORD_ID) & F.col("is_valid").isNotNull() & F.col("error_message").isNull()
    )
    sides = []
    for side, name in (("a", run_a), ("b", run_b)):
        sides += [
            F.bool_and(F.when(run == name, F.col("is_valid"))).alias(f"valid_{side}"),
            F.array_sort(F.collect_set(F.when(run == name, F.col("checked_value")))).alias(f"values_{side}"),
        ]
    both = rows.groupBy(*CHECK_KEY, "record_id").agg(*sides)
    return both.where("valid_a != valid_b").select(*CHECK_KEY, "record_id", "valid_a", "valid_b", "values_a", "values_b")


def first_failure_per_record(results: DataFrame) -> DataFrame:
    """First and last failure, failure count and failing runs per record and check."""
    key = CHECK_KEY + ["record_id"]
    failed = results.where((F.col("is_valid") == F.lit(False)) & (F.col("record_id") != ERROR_RECORD_ID))
    per_run = failed.groupBy(*key, "validation_id").agg(
        F.min("validation_timestamp").alias("f"), F.max("validation_timestamp").alias("l"), F.count(F.lit(1)).alias("n")
    )
    return per_run.groupBy(*key).agg(
        F.min("f").alias("first_failed_at"), F.max("l").alias("last_failed_at"),
        F.sum("n").cast("bigint").alias("n_failed"), F.count(F.lit(1)).alias("n_runs"),
    )


def worst_records(results: DataFrame, table_name: str = "CRM_CUSTOMER", n: int = 100) -> DataFrame:
    """The ``n`` records with the most failed verdicts (copies once), ranked."""
    failed = results.where(
        (F.col("table_name") == table_name) & (F.col("is_valid") == F.lit(False)) & (F.col("record_id") != ERROR_RECORD_ID)
    ).dropDuplicates()
    per_check = failed.groupBy("record_id", "column_name", "rule_code").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_check.groupBy("record_id").agg(
        F.sum("n").cast("bigint").alias("n_failed"), F.count(F.lit(1)).alias("n_checks")
    )
    top = per_record.orderBy(F.desc("n_failed"), F.asc("record_id")).limit(n)
    # The window sees at most n rows (the limit above), never the history.
    w = Window.orderBy(F.desc("n_failed"), F.asc("record_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "record_id", "n_failed", "n_checks")


#: Flag columns of the wide customer quality row: (flag, column, rule code).
CUSTOMER_FLAGS = [
    ("email_not_blank", "C_EMAIL_ADDRESS", "R003"),
    ("email_format", "C_EMAIL_ADDRESS", "R001"),
    ("email_syntax", "C_EMAIL_ADDRESS", "R005"),
    ("phone_format", "PHONE", "R004"),
    ("registration_recent", "REGISTRATION_DATE", "R002"),
    ("last_name_not_blank", "C_LAST_NAME", "R003"),
]


def customer_quality_flags(results: DataFrame, table_name: str = "CRM_CUSTOMER", flags=CUSTOMER_FLAGS) -> DataFrame:
    """One wide row per record: the latest verdict of each named check.

    Latest means greatest timestamp, then greater run id, then false before
    true before NULL.  One aggregate per record: each flag is a ``max_by``
    whose ordering is NULL for other checks' rows.
    """
    rows = results.where((F.col("table_name") == table_name) & (F.col("record_id") != ERROR_RECORD_ID))
    rank = F.when(F.col("is_valid").isNull(), 0).when(F.col("is_valid"), 1).otherwise(2)
    order = F.struct("validation_timestamp", "validation_id", rank.alias("r"))
    aggs = []
    for name, column, code in flags:
        mine = (F.col("column_name") == column) & (F.col("rule_code") == code)
        aggs.append(F.max_by(F.col("is_valid"), F.when(mine, order)).alias(name))
        aggs.append(F.max(F.when(mine, F.lit(1))).alias(f"__has_{name}"))
    out = dealt(rows, "record_id").groupBy("record_id").agg(*aggs, F.max("validation_timestamp").alias("last_checked_at"))
    has_any = F.lit(False)
    for name, _, _ in flags:
        has_any = has_any | F.col(f"__has_{name}").isNotNull()
    return out.where(has_any).select("record_id", *[name for name, _, _ in flags], "last_checked_at")


def failure_rate_by_country(results: DataFrame, customers_newest: DataFrame, table_name: str = "CRM_CUSTOMER") -> DataFrame:
    """Invalid-verdict rate per rule and customer birth country.

    Verdicts are pre-aggregated per (record, rule) before the join, so the
    join carries one row per record and rule instead of the whole history.
    """
    decided = results.where(
        (F.col("table_name") == table_name) & F.col("is_valid").isNotNull() & F.col("error_message").isNull()
    )
    per_record = decided.groupBy("record_id", "rule_code").agg(
        F.count(F.lit(1)).alias("v"), F.count_if(~F.col("is_valid")).alias("i")
    )
    cust = customers_newest.select("c_customer_sk", "c_birth_country")
    joined = join_to_subject(per_record, cust, "c_customer_sk")
    return joined.groupBy("c_birth_country", "rule_code").agg(
        F.sum("v").cast("bigint").alias("verdicts"), F.sum("i").cast("bigint").alias("invalid")
    ).withColumn("invalid_rate", (F.col("invalid") / F.col("verdicts")).cast("double"))


def error_message_digest(results: DataFrame) -> DataFrame:
    """Error verdicts grouped by check and message, with runs and time range."""
    key = CHECK_KEY + ["error_message"]
    errs = results.where(F.col("error_message").isNotNull())
    per_run = errs.groupBy(*key, "validation_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("validation_timestamp").alias("f"), F.max("validation_timestamp").alias("l")
    )
    return per_run.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_runs"),
        F.min("f").alias("first_at"), F.max("l").alias("last_at"),
    )


def duplicate_verdicts(results: DataFrame) -> DataFrame:
    """Checks of one record stored more than once under one run id."""
    key = ["validation_id"] + CHECK_KEY + ["record_id"]
    rows = results.where(F.col("record_id") != ERROR_RECORD_ID).select(*key, "is_valid")
    g = dealt(rows, *key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("is_valid").cast("int")).alias("__max"),
        F.min(F.col("is_valid").cast("int")).alias("__min"),
        F.count_if(F.col("is_valid").isNull()).alias("__nulls"),
    )
    n_outcomes = (
        F.when(F.col("__max").isNull(), 0).when(F.col("__max") == F.col("__min"), 1).otherwise(2)
        + F.when(F.col("__nulls") > 0, 1).otherwise(0)
    ).cast("bigint")
    return g.where(F.col("n_rows") > 1).select(
        *key, "n_rows", n_outcomes.alias("n_outcomes"), (n_outcomes > 1).alias("conflicting")
    )


def pass_rate_anomalies(trend: DataFrame, lookback: int = 14, min_days: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Days whose pass rate is more than ``z_limit`` deviations from the previous
    ``lookback`` days of the same check (at least ``min_days`` needed)."""
    rated = trend.where(F.col("pass_rate").isNotNull())
    w = Window.partitionBy(*CHECK_KEY).orderBy("day").rowsBetween(-lookback, -1)
    base = rated.select(
        "day", *CHECK_KEY, "pass_rate",
        F.avg("pass_rate").over(w).alias("baseline_mean"),
        F.stddev_samp("pass_rate").over(w).alias("baseline_std"),
        F.count("pass_rate").over(w).alias("n_prior"),
    )
    scored = base.where((F.col("n_prior") >= min_days) & (F.col("baseline_std") > 0)).withColumn(
        "z", (F.col("pass_rate") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.where(F.abs("z") > z_limit).select("day", *CHECK_KEY, "pass_rate", "baseline_mean", "baseline_std", "z")


def sampled_pass_rate(results: DataFrame, run_id: str, sample_size: int = 20_000, seed: int = 7) -> DataFrame:
    """Pass rate per check of one run from a uniform sample without replacement.

    Each check draws ``min(population, sample_size)`` rows: a Bernoulli
    pre-sample at a rate set from the exact population (with a margin of ten
    standard deviations) is cut to the rows with the smallest random keys.
    The ranking window sees only the pre-sample, never a whole check.  With
    20,000 rows the standard error of a share is at most 0.0036, so the
    estimate lies within 0.02 of the exact share with probability far above
    0.99; a population within the sample size is taken whole (exact).
    """
    pop = results.where(
        (F.col("validation_id") == F.lit(run_id)) & F.col("is_valid").isNotNull() & F.col("error_message").isNull()
    ).select(*CHECK_KEY, "is_valid")
    sizes = pop.groupBy(*CHECK_KEY).agg(F.count(F.lit(1)).alias("n_pop"))
    k = float(sample_size)
    rate = F.least(F.lit(1.0), (F.lit(k) + F.lit(10.0) * F.sqrt(F.lit(k)) + F.lit(100.0)) / F.col("n_pop"))
    # One row per check of the run.
    keyed = pop.join(F.broadcast(sizes.withColumn("rate", rate)), CHECK_KEY).withColumn("u", F.rand(seed))
    pre = keyed.where(F.col("u") < F.col("rate"))
    w = Window.partitionBy(*CHECK_KEY).orderBy("u")
    picked = pre.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= sample_size)
    return picked.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("sample_size"), F.avg(F.col("is_valid").cast("double")).alias("est_pass_rate")
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """Row count, exact NULL count and approximate distinct count per column.

    One scan computes HyperLogLog++ sketches (relative error ``rsd``) for every
    column; columns whose estimate is small get an exact distinct count in a
    second scan of those columns only, so small counts are exact.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.approx_count_distinct(c, rsd).alias(f"d_{c}")]
    first = df.agg(*aggs).first()
    small = [c for c in df.columns if first[f"d_{c}"] <= exact_below]
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else None
    rows = [
        (c, int(first["__rows"]), int(first[f"n_{c}"]), float(exact[c] if c in small else first[f"d_{c}"]))
        for c in df.columns
    ]
    return spark.createDataFrame(rows, "column_name string, n_rows bigint, n_null bigint, approx_distinct double")


def purge_before(df: DataFrame, ts_column: str, cutoff, extra: "F.Column | None" = None) -> DataFrame:
    """Rows to keep after dropping those strictly before ``cutoff``.

    ``extra`` narrows which rows may be dropped (for example one procedure).
    """
    expired = F.col(ts_column) < F.lit(cutoff)
    if extra is not None:
        expired = expired & extra
    return df.where(~F.coalesce(expired, F.lit(False)))


def failure_episodes(results: DataFrame) -> DataFrame:
    """Unbroken series of failed verdicts per record and check: opened, fixed, how long.

    Verdicts are ordered by time, run and failures first; error rows and NULL verdicts
    do not count, and copies count once.  A verdict's episode number is how often the
    record had passed before, so an episode and the pass that ends it come together in
    one aggregate.  One shuffle by record and check serves all three steps.
    """
    record = [*CHECK_KEY, "record_id"]
    told = dealt(results.where(F.col("is_valid").isNotNull() & (F.col("record_id") != ERROR_RECORD_ID)), *record).distinct()
    order = ["validation_timestamp", "validation_id", "is_valid"]
    passes = F.count_if("is_valid").over(Window.partitionBy(*record).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    failed = ~F.col("is_valid")
    first = F.min(F.when(failed, F.struct("validation_timestamp", "validation_id")))
    return (
        told.withColumn("episode", passes - F.col("is_valid").cast("int"))
        .groupBy(*record, "episode")
        .agg(first.alias("first"), F.count_if(failed).alias("n_failed"), F.min(F.when(F.col("is_valid"), F.col("validation_timestamp"))).alias("fixed_at"))
        .where("n_failed > 0")
        .select(
            *record, F.col("first.validation_id").alias("opened_run"), F.col("first.validation_timestamp").alias("opened_at"),
            "n_failed", "fixed_at", (millis_between("fixed_at", "first.validation_timestamp") / 3_600_000).alias("hours_open"),
        )
    )


def without_copies(results: DataFrame) -> DataFrame:
    """Every distinct verdict row once; rows that differ in any column all stay."""
    return dealt(results, *results.columns).dropDuplicates()
