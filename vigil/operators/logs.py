"""Process logs: recent entries, windows, step latencies, sessions, volume.

Two logs are served: the validator's debug log (procedure, step, message,
level, session, timestamp) and the cleaner's process log (id, process,
step, value, creation time).  Per-session work is partitioned by session;
orderings across a whole log use ``with_previous`` so they never collapse
into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ordered import millis_between, with_previous

END_STEPS = ["COMPLETE", "NO_RULES_FOUND", "FATAL_ERROR"]


def top_entries(log: DataFrame, order: list[Column], n: int, where: Column | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    The limit runs as a top-k (each task keeps its best ``n`` rows); the
    ranking window then sees at most ``n`` rows.
    """
    rows = log.where(where) if where is not None else log
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *log.columns)


def recent_log(log: DataFrame, n: int = 100, procedure: str | None = None) -> DataFrame:
    """Newest validator log entries first, optionally for one procedure (exact text)."""
    order = [
        F.col("log_timestamp").desc(), F.col("session_id").desc(), F.col("step_name").asc(),
        F.col("message").asc_nulls_last(),
    ]
    where = F.col("procedure_name") == F.lit(procedure) if procedure is not None else None
    return top_entries(log, order, n, where)


def recent_process_log(log: DataFrame, n: int = 20) -> DataFrame:
    """Newest cleaning log entries first."""
    return log.orderBy(F.col("creation_time").desc(), F.col("id").desc()).limit(n)


def in_window(ts: str, as_of: dt.datetime, hours: float) -> Column:
    start = as_of - dt.timedelta(hours=hours)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(as_of))


def log_window(log: DataFrame, procedure: str, as_of: dt.datetime, hours: float = 1) -> DataFrame:
    """One procedure's entries in [as_of - hours, as_of], oldest first.

    The time filter reaches the Parquet scan; the sort is a range-partitioned
    global sort.
    """
    return (
        log.where((F.col("procedure_name") == F.lit(procedure)) & in_window("log_timestamp", as_of, hours))
        .orderBy("log_timestamp", "session_id", "step_name")
        .select("step_name", "message", "log_level", "session_id", "log_timestamp")
    )


def step_latency(
    log: DataFrame, procedure: str, steps: list[str], as_of: dt.datetime, hours: float = 1
) -> DataFrame:
    """Per step: frequency in the window and mean milliseconds since the
    previous selected entry (ordered by time, session, step over all sessions)."""
    selected = log.where(
        (F.col("procedure_name") == F.lit(procedure)) & F.col("step_name").isin(steps)
        & in_window("log_timestamp", as_of, hours)
    ).select("log_timestamp", "session_id", "step_name")
    prev = with_previous(selected, ["log_timestamp", "session_id", "step_name"], "log_timestamp", "prev_ts")
    gaps = prev.withColumn("gap_ms", millis_between("log_timestamp", "prev_ts"))
    return gaps.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("frequency"), F.avg("gap_ms").alias("avg_duration_ms")
    )


def cleaning_step_durations(log: DataFrame) -> DataFrame:
    """Per process and step: entries, mean and largest seconds since the previous
    entry of the whole cleaning log (ordered by time, then id)."""
    prev = with_previous(
        log.select("id", "process", "step", "creation_time"), ["creation_time", "id"], "creation_time", "prev_ts"
    )
    gaps = prev.withColumn("gap_s", millis_between("creation_time", "prev_ts") / F.lit(1000.0))
    return gaps.groupBy("process", "step").agg(
        F.count(F.lit(1)).alias("n_entries"), F.avg("gap_s").alias("avg_gap_s"), F.max("gap_s").alias("max_gap_s")
    )


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session: span, entries by level, verdict steps, finished, final step."""
    g = log.groupBy("session_id").agg(
        F.min("log_timestamp").alias("started_at"),
        F.max("log_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("log_level") == "WARNING").alias("n_warnings"),
        F.count_if(F.col("log_level") == "ERROR").alias("n_errors"),
        F.count_if(F.col("step_name") == "RULE_COMPLETE").alias("n_verdict_steps"),
        F.bool_or(F.col("step_name").isin(END_STEPS)).alias("finished"),
        F.max(F.struct("log_timestamp", "step_name")).alias("__last"),
    )
    duration = F.floor(
        (F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1000
    ).cast("bigint")
    return g.select(
        "session_id", "started_at", "ended_at", duration.alias("duration_ms"), "n_entries", "n_warnings", "n_errors",
        "n_verdict_steps", "finished", F.col("__last.step_name").alias("final_step"),
    )


def unfinished_sessions(log: DataFrame) -> DataFrame:
    """Sessions with a START and no end step: candidates for a restart."""
    g = log.groupBy("session_id").agg(
        F.min(F.when(F.col("step_name") == "START", F.col("log_timestamp"))).alias("started_at"),
        F.bool_or(F.col("step_name") == "START").alias("__started"),
        F.bool_or(F.col("step_name").isin(END_STEPS)).alias("__ended"),
        F.max(F.struct("log_timestamp", "step_name")).alias("__last"),
        F.count_if(F.col("step_name") == "RULE_COMPLETE").alias("n_rules_completed"),
    )
    return g.where(F.col("__started") & ~F.col("__ended")).select(
        "session_id", "started_at", F.col("__last.step_name").alias("last_step"),
        F.col("__last.log_timestamp").alias("last_at"), "n_rules_completed",
    )


def hourly_volume(log: DataFrame) -> DataFrame:
    """Entries and distinct sessions per calendar hour, procedure and level."""
    hour = F.date_trunc("hour", F.col("log_timestamp")).cast("timestamp_ntz")
    per_session = log.groupBy(hour.alias("window_start"), "procedure_name", "log_level", "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("window_start", "procedure_name", "log_level").agg(
        F.sum("n").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("sessions")
    )


def step_gap_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the gap before each entry of a session, per step.

    Exact copies count once.  Gaps come from a lag within each session (a
    session is bounded by one run's steps); ``percentile_approx`` keeps the
    rank error within 1/accuracy of the gap count, and the count is exact.
    """
    distinct = log.dropDuplicates()
    w = Window.partitionBy("session_id").orderBy("log_timestamp", "step_name")
    gaps = distinct.select(
        "step_name", "log_timestamp", F.lag("log_timestamp").over(w).alias("prev_ts")
    ).where(F.col("prev_ts").isNotNull()).withColumn("gap_ms", millis_between("log_timestamp", "prev_ts"))
    q = F.percentile_approx("gap_ms", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("step_name").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("q")).select(
        "step_name", "n_gaps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")
    )
