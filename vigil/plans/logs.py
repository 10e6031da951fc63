"""Standard jobs over the validator's debug log and the cleaner's process log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import logs as lg
from vigil.operators.reports import purge_before
from vigil.plans import common as cm
from vigil.sources.store import SnapshotTable
from vigil.sources.tables import TableFolder

#: Window of the log-window and step-latency jobs, in hours before the as-of time.
WINDOW_HOURS = 720
LATENCY_STEPS = ["RULE_FOUND", "RULE_COMPLETE"]
LOG_RETENTION_DAYS = 7


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)("debug_log")


RECENT_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY log_timestamp DESC, session_id DESC, step_name, message NULLS LAST) AS INTEGER) AS rank,
       procedure_name, step_name, message, log_level, session_id, log_timestamp
FROM debug_log WHERE procedure_name = 'VALIDATE_DATA_QUALITY'
ORDER BY log_timestamp DESC, session_id DESC, step_name, message NULLS LAST LIMIT 100"""


def recent_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 entries of VALIDATE_DATA_QUALITY in the debug log, ranked."""
    return lg.recent_log(_log(spark, folder), 100, cm.VALIDATOR_PROCEDURE)


RECENT_PROCESS_LOG_SQL = "SELECT * FROM process_logging ORDER BY creation_time DESC, id DESC LIMIT 20"


def recent_process_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 20 entries of the cleaning log."""
    return lg.recent_process_log(TableFolder(spark, folder)("process_logging"), 20)


LOG_WINDOW_SQL = """
SELECT step_name, message, log_level, session_id, log_timestamp FROM debug_log
WHERE procedure_name = 'VALIDATE_DATA_QUALITY'
  AND log_timestamp BETWEEN TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 720 HOUR AND TIMESTAMP '2025-03-01 00:00:00'
ORDER BY log_timestamp, session_id, step_name"""


def log_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """VALIDATE_DATA_QUALITY entries of the 720 hours before the as-of time, oldest first."""
    return lg.log_window(_log(spark, folder), cm.VALIDATOR_PROCEDURE, cm.AS_OF, WINDOW_HOURS)


STEP_LATENCY_SQL = """
WITH s AS (SELECT log_timestamp, session_id, step_name FROM debug_log
           WHERE procedure_name = 'VALIDATE_DATA_QUALITY' AND step_name IN ('RULE_FOUND', 'RULE_COMPLETE')
             AND log_timestamp BETWEEN TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 720 HOUR AND TIMESTAMP '2025-03-01 00:00:00'),
g AS (SELECT step_name, (epoch_us(log_timestamp) - epoch_us(lag(log_timestamp) OVER (ORDER BY log_timestamp, session_id, step_name))) / 1000.0 AS gap
      FROM s)
SELECT step_name, count(*) AS frequency, avg(gap) AS avg_duration_ms FROM g GROUP BY step_name"""


def step_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and mean gap of RULE_FOUND and RULE_COMPLETE in the 720-hour window."""
    return lg.step_latency(_log(spark, folder), cm.VALIDATOR_PROCEDURE, LATENCY_STEPS, cm.AS_OF, WINDOW_HOURS)


PURGE_LOG_SQL = """
SELECT * FROM debug_log
WHERE NOT coalesce(procedure_name = 'VALIDATE_DATA_QUALITY' AND log_timestamp < TIMESTAMP '2025-02-22 00:00:00', false)"""


def purge_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop VALIDATE_DATA_QUALITY entries older than 7 days into a new log snapshot."""
    log = _log(spark, folder)
    cutoff = cm.AS_OF - dt.timedelta(days=LOG_RETENTION_DAYS)
    kept = purge_before(log, "log_timestamp", cutoff, F.col("procedure_name") == F.lit(cm.VALIDATOR_PROCEDURE))
    target = SnapshotTable(spark, cm.run_folder(spark, "purge_log") + "/debug_log")
    target.write(kept)
    return target.read(log.schema)


LOG_SESSION_SUMMARY_SQL = """
SELECT session_id, min(log_timestamp) AS started_at, max(log_timestamp) AS ended_at,
       CAST((epoch_us(max(log_timestamp)) - epoch_us(min(log_timestamp))) // 1000 AS BIGINT) AS duration_ms,
       count(*) AS n_entries, count(*) FILTER (WHERE log_level = 'WARNING') AS n_warnings,
       count(*) FILTER (WHERE log_level = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE step_name = 'RULE_COMPLETE') AS n_verdict_steps,
       bool_or(step_name IN ('COMPLETE', 'NO_RULES_FOUND', 'FATAL_ERROR')) AS finished,
       arg_max(step_name, (log_timestamp, step_name)) AS final_step
FROM debug_log GROUP BY session_id"""


def log_session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per validator session: span, counts by level, finished, final step."""
    return lg.session_summary(_log(spark, folder))


UNFINISHED_SESSIONS_SQL = """
SELECT session_id, min(log_timestamp) FILTER (WHERE step_name = 'START') AS started_at,
       arg_max(step_name, (log_timestamp, step_name)) AS last_step, max(log_timestamp) AS last_at,
       count(*) FILTER (WHERE step_name = 'RULE_COMPLETE') AS n_rules_completed
FROM debug_log GROUP BY session_id
HAVING bool_or(step_name = 'START') AND NOT bool_or(step_name IN ('COMPLETE', 'NO_RULES_FOUND', 'FATAL_ERROR'))"""


def unfinished_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that started but never logged an end step."""
    return lg.unfinished_sessions(_log(spark, folder))


HOURLY_LOG_VOLUME_SQL = """
SELECT date_trunc('hour', log_timestamp) AS window_start, procedure_name, log_level, count(*) AS entries,
       count(DISTINCT session_id) AS sessions
FROM debug_log GROUP BY ALL"""


def hourly_log_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries and sessions per calendar hour, procedure and level."""
    return lg.hourly_volume(_log(spark, folder))


CLEANING_STEP_DURATIONS_SQL = """
WITH g AS (SELECT process, step,
             (epoch_us(creation_time) - epoch_us(lag(creation_time) OVER (ORDER BY creation_time, id))) / 1000000.0 AS gap
           FROM process_logging)
SELECT process, step, count(*) AS n_entries, avg(gap) AS avg_gap_s, max(gap) AS max_gap_s FROM g GROUP BY process, step"""


def cleaning_step_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaning step: entries, mean and largest gap since the previous log entry."""
    return lg.cleaning_step_durations(TableFolder(spark, folder)("process_logging"))


def approx_step_latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of in-session gaps before each step's entries."""
    return lg.step_gap_quantiles(_log(spark, folder))
