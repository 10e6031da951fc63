"""Standard report jobs over the verdict history ``validation_results``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import reports as rep
from vigil.operators.validate import RUN_LOG_SCHEMA
from vigil.plans import common as cm
from vigil.plans.validation import VALIDATE_SCHEMA_RUN_SQL, validate_into
from vigil.sources.store import VERDICT_COLUMNS, VERDICT_SCHEMA, AppendLog, SnapshotTable, VerdictStore, write_text
from vigil.sources.tables import TableFolder


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)("validation_results")


_SUMMARY_COLUMNS = """table_name, column_name, rule_code, count(*) AS total_records,
       count(*) FILTER (WHERE is_valid AND error_message IS NULL) AS valid_records,
       count(*) FILTER (WHERE NOT is_valid AND error_message IS NULL) AS invalid_records,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS error_records"""

VALIDATION_SUMMARY_SQL = f"""
SELECT {_SUMMARY_COLUMNS}
FROM validation_results WHERE validation_id = 'DQ_1733022927'
GROUP BY table_name, column_name, rule_code ORDER BY table_name, column_name, rule_code"""


def validation_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the backfill run DQ_1733022927 per table, column and rule."""
    return rep.validation_summary(_results(spark, folder), cm.BACKFILL_RUN_ID)


LATEST_RUN_SQL = """
SELECT validation_id, max(validation_timestamp) AS last_verdict_at, count(*) AS total_checks
FROM validation_results GROUP BY validation_id ORDER BY last_verdict_at DESC, validation_id DESC LIMIT 1"""


def latest_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent run and its verdict count."""
    return rep.latest_run(_results(spark, folder))


_LATEST_CTE = """latest AS (
  SELECT validation_id FROM validation_results GROUP BY validation_id
  ORDER BY max(validation_timestamp) DESC, validation_id DESC LIMIT 1)"""

RULE_SCORECARD_SQL = f"""
WITH {_LATEST_CTE},
rules AS (SELECT rule_code, description FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_code ORDER BY created_date DESC, function_name DESC) AS rn
  FROM check_rules) t WHERE rn = 1),
g AS (SELECT table_name, column_name, rule_code, count(*) AS total_records,
             count(*) FILTER (WHERE is_valid) AS valid_count, count(*) FILTER (WHERE NOT is_valid) AS invalid_count,
             count(*) FILTER (WHERE error_message IS NOT NULL) AS error_count
      FROM validation_results WHERE validation_id IN (SELECT validation_id FROM latest)
      GROUP BY table_name, column_name, rule_code)
SELECT g.table_name, g.column_name, g.rule_code, r.description, g.total_records, g.valid_count, g.invalid_count,
       g.error_count, CAST(round(CAST(g.valid_count AS DECIMAL(20,0)) * 100 / g.total_records, 2) AS DOUBLE) AS success_percentage
FROM g JOIN rules r ON r.rule_code = g.rule_code"""


def rule_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard of the latest run with rule descriptions and success percentages."""
    tables = TableFolder(spark, folder)
    return rep.rule_scorecard(tables("validation_results"), tables("check_rules"))


_NEWEST_CUSTOMER_CTE = """newest AS (
  SELECT * FROM crm_customer QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY updated_at DESC) = 1)"""

INVALID_RECORDS_SQL = f"""
WITH {_LATEST_CTE}, {_NEWEST_CUSTOMER_CTE}
SELECT v.table_name, v.column_name, v.rule_code, v.record_id, c.c_email_address, c.phone, c.c_last_name, c.registration_date
FROM validation_results v JOIN newest c ON v.record_id = CAST(c.c_customer_sk AS VARCHAR)
WHERE v.validation_id IN (SELECT validation_id FROM latest) AND v.table_name = 'CRM_CUSTOMER'
  AND v.is_valid = false AND v.error_message IS NULL"""


def invalid_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed verdicts of the latest run next to the customers' current values."""
    tables = TableFolder(spark, folder)
    return rep.invalid_records(tables("validation_results"), cm.newest_versions(tables("crm_customer")))


PASS_RATE_TREND_SQL = """
SELECT CAST(validation_timestamp AS DATE) AS day, table_name, column_name, rule_code, count(*) AS verdicts,
       count(*) FILTER (WHERE is_valid AND error_message IS NULL) AS valid,
       count(*) FILTER (WHERE NOT is_valid AND error_message IS NULL) AS invalid,
       count(*) FILTER (WHERE is_valid IS NULL) AS unknown,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS errors,
       CASE WHEN count(*) FILTER (WHERE is_valid IS NOT NULL AND error_message IS NULL) > 0 THEN
         count(*) FILTER (WHERE is_valid AND error_message IS NULL) * 1.0
         / count(*) FILTER (WHERE is_valid IS NOT NULL AND error_message IS NULL) END AS pass_rate
FROM validation_results GROUP BY ALL"""


def pass_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily outcomes and pass rate per check over the whole history."""
    return rep.pass_rate_trend(_results(spark, folder))


RUN_OVER_RUN_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM validation_results WHERE record_id <> 'ERROR' AND is_valid IS NOT NULL),
o AS (SELECT *, lag(is_valid) OVER w AS prev_valid, lag(validation_id) OVER w AS prev_run FROM d
      WINDOW w AS (PARTITION BY table_name, column_name, rule_code, record_id
                   ORDER BY validation_timestamp, validation_id, is_valid, error_message))
SELECT table_name, column_name, rule_code, record_id, prev_run AS from_run, validation_id AS to_run,
       validation_timestamp AS to_at
FROM o WHERE prev_valid AND NOT is_valid"""


def run_over_run_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose check went from valid to invalid between consecutive verdicts."""
    return rep.run_over_run_regressions(_results(spark, folder))


VERDICT_FLIPS_SQL = """
WITH runs AS (SELECT validation_id, max(validation_timestamp) AS t FROM validation_results
              GROUP BY validation_id ORDER BY t DESC, validation_id DESC LIMIT 2),
r AS (SELECT validation_id, row_number() OVER (ORDER BY t, validation_id) AS pos, count(*) OVER () AS n FROM runs),
v AS (SELECT table_name, column_name, rule_code, record_id,
             bool_and(is_valid) FILTER (WHERE pos = 1) AS was_valid,
             bool_and(is_valid) FILTER (WHERE pos = 2) AS now_valid
      FROM validation_results JOIN r USING (validation_id)
      WHERE n = 2 AND record_id <> 'ERROR' AND is_valid IS NOT NULL AND error_message IS NULL
      GROUP BY ALL)
SELECT table_name, column_name, rule_code, record_id,
       (SELECT validation_id FROM r WHERE pos = 1) AS from_run, (SELECT validation_id FROM r WHERE pos = 2) AS to_run,
       was_valid, now_valid
FROM v WHERE was_valid IS NOT NULL AND now_valid IS NOT NULL AND was_valid <> now_valid"""


def verdict_flips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose verdict changed, either way, between the two newest runs."""
    results = _results(spark, folder)
    runs = rep.newest_runs(results, 2)
    if len(runs) < 2:
        return rep.verdict_flips(results.limit(0), "", "")
    return rep.verdict_flips(results, runs[0], runs[1])


FIRST_FAILURE_PER_RECORD_SQL = """
SELECT table_name, column_name, rule_code, record_id, min(validation_timestamp) AS first_failed_at,
       max(validation_timestamp) AS last_failed_at, count(*) AS n_failed, count(DISTINCT validation_id) AS n_runs
FROM validation_results WHERE is_valid = false AND record_id <> 'ERROR' GROUP BY ALL"""


def first_failure_per_record_job(spark: SparkSession, folder: str) -> DataFrame:
    """First and last failure and counts per record and check."""
    return rep.first_failure_per_record(_results(spark, folder))


WORST_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM validation_results
           WHERE table_name = 'CRM_CUSTOMER' AND is_valid = false AND record_id <> 'ERROR'),
g AS (SELECT record_id, count(*) AS n_failed, count(DISTINCT (column_name, rule_code)) AS n_checks FROM d GROUP BY record_id)
SELECT CAST(row_number() OVER (ORDER BY n_failed DESC, record_id) AS INTEGER) AS rank, record_id, n_failed, n_checks
FROM g ORDER BY n_failed DESC, record_id LIMIT 100"""


def worst_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customer records with the most failed verdicts."""
    return rep.worst_records(_results(spark, folder))


CUSTOMER_QUALITY_FLAGS_SQL = """
WITH r AS (SELECT * FROM validation_results WHERE table_name = 'CRM_CUSTOMER' AND record_id <> 'ERROR'),
l AS (SELECT record_id, column_name, rule_code, is_valid FROM r
      QUALIFY row_number() OVER (PARTITION BY record_id, column_name, rule_code
        ORDER BY validation_timestamp DESC, validation_id DESC,
                 CASE WHEN is_valid IS NULL THEN 0 WHEN is_valid THEN 1 ELSE 2 END DESC) = 1),
f AS (SELECT record_id,
        max(CASE WHEN column_name = 'C_EMAIL_ADDRESS' AND rule_code = 'R003' THEN CAST(is_valid AS INT) END) AS email_not_blank,
        max(CASE WHEN column_name = 'C_EMAIL_ADDRESS' AND rule_code = 'R001' THEN CAST(is_valid AS INT) END) AS email_format,
        max(CASE WHEN column_name = 'C_EMAIL_ADDRESS' AND rule_code = 'R005' THEN CAST(is_valid AS INT) END) AS email_syntax,
        max(CASE WHEN column_name = 'PHONE' AND rule_code = 'R004' THEN CAST(is_valid AS INT) END) AS phone_format,
        max(CASE WHEN column_name = 'REGISTRATION_DATE' AND rule_code = 'R002' THEN CAST(is_valid AS INT) END) AS registration_recent,
        max(CASE WHEN column_name = 'C_LAST_NAME' AND rule_code = 'R003' THEN CAST(is_valid AS INT) END) AS last_name_not_blank,
        bool_or((column_name, rule_code) IN (('C_EMAIL_ADDRESS','R003'),('C_EMAIL_ADDRESS','R001'),('C_EMAIL_ADDRESS','R005'),
               ('PHONE','R004'),('REGISTRATION_DATE','R002'),('C_LAST_NAME','R003'))) AS has_any
      FROM l GROUP BY record_id),
t AS (SELECT record_id, max(validation_timestamp) AS last_checked_at FROM r GROUP BY record_id)
SELECT f.record_id, CAST(email_not_blank AS BOOLEAN) AS email_not_blank, CAST(email_format AS BOOLEAN) AS email_format,
       CAST(email_syntax AS BOOLEAN) AS email_syntax, CAST(phone_format AS BOOLEAN) AS phone_format,
       CAST(registration_recent AS BOOLEAN) AS registration_recent, CAST(last_name_not_blank AS BOOLEAN) AS last_name_not_blank,
       t.last_checked_at
FROM f JOIN t USING (record_id) WHERE has_any"""


def customer_quality_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer record with the latest verdict of each check."""
    return rep.customer_quality_flags(_results(spark, folder))


FAILURE_RATE_BY_COUNTRY_SQL = f"""
WITH {_NEWEST_CUSTOMER_CTE}
SELECT c.c_birth_country, v.rule_code, count(*) AS verdicts, count(*) FILTER (WHERE NOT v.is_valid) AS invalid,
       count(*) FILTER (WHERE NOT v.is_valid) * 1.0 / count(*) AS invalid_rate
FROM validation_results v JOIN newest c ON v.record_id = CAST(c.c_customer_sk AS VARCHAR)
WHERE v.table_name = 'CRM_CUSTOMER' AND v.is_valid IS NOT NULL AND v.error_message IS NULL
GROUP BY c.c_birth_country, v.rule_code"""


def failure_rate_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid-verdict rate per rule and customer birth country."""
    tables = TableFolder(spark, folder)
    return rep.failure_rate_by_country(tables("validation_results"), cm.newest_versions(tables("crm_customer")))


ERROR_MESSAGE_DIGEST_SQL = """
SELECT table_name, column_name, rule_code, error_message, count(*) AS n_rows, count(DISTINCT validation_id) AS n_runs,
       min(validation_timestamp) AS first_at, max(validation_timestamp) AS last_at
FROM validation_results WHERE error_message IS NOT NULL GROUP BY ALL"""


def error_message_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks grouped by rule and error message."""
    return rep.error_message_digest(_results(spark, folder))


DUPLICATE_VERDICTS_SQL = """
SELECT validation_id, table_name, column_name, rule_code, record_id, count(*) AS n_rows,
       CAST(count(DISTINCT is_valid) + max(CASE WHEN is_valid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_outcomes,
       count(DISTINCT is_valid) + max(CASE WHEN is_valid IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM validation_results WHERE record_id <> 'ERROR' GROUP BY ALL HAVING count(*) > 1"""


def duplicate_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of one record stored more than once under one run id."""
    return rep.duplicate_verdicts(_results(spark, folder))


PASS_RATE_ANOMALIES_SQL = """
WITH t AS (""" + PASS_RATE_TREND_SQL + """),
r AS (SELECT * FROM t WHERE pass_rate IS NOT NULL),
b AS (SELECT day, table_name, column_name, rule_code, pass_rate,
             avg(pass_rate) OVER w AS baseline_mean, stddev_samp(pass_rate) OVER w AS baseline_std,
             count(pass_rate) OVER w AS n_prior
      FROM r WINDOW w AS (PARTITION BY table_name, column_name, rule_code ORDER BY day
                          ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT day, table_name, column_name, rule_code, pass_rate, baseline_mean, baseline_std,
       (pass_rate - baseline_mean) / baseline_std AS z
FROM b WHERE n_prior >= 7 AND baseline_std > 0 AND abs((pass_rate - baseline_mean) / baseline_std) > 3"""


def pass_rate_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a check's pass rate departs sharply from its recent baseline."""
    return rep.pass_rate_anomalies(rep.pass_rate_trend(_results(spark, folder)))


def sampled_pass_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-check pass rate of the backfill run estimated from a uniform sample."""
    return rep.sampled_pass_rate(_results(spark, folder), cm.BACKFILL_RUN_ID)


def approx_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row, NULL and approximate distinct counts per verdict-store column."""
    return rep.approx_column_profile(_results(spark, folder))


#: Retention cut-offs of the standard jobs.
RESULTS_RETENTION_DAYS = 30

PURGE_RESULTS_SQL = """
SELECT * FROM validation_results WHERE validation_timestamp >= TIMESTAMP '2025-01-30 00:00:00'"""


def purge_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop verdicts older than 30 days before the as-of time into a new snapshot.

    The retained rows are written partitioned by run id, so the cut-off
    prunes whole partitions on later reads; the number of rows removed is
    stored beside the snapshot.
    """
    results = _results(spark, folder)
    cutoff = cm.AS_OF - dt.timedelta(days=RESULTS_RETENTION_DAYS)
    kept = rep.purge_before(results, "validation_timestamp", cutoff)
    base = cm.run_folder(spark, "purge_results")
    store = VerdictStore(spark, f"{base}/verdict_store")
    store.append(kept)
    stored = store.read()

    removed = results.count() - stored.count()
    write_text(spark, f"{base}/rows_removed.txt", str(removed))
    return stored


COMPACT_VERDICT_STORE_SQL = "SELECT DISTINCT * FROM validation_results"


def compact_verdict_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the verdict store without exact duplicate rows.

    The compacted rows are written as a new snapshot partitioned by run id;
    the snapshot becomes current only once its write has committed, so
    readers never see a half-written store.
    """
    compacted = rep.without_copies(_results(spark, folder))
    target = SnapshotTable(spark, cm.run_folder(spark, "compact_verdict_store") + "/verdict_store")
    target.write(compacted, partition_by=["validation_id"])
    return target.read(VERDICT_SCHEMA).select(*VERDICT_COLUMNS)


#: Runs before this time stored row numbers, which name no record.
RECORD_IDS_SINCE = "2024-10-01 00:00:00"

FAILURE_EPISODES_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM validation_results
  WHERE is_valid IS NOT NULL AND record_id <> 'ERROR' AND validation_timestamp >= TIMESTAMP '2024-10-01 00:00:00'),
told AS (
  SELECT *, coalesce(sum(CASE WHEN is_valid THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode,
    row_number() OVER w AS place
  FROM v WINDOW w AS (PARTITION BY table_name, column_name, rule_code, record_id ORDER BY validation_timestamp, validation_id, is_valid))
SELECT table_name, column_name, rule_code, record_id, arg_min(validation_id, place) FILTER (WHERE NOT is_valid) AS opened_run,
  min(validation_timestamp) FILTER (WHERE NOT is_valid) AS opened_at, count(*) FILTER (WHERE NOT is_valid) AS n_failed,
  min(validation_timestamp) FILTER (WHERE is_valid) AS fixed_at,
  (epoch_us(min(validation_timestamp) FILTER (WHERE is_valid)) - epoch_us(min(validation_timestamp) FILTER (WHERE NOT is_valid))) / 3.6e9 AS hours_open
FROM told GROUP BY table_name, column_name, rule_code, record_id, episode HAVING count(*) FILTER (WHERE NOT is_valid) > 0"""


def failure_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of failed verdicts since records are stored by their key."""
    since = F.lit(RECORD_IDS_SINCE).cast("timestamp_ntz")
    return rep.failure_episodes(_results(spark, folder).where(F.col("validation_timestamp") >= since))


AUDITED_RUNS = ("DQ_1731503111", "DQ_1736946342")

RUN_DIFF_SQL = f"""
WITH v AS (
  SELECT *, validation_id = '{AUDITED_RUNS[0]}' AS a FROM audited_verdicts
  WHERE validation_id IN {AUDITED_RUNS} AND record_id <> 'ERROR' AND error_message IS NULL AND is_valid IS NOT NULL)
SELECT table_name, column_name, rule_code, record_id, bool_and(is_valid) FILTER (WHERE a) AS valid_a,
  bool_and(is_valid) FILTER (WHERE NOT a) AS valid_b,
  coalesce(list_sort(list(DISTINCT checked_value) FILTER (WHERE a AND checked_value IS NOT NULL)), []) AS values_a,
  coalesce(list_sort(list(DISTINCT checked_value) FILTER (WHERE NOT a AND checked_value IS NOT NULL)), []) AS values_b
FROM v GROUP BY ALL HAVING bool_and(is_valid) FILTER (WHERE a) <> bool_and(is_valid) FILTER (WHERE NOT a)"""


def run_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between two runs that stored the checked values."""
    return rep.run_diff(TableFolder(spark, folder)("audited_verdicts"), *AUDITED_RUNS)


# The scorecard that a fresh run of the whole schema gets.
NEW_RUN_SCORECARD_SQL = RULE_SCORECARD_SQL.replace("validation_results", f"({VALIDATE_SCHEMA_RUN_SQL}) AS told")


def validate_and_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the whole schema under a new run id and report on the latest run of the store.

    The store begins with the verdict history, which is read in place.
    """
    base = cm.run_folder(spark, "validate_and_report")
    store = VerdictStore(spark, f"{base}/verdict_store", earlier=_results(spark, folder))
    validate_into(spark, folder, store, run_at=cm.AS_OF, run_log=AppendLog(spark, f"{base}/run_log", RUN_LOG_SCHEMA))
    run = rep.latest_run(store.read()).first()["validation_id"]
    card = rep.rule_scorecard(store.read_run(run), TableFolder(spark, folder)("check_rules"))
    return card.select(F.lit(run).alias("validation_id"), "*")
