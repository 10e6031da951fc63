"""Jobs on the versions of the customer master: what changed, how good it was, what may be published."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import versions as vs
from vigil.operators.pipeline import dedup_by_key
from vigil.operators.validate import RUN_LOG_SCHEMA, RunContext, make_run_id, run_log_rows
from vigil.plans import common as cm
from vigil.plans.reporting import RECORD_IDS_SINCE
from vigil.plans.validation import (
    CHECK_FUNCTION_SQL_PART,
    CURRENT_TAGS_SQL_PART,
    CUSTOMER_COLUMNS,
    KNOWN_FUNCTIONS_SQL_PART,
    OK_VALIDATOR_CHECKS_SQL_PART,
    VALIDATOR_RULES_SQL_PART,
    _value_case,
)
from vigil.session import stored
from vigil.sources.store import AppendLog, SnapshotTable, VerdictStore
from vigil.sources.tables import TableFolder

_WITH_CHECKS = "WITH " + ",".join([CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART, OK_VALIDATOR_CHECKS_SQL_PART])
_KNOWN_CHECKS = f"kk.obj = 'CRM_CUSTOMER' AND kk.function_name IN {KNOWN_FUNCTIONS_SQL_PART}"

# --------------------------------------------------------------- change log

_CHANGED_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in ("c_customer_sk", "updated_at")]

CUSTOMER_CHANGE_LOG_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM crm_customer), p AS (SELECT *, "
    + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _CHANGED_COLUMNS)
    + ", row_number() OVER w AS version FROM v WINDOW w AS (PARTITION BY c_customer_sk ORDER BY updated_at))"
    + " UNION ALL ".join(
        f" SELECT c_customer_sk, updated_at AS changed_at, '{c}' AS column_name, CAST(old_{c} AS VARCHAR) AS old_value,"
        f" CAST({c} AS VARCHAR) AS new_value FROM p WHERE version > 1 AND old_{c} IS DISTINCT FROM {c}"
        for c in _CHANGED_COLUMNS
    )
)


def customer_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every column change of every customer, from the stored versions."""
    return vs.change_log(TableFolder(spark, folder)("crm_customer"), "c_customer_sk", "updated_at")


# -------------------------------------------------------------- past quality

MONTH_STARTS = [dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]

MONTH_END_QUALITY_SQL = _WITH_CHECKS + f""",
days AS (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS d),
state AS (SELECT d, c.* FROM days JOIN crm_customer c ON c.updated_at <= d
          QUALIFY row_number() OVER (PARTITION BY d, c_customer_sk ORDER BY updated_at DESC) = 1),
told AS (
  SELECT d, col, rule_code, {CHECK_FUNCTION_SQL_PART.replace("DATE '2024-03-01'", "(d - INTERVAL 1 YEAR)")} AS ok
  FROM (SELECT s.d, kk.*, {_value_case("s", CUSTOMER_COLUMNS, "kk")} AS v FROM state s JOIN ok_checks kk ON {_KNOWN_CHECKS}) k)
SELECT d AS as_of_date, col AS column_name, rule_code, count(*) AS customers, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid, count(*) FILTER (WHERE ok IS NULL) AS unknown,
       CASE WHEN count(ok) > 0 THEN count(*) FILTER (WHERE ok) / count(ok) END AS pass_rate
FROM told GROUP BY d, col, rule_code"""


def month_end_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rates of the customer checks as the table stood when each month began."""
    tables = TableFolder(spark, folder)
    checks, _ = cm.validator_checks(tables, cm.CUSTOMER)
    return vs.quality_at(tables("crm_customer"), "c_customer_sk", "updated_at", MONTH_STARTS, checks, cm.registry(spark))


# ----------------------------------------------------------------- publishing

PUBLISH_VALID_CUSTOMERS_SQL = _WITH_CHECKS + f""",
newest AS (SELECT * FROM crm_customer QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY updated_at DESC) = 1),
told AS (
  SELECT c_customer_sk, col || ':' || rule_code AS name, {CHECK_FUNCTION_SQL_PART} AS ok
  FROM (SELECT c.c_customer_sk, kk.*, {_value_case("c", CUSTOMER_COLUMNS, "kk")} AS v FROM newest c JOIN ok_checks kk ON {_KNOWN_CHECKS}) k),
failed AS (SELECT c_customer_sk, list_sort(list(DISTINCT name)) AS names FROM told WHERE NOT ok GROUP BY c_customer_sk)
SELECT n.c_customer_sk, n.updated_at, f.names IS NULL AS accepted, coalesce(f.names, CAST([] AS VARCHAR[])) AS failed_checks
FROM newest n LEFT JOIN failed f ON f.c_customer_sk = n.c_customer_sk"""


@dataclass
class Published:
    """The two sides of a gate, as written: accepted rows, and quarantined ones with their failed checks."""

    accepted: DataFrame
    quarantined: DataFrame
    rows: DataFrame


def publish_valid(spark: SparkSession, folder: str, table: str, key: str, version: str) -> Published:
    """Let the newest version of each record pass the table's checks, or quarantine it.

    Every check is evaluated once.  One write deals the rows to the two sides, a
    partition each, so they can never disagree.  Checks that cannot be evaluated fail
    nobody and are logged.
    """
    tables = TableFolder(spark, folder)
    checks, skipped = cm.validator_checks(tables, table)
    ctx, base = cm.run_context(), cm.run_folder(spark, "publish_valid")
    gated, errors = vs.gate(dedup_by_key(tables(table), [key], version), checks, cm.registry(spark), ctx)
    target = SnapshotTable(spark, f"{base}/{table.lower()}")
    target.write(gated, partition_by=["accepted"])
    AppendLog(spark, f"{base}/run_log", RUN_LOG_SCHEMA).append(run_log_rows(spark, ctx, checks, skipped, errors, {}))
    rows = target.read(gated.schema)
    return Published(rows.where("accepted").drop("accepted", "failed_checks"), rows.where("not accepted").drop("accepted"), rows)


def publish_valid_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with the gate's verdict and the checks that failed."""
    rows = publish_valid(spark, folder, cm.CUSTOMER, "c_customer_sk", "updated_at").rows
    return rows.select("c_customer_sk", "updated_at", "accepted", "failed_checks")


# --------------------------------------------------------------- repair effect


def validate_after_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer checks before and after list repair: what it fixed."""
    tables = TableFolder(spark, folder)
    validator, _ = cm.validator_checks(tables, cm.CUSTOMER)
    lists, _ = cm.cleaner_checks(tables, "LOV", cm.CUSTOMER)
    patterns, _ = cm.cleaner_checks(tables, "PAT", cm.CUSTOMER)
    return vs.repair_effect(
        tables("crm_customer"), cm.CUSTOMER, "c_customer_sk", validator, lists + patterns, cm.registry(spark), cm.run_context()
    )


# ----------------------------------------------------------------- due checks

CATCH_UP_VALIDATION_SQL = _WITH_CHECKS + f""",
vals AS (
  SELECT c.c_customer_sk, c.updated_at, kk.*, {_value_case("c", CUSTOMER_COLUMNS, "kk")} AS v
  FROM (SELECT DISTINCT * FROM crm_customer) c JOIN (SELECT DISTINCT obj, col, rule_code, function_name FROM ok_checks) kk ON {_KNOWN_CHECKS}),
steps AS (
  SELECT *, row_number() OVER w = 1 OR lag(v) OVER w IS DISTINCT FROM v AS moved, max(updated_at) OVER (PARTITION BY c_customer_sk) AS newest
  FROM vals WINDOW w AS (PARTITION BY c_customer_sk, col, rule_code ORDER BY updated_at)),
since AS (SELECT c_customer_sk, col, rule_code, max(updated_at) FILTER (WHERE moved) AS value_since FROM steps GROUP BY ALL),
seen AS (
  SELECT column_name, rule_code, record_id, max(validation_timestamp) AS last_checked_at FROM validation_results
  WHERE table_name = 'CRM_CUSTOMER' AND error_message IS NULL AND validation_timestamp >= TIMESTAMP '{RECORD_IDS_SINCE}' GROUP BY ALL)
SELECT k.c_customer_sk, k.col AS column_name, k.rule_code, s.value_since, l.last_checked_at, {CHECK_FUNCTION_SQL_PART} AS is_valid
FROM steps k JOIN since s ON s.c_customer_sk = k.c_customer_sk AND s.col = k.col AND s.rule_code = k.rule_code
LEFT JOIN seen l ON l.column_name = k.col AND l.rule_code = k.rule_code AND l.record_id = CAST(k.c_customer_sk AS VARCHAR)
WHERE k.updated_at = k.newest AND (l.last_checked_at IS NULL OR l.last_checked_at < s.value_since)"""


def catch_up_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer checks that are due and add their verdicts to the history under a new run id."""
    tables = TableFolder(spark, folder)
    history = tables("validation_results")
    checks, _ = cm.validator_checks(tables, cm.CUSTOMER)
    ctx = RunContext(run_id=make_run_id(cm.AS_OF, unique=True), run_at=cm.AS_OF)
    known = history.where((F.col("table_name") == cm.CUSTOMER) & (F.col("validation_timestamp") >= F.lit(RECORD_IDS_SINCE).cast("timestamp_ntz")))
    due = stored(vs.due_checks(tables("crm_customer"), "c_customer_sk", "updated_at", known, checks, cm.registry(spark), ctx))
    store = VerdictStore(spark, f"{cm.run_folder(spark, 'catch_up_validation')}/verdict_store", earlier=history)
    store.write_run(due.select(
        F.lit(ctx.run_id).alias("validation_id"), F.lit(cm.CUSTOMER).alias("table_name"), "column_name", "rule_code",
        F.col("c_customer_sk").cast("string").alias("record_id"), "is_valid", F.lit(None).cast("string").alias("error_message"),
        F.lit(ctx.run_at).cast("timestamp_ntz").alias("validation_timestamp"),
    ))
    return due
