"""Standard validator jobs: catalog, bindings, column checks and runs.

Each job reads the control tables and subject tables of a folder, applies
the operators with the standard parameters (run ``DQ_1740787200`` at
2025-03-01 00:00:00 over schema CRM_DB.CORE) and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their names; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import checks as chk
from vigil.operators import catalog as cat
from vigil.operators.validate import (
    ERROR_RECORD_ID,
    RUN_LOG_SCHEMA,
    RunContext,
    RunOutcome,
    TableInput,
    make_run_id,
    run_status,
    run_validation,
    validate_table,
    validation_summary_of,
)
from vigil.plans import common as cm
from vigil.sources.store import AppendLog, VerdictStore
from vigil.sources.tables import TableFolder

CUSTOMER_COLUMNS = [
    "c_customer_sk", "c_customer_id", "uuid", "c_salutation", "c_first_name", "c_last_name",
    "cust_c_gender", "c_birth_day", "c_birth_month", "c_birth_year", "c_birth_country",
    "c_email_address", "phone", "registration_date", "status", "ssn", "c_current_addr_sk", "updated_at",
]
ADDRESS_COLUMNS = [
    "ca_address_sk", "ca_address_id", "ca_street_number", "ca_street_name", "ca_city", "ca_zip",
    "ca_country", "ca_gmt_offset", "ca_location_type", "updated_at",
]

# ---------------------------------------------------------------- SQL parts
# Current tag assignment per object, column and tag name (identifiers upper
# case, latest set_at then larger event id wins, NULL value unsets).
CURRENT_TAGS_SQL_PART = """
cur_tags AS (
  SELECT * FROM (
    SELECT upper(object_database) AS db, upper(object_schema) AS sch, upper(object_name) AS obj,
           upper(column_name) AS col, upper(tag_database) AS tdb, upper(tag_schema) AS tsch,
           upper(tag_name) AS tname, tag_value, set_at,
           row_number() OVER (PARTITION BY upper(object_database), upper(object_schema), upper(object_name),
             upper(column_name), upper(tag_database), upper(tag_schema), upper(tag_name)
             ORDER BY set_at DESC, tag_event_id DESC) AS rn
    FROM column_tags) t
  WHERE rn = 1 AND tag_value IS NOT NULL),
bindings AS (
  SELECT db, sch, obj, col, tsch, tname, tag_value AS rule_code, set_at,
         CASE WHEN tsch = 'CORE' THEN 'VALIDATOR' ELSE 'CLEANER' END AS rule_set
  FROM cur_tags
  WHERE (tsch = 'CORE' AND starts_with(tname, 'DATA_QUALITY_RULE'))
     OR (tsch = 'DATA_QUALITY' AND tname = 'RULE'))"""

# Current validator rule per code (latest created_date, ties larger function).
VALIDATOR_RULES_SQL_PART = """
v_rules AS (
  SELECT rule_code, function_name, description, coalesce(active, true) AS active, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY rule_code ORDER BY created_date DESC, function_name DESC) AS rn
    FROM check_rules) t WHERE rn = 1)"""

# Current cleaner rule per code (highest version, then latest update), list parsed.
CLEANER_RULES_SQL_PART = """
c_rules AS (
  SELECT code AS rule_code, name, description, attribute_type AS kind, type AS value_type, operator,
         expression, threshold, version, coalesce(active, true) AS active, creation_date, update_date,
         CASE WHEN attribute_type = 'LOV' THEN
           list_transform(string_split(regexp_replace(regexp_replace(expression, '^\\s*\\(', ''), '\\)\\s*$', ''), ','),
                          lambda e: regexp_replace(e, '^[\\s'']+|[\\s'']+$', '', 'g'))
         END AS allowed_values
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY version DESC, update_date DESC) AS rn
        FROM lov_rules) t WHERE rn = 1)"""


def _value_case(alias: str, columns: list[str], check_alias: str = "k") -> str:
    return f"CASE {check_alias}.col " + " ".join(
        f"WHEN '{c.upper()}' THEN CAST({alias}.{c} AS VARCHAR)" for c in columns
    ) + " END"


# The five check functions on a text value v, in DuckDB.
CHECK_FUNCTION_SQL_PART = """
CASE k.function_name
  WHEN 'NOT_BLANK' THEN coalesce(v IS NOT NULL AND trim(v, ' ') <> '', false)
  WHEN 'VALID_EMAIL' THEN regexp_full_match(v, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')
  WHEN 'VALID_MOBILE' THEN regexp_full_match(v, '06[0-9]{8}')
  WHEN 'MAX_ONE_YEAR_OLD' THEN TRY_CAST(v AS DATE) >= DATE '2024-03-01'
  WHEN 'IS_EMAIL' THEN (regexp_full_match(v, '[\\x00-\\x7F]*') AND strlen(v) <= 254
       AND strlen(split_part(v, '@', 1)) <= 64
       AND regexp_full_match(v, '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\\.)+[A-Za-z]{1,63}'))
END"""

KNOWN_FUNCTIONS_SQL_PART = "('NOT_BLANK','VALID_EMAIL','VALID_MOBILE','MAX_ONE_YEAR_OLD','IS_EMAIL')"


def _verdicts_sql(obj: str, alias: str, table: str, columns: list[str], key: str) -> str:
    return f"""
SELECT 'DQ_1740787200' AS validation_id, '{obj}' AS table_name, k.col AS column_name, k.rule_code,
       k.record_id, {CHECK_FUNCTION_SQL_PART} AS is_valid,
       CAST(NULL AS VARCHAR) AS error_message, TIMESTAMP '2025-03-01 00:00:00' AS validation_timestamp
FROM (SELECT kk.*, CAST({alias}.{key} AS VARCHAR) AS record_id, {_value_case(alias, columns, "kk")} AS v
      FROM {table} {alias} JOIN ok_checks kk ON kk.obj = '{obj}' AND kk.function_name IN {KNOWN_FUNCTIONS_SQL_PART}) k"""


OK_VALIDATOR_CHECKS_SQL_PART = """
ok_checks AS (
  SELECT b.obj, b.col, b.tname, b.rule_code, r.function_name
  FROM bindings b JOIN v_rules r ON r.rule_code = b.rule_code
  WHERE b.rule_set = 'VALIDATOR' AND r.active AND b.db = 'CRM_DB' AND b.sch = 'CORE')"""

_WITH_VALIDATOR = "WITH " + ",".join(
    [CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART, OK_VALIDATOR_CHECKS_SQL_PART]
)

# ------------------------------------------------------------- catalog jobs

RULE_CATALOG_SQL = "WITH " + ",".join([VALIDATOR_RULES_SQL_PART, CLEANER_RULES_SQL_PART]) + """
SELECT 'VALIDATOR' AS rule_set, rule_code, CAST(NULL AS VARCHAR) AS name, description, 'FUNCTION' AS kind,
       CAST(NULL AS VARCHAR) AS value_type, function_name, CAST(NULL AS VARCHAR) AS operator,
       CAST(NULL AS VARCHAR) AS expression, CAST(NULL AS VARCHAR[]) AS allowed_values,
       CAST(NULL AS INTEGER) AS threshold, CAST(NULL AS INTEGER) AS version, active,
       created_date AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
FROM v_rules
UNION ALL
SELECT 'CLEANER', rule_code, name, description, kind, value_type, NULL, operator, expression, allowed_values,
       CAST(threshold AS INTEGER), CAST(version AS INTEGER), active, creation_date, update_date
FROM c_rules"""


def rule_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both rule shapes merged into one catalog, one current row per set and code."""
    return cm.catalog_of(TableFolder(spark, folder))


CURRENT_BINDINGS_SQL = "WITH " + CURRENT_TAGS_SQL_PART + """
SELECT obj AS object_name, col AS column_name, tsch AS tag_schema, tname AS tag_name, rule_code, set_at
FROM bindings"""


def current_bindings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tag history reduced to the rule bindings in force."""
    return cat.current_bindings(TableFolder(spark, folder)("column_tags"))


TAG_LISTING_SQL = "WITH " + CURRENT_TAGS_SQL_PART + """
SELECT obj AS object_name, col AS column_name, tname AS tag_name, rule_code
FROM bindings WHERE rule_set = 'VALIDATOR' AND obj = 'CRM_CUSTOMER'
ORDER BY object_name, column_name, tag_name"""


def tag_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The validator tags currently set on CRM_CUSTOMER's columns, sorted."""
    return cat.tag_listing(TableFolder(spark, folder)("column_tags"), cm.CUSTOMER)


RESOLVE_CHECKS_SQL = "WITH " + ",".join(
    [CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART, CLEANER_RULES_SQL_PART]
) + """,
cat AS (
  SELECT 'VALIDATOR' AS rule_set, rule_code, 'FUNCTION' AS kind, function_name, CAST(NULL AS VARCHAR) AS value_type,
         CAST(NULL AS VARCHAR[]) AS allowed_values, CAST(NULL AS VARCHAR) AS expression,
         CAST(NULL AS INTEGER) AS threshold, active FROM v_rules
  UNION ALL
  SELECT 'CLEANER', rule_code, kind, NULL, value_type, allowed_values, expression, CAST(threshold AS INTEGER), active
  FROM c_rules)
SELECT b.obj AS object_name, b.col AS column_name, b.tsch AS tag_schema, b.tname AS tag_name, b.rule_code,
       CASE WHEN c.rule_code IS NULL THEN 'RULE_NOT_FOUND' WHEN NOT c.active THEN 'INACTIVE' ELSE 'OK' END AS status,
       c.kind, c.function_name, c.value_type, c.allowed_values, c.expression, c.threshold
FROM bindings b LEFT JOIN cat c ON c.rule_set = b.rule_set AND c.rule_code = b.rule_code"""


def resolve_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current bindings joined to the catalog: checks, and skips with the reason."""
    return cm.resolved_of(TableFolder(spark, folder)).select(*cat.RESOLVED_COLUMNS)


RULE_COVERAGE_SQL = "WITH " + ",".join(
    [CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART, CLEANER_RULES_SQL_PART]
) + """,
cat AS (SELECT 'VALIDATOR' AS rule_set, rule_code, active FROM v_rules
        UNION ALL SELECT 'CLEANER', rule_code, active FROM c_rules),
bound AS (SELECT rule_set, rule_code, list_sort(list_distinct(list(obj || '.' || col))) AS bound_columns,
                 count(*) AS n_bindings FROM bindings GROUP BY rule_set, rule_code)
SELECT coalesce(c.rule_set, b.rule_set) AS rule_set, coalesce(c.rule_code, b.rule_code) AS rule_code,
       c.rule_code IS NOT NULL AS in_catalog, c.active,
       coalesce(b.bound_columns, CAST([] AS VARCHAR[])) AS bound_columns,
       CAST(coalesce(b.n_bindings, 0) AS BIGINT) AS n_bindings
FROM cat c FULL OUTER JOIN bound b ON c.rule_set = b.rule_set AND c.rule_code = b.rule_code"""


def rule_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which rules are bound where, and which bindings name no rule."""
    tables = TableFolder(spark, folder)
    return cat.rule_coverage(cat.binding_rows(tables("column_tags")), cm.catalog_of(tables))


# ------------------------------------------------------------ column checks


def _column_check(spark: SparkSession, folder: str, column: str, check) -> DataFrame:
    df = TableFolder(spark, folder)("crm_customer")
    return df.select("c_customer_sk", F.col(column).alias("value"), check(F.col(column)).alias("is_valid"))


CHECK_NOT_BLANK_SQL = """
SELECT c_customer_sk, c_last_name AS value, coalesce(c_last_name IS NOT NULL AND trim(c_last_name, ' ') <> '', false) AS is_valid
FROM crm_customer"""


def check_not_blank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Not-blank check on c_last_name for every customer row."""
    return _column_check(spark, folder, "c_last_name", chk.not_blank)


CHECK_EMAIL_FORMAT_SQL = """
SELECT c_customer_sk, c_email_address AS value,
       regexp_full_match(c_email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}') AS is_valid
FROM crm_customer"""


def check_email_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail shape check on c_email_address for every customer row."""
    return _column_check(spark, folder, "c_email_address", chk.email_format)


CHECK_PHONE_FORMAT_SQL = """
SELECT c_customer_sk, phone AS value, regexp_full_match(phone, '06[0-9]{8}') AS is_valid FROM crm_customer"""


def check_phone_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile number check on phone for every customer row."""
    return _column_check(spark, folder, "phone", chk.phone_format)


CHECK_FRESHNESS_SQL = """
SELECT c_customer_sk, registration_date AS value, registration_date >= DATE '2024-03-01' AS is_valid
FROM crm_customer"""


def check_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """At-most-one-year-old check on registration_date as of 2025-03-01."""
    return _column_check(spark, folder, "registration_date", lambda c: chk.freshness(c, cm.AS_OF))


CHECK_EMAIL_SYNTAX_SQL = (
    "SELECT c_customer_sk, value, "
    + CHECK_FUNCTION_SQL_PART.replace("CASE k.function_name", "CASE 'IS_EMAIL'")
    + " AS is_valid FROM (SELECT c_customer_sk, c_email_address AS value, c_email_address AS v FROM crm_customer) k"
)


def check_email_syntax_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict e-mail syntax check on c_email_address for every customer row."""
    return _column_check(spark, folder, "c_email_address", chk.email_syntax)


# Made-up user functions of the custom-function job: SQL functions a user
# registers in the session; rules that name them are applied like built-ins.
USER_FUNCTIONS_SQL = [
    "CREATE OR REPLACE TEMPORARY FUNCTION NOT_BLANK(v STRING) RETURNS BOOLEAN "
    "RETURN coalesce(v IS NOT NULL AND trim(v) <> '', false)",
    "CREATE OR REPLACE TEMPORARY FUNCTION VALID_MOBILE(v STRING) RETURNS BOOLEAN "
    "RETURN v rlike '^06[0-9]{8}$' AND length(v) = 10",
]


def check_custom_function_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply session-registered boolean functions that rules name to their columns.

    The user functions are SQL functions; the registry is built without the
    built-in checks, so every verdict comes from the user's function.  Rules
    naming a function nobody registered give one error row each.
    """
    for stmt in USER_FUNCTIONS_SQL:
        spark.sql(stmt)
    tables = TableFolder(spark, folder)
    checks, _ = cm.validator_checks(tables, object_name=cm.CUSTOMER)
    reg = chk.CheckRegistry(spark, builtins=False)
    verdicts, _ = validate_table(tables("crm_customer"), cm.CUSTOMER, cm.TABLE_KEYS[cm.CUSTOMER], checks, reg, cm.run_context())
    by_code = {c.rule_code: c.function_name for c in checks}
    fn = F.create_map(*[x for code, name in sorted(by_code.items()) for x in (F.lit(code), F.lit(name))])
    return verdicts.select(
        "table_name", "column_name", "rule_code", F.try_element_at(fn, F.col("rule_code")).alias("function_name"),
        "record_id", "is_valid", "error_message",
    )


# ---------------------------------------------------------------- runs


def _run(spark: SparkSession, folder: str, job: str, names: list[str], schema_wide: bool):
    tables = TableFolder(spark, folder)
    checks, skipped = cm.validator_checks(tables, object_name=None if schema_wide else names[0], schema_wide=schema_wide)
    if schema_wide:
        names = sorted({*names, *(c.object_name.upper() for c in checks)})
    subjects = cm.subject_tables(tables, names)
    base = cm.run_folder(spark, job)
    store = VerdictStore(spark, f"{base}/verdict_store")
    log = AppendLog(spark, f"{base}/run_log", RUN_LOG_SCHEMA)
    outcome = run_validation(subjects, checks, skipped, cm.registry(spark), cm.run_context(), store, log)
    return outcome, base


def validate_into(
    spark: SparkSession, folder: str, store: VerdictStore, table: str | None = None, key: list[str] | None = None,
    run_at: dt.datetime | None = None, run_log: AppendLog | None = None,
) -> RunOutcome:
    """Validate one table of the folder, by default every tagged table of the standard
    schema, and add the verdicts to ``store`` under a new run id.

    ``key`` names the columns that identify a record, by default those of the
    standard tables, else the first column.  The reports of
    ``vigil.operators.reports`` take ``store.read()``.  A table that the folder
    lacks raises ``FileNotFoundError``.
    """
    tables = TableFolder(spark, folder)
    keys = cm.TABLE_KEYS | ({table.upper(): key} if table and key else {})
    checks, skipped = cm.validator_checks(tables, object_name=table, schema_wide=table is None)
    subjects = cm.subject_tables(tables, [table] if table else sorted({c.object_name.upper() for c in checks}), keys)
    if table and not subjects:
        raise FileNotFoundError(tables.path(table))
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ctx = RunContext(run_id=make_run_id(run_at, unique=True), run_at=run_at)
    return run_validation(subjects, checks, skipped, cm.registry(spark), ctx, store, run_log)


VALIDATE_TABLE_RUN_SQL = _WITH_VALIDATOR + _verdicts_sql(
    "CRM_CUSTOMER", "c", "crm_customer", CUSTOMER_COLUMNS, "c_customer_sk"
)


def validate_table_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate CRM_CUSTOMER under run DQ_1740787200 and return the written verdicts.

    Missing and inactive rules are logged as warnings and skipped; the run's
    partition of a fresh verdict store is written and read back.
    """
    outcome, _ = _run(spark, folder, "validate_table_run", [cm.CUSTOMER], schema_wide=False)
    return outcome.verdicts


_ERROR_ROWS_SQL = """
SELECT 'DQ_1740787200' AS validation_id, k.obj AS table_name, k.col AS column_name, k.rule_code,
       'ERROR' AS record_id, false AS is_valid,
       CASE WHEN k.function_name NOT IN """ + KNOWN_FUNCTIONS_SQL_PART + """ THEN 'unknown check function ' || k.function_name
            ELSE 'column ' || k.col || ' not found in ' || k.obj END AS error_message,
       TIMESTAMP '2025-03-01 00:00:00' AS validation_timestamp
FROM ok_checks k
WHERE k.obj IN ('CRM_CUSTOMER', 'CRM_ADDRESS')
  AND (k.function_name NOT IN """ + KNOWN_FUNCTIONS_SQL_PART + """
       OR (k.obj = 'CRM_CUSTOMER' AND k.col NOT IN (""" + ",".join(f"'{c.upper()}'" for c in CUSTOMER_COLUMNS) + """))
       OR (k.obj = 'CRM_ADDRESS' AND k.col NOT IN (""" + ",".join(f"'{c.upper()}'" for c in ADDRESS_COLUMNS) + """)))"""

VALIDATE_SCHEMA_RUN_SQL = (
    _WITH_VALIDATOR
    + _verdicts_sql("CRM_CUSTOMER", "c", "crm_customer", CUSTOMER_COLUMNS, "c_customer_sk")
    + "\nUNION ALL"
    + _verdicts_sql("CRM_ADDRESS", "a", "crm_address", ADDRESS_COLUMNS, "ca_address_sk")
    + "\nUNION ALL"
    + _ERROR_ROWS_SQL
)


def validate_schema_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every tagged table of CRM_DB.CORE under one run id, isolating failing checks."""
    outcome, _ = _run(spark, folder, "validate_schema_run", [cm.CUSTOMER, cm.ADDRESS], schema_wide=True)
    return outcome.verdicts


RULE_ERROR_ISOLATION_SQL = _WITH_VALIDATOR + _ERROR_ROWS_SQL


def rule_error_isolation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The error verdicts of a schema run: one per check that cannot be evaluated."""
    outcome, _ = _run(spark, folder, "rule_error_isolation", [cm.CUSTOMER, cm.ADDRESS], schema_wide=True)
    return outcome.verdicts.where(F.col("record_id") == ERROR_RECORD_ID)


RUN_STATUS_SQL = """
WITH per_check AS (
  SELECT validation_id, table_name, column_name, rule_code,
         count(*) FILTER (WHERE record_id <> 'ERROR') AS n_records,
         max(CASE WHEN record_id = 'ERROR' THEN 1 ELSE 0 END) AS has_error,
         min(validation_timestamp) AS started_at, max(validation_timestamp) AS finished_at
  FROM validation_results GROUP BY ALL)
SELECT validation_id, CAST(sum(n_records) AS BIGINT) AS records_processed, CAST(sum(has_error) AS BIGINT) AS rules_in_error,
       min(started_at) AS started_at, max(finished_at) AS finished_at,
       CASE WHEN sum(n_records) > 0 OR sum(has_error) > 0 THEN 'COMPLETED' ELSE 'NO_RULES_FOUND' END AS status
FROM per_check GROUP BY validation_id"""


def run_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closing status of every run in the verdict history."""
    return run_status(TableFolder(spark, folder)("validation_results"))


def audit_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    """The step log of the schema run, as appended to the run log."""
    outcome, base = _run(spark, folder, "audit_trail", [cm.CUSTOMER, cm.ADDRESS], schema_wide=True)
    return AppendLog(spark, f"{base}/run_log", RUN_LOG_SCHEMA).read().orderBy("seq").select(
        "step_name", "log_level", "object_name", "column_name", "rule_code", "verdicts", "message"
    )


_SUMMARY_SELECT = """
SELECT table_name, column_name, rule_code, count(*) AS total_records,
       count(*) FILTER (WHERE is_valid AND error_message IS NULL) AS valid_records,
       count(*) FILTER (WHERE NOT is_valid AND error_message IS NULL) AS invalid_records,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS error_records"""

CUSTOMER_PASS_COUNTS_SQL = _WITH_VALIDATOR + """,
v AS (""" + _verdicts_sql("CRM_CUSTOMER", "c", "crm_customer", CUSTOMER_COLUMNS, "c_customer_sk") + """)
""" + _SUMMARY_SELECT + """
FROM v GROUP BY table_name, column_name, rule_code ORDER BY table_name, column_name, rule_code"""


def customer_pass_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: validate CRM_CUSTOMER, append the verdicts, summarise per check."""
    outcome, _ = _run(spark, folder, "customer_pass_counts", [cm.CUSTOMER], schema_wide=False)
    return validation_summary_of(outcome.verdicts)


INCREMENTAL_SINCE = "2025-02-20 00:00:00"

INCREMENTAL_VALIDATE_CHANGED_SQL = VALIDATE_TABLE_RUN_SQL.replace(
    "FROM crm_customer c JOIN",
    "FROM (SELECT * FROM crm_customer WHERE updated_at > TIMESTAMP '2025-02-20 00:00:00') c JOIN",
)


MARK_SCHEMA = (
    T.StructType().add("table_name", T.StringType()).add("changed_until", T.TimestampNTZType()).add("validation_id", T.StringType())
)


def validate_changed(
    spark: SparkSession, folder: str, root: str, table: str, version: str, ctx: RunContext, since: dt.datetime | None = None
) -> RunOutcome:
    """Validate the rows of a table whose ``version`` time is later than the last run saw.

    Verdicts are added to the store under ``root``; those that the run id already has
    stay.  The newest time seen is kept beside the store, and the next call goes on
    from there unless it is given ``since``.  The first call validates all rows.
    """
    tables = TableFolder(spark, folder)
    marks = AppendLog(spark, f"{root}/marks", MARK_SCHEMA)
    since = since or marks.read().where(F.col("table_name") == table.upper()).agg(F.max("changed_until")).first()[0]
    rows = tables(table)
    # The upper bound keeps rows that arrive during the run for the next one.
    until = rows.agg(F.max(version)).first()[0]
    changed = rows.where(F.lit(True) if since is None else F.col(version) > F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        changed = changed.where(F.col(version) <= F.lit(until).cast("timestamp_ntz"))
    checks, skipped = cm.validator_checks(tables, object_name=table)
    subjects = {table.upper(): TableInput(changed, cm.TABLE_KEYS.get(table.upper(), rows.columns[:1]))}
    store, log = VerdictStore(spark, f"{root}/verdict_store"), AppendLog(spark, f"{root}/run_log", RUN_LOG_SCHEMA)
    outcome = run_validation(subjects, checks, skipped, cm.registry(spark), ctx, store, log, add=True)
    if until is not None:
        marks.append(spark.createDataFrame([(table.upper(), max(until, since or until), ctx.run_id)], MARK_SCHEMA))
    return outcome


def incremental_validate_changed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate only customer rows changed since the previous run.

    The filter on ``updated_at`` reaches the Parquet scan.
    """
    base = cm.run_folder(spark, "incremental_validate_changed")
    since = dt.datetime.fromisoformat(INCREMENTAL_SINCE)
    return validate_changed(spark, folder, base, cm.CUSTOMER, "updated_at", cm.run_context(), since).verdicts
