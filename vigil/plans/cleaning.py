"""Standard cleaner jobs: list-of-values detection, matching and repair,
pattern and coherence checks, transformations, deduplication, and the
stage pipeline, on CRM_CUSTOMER and CRM_ADDRESS."""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import pipeline as pl
from vigil.operators import prepare as prep
from vigil.operators import repair as rp
from vigil.operators.catalog import Check, checks_frame
from vigil.plans import common as cm
from vigil.plans.validation import (
    ADDRESS_COLUMNS,
    CHECK_FUNCTION_SQL_PART,
    CLEANER_RULES_SQL_PART,
    CURRENT_TAGS_SQL_PART,
    CUSTOMER_COLUMNS,
    _value_case,
)
from vigil import session
from vigil.sources.store import AppendLog, SnapshotTable
from vigil.sources.tables import TableFolder

TABLE_KEY_COLUMN = {cm.CUSTOMER: "c_customer_sk", cm.ADDRESS: "ca_address_sk"}

PROCESS_LOG_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("process", T.StringType()),
     T.StructField("step", T.StringType()), T.StructField("value", T.StringType()),
     T.StructField("creation_time", T.TimestampNTZType())]
)

# ----------------------------------------------------------------- SQL parts
OK_CLEANER_CHECKS_SQL_PART = """
ok AS (
  SELECT b.obj, b.col, b.rule_code, r.kind, r.value_type, r.allowed_values, r.expression, r.threshold
  FROM bindings b JOIN c_rules r ON r.rule_code = b.rule_code
  WHERE b.rule_set = 'CLEANER' AND r.active)"""

_WITH_CLEANER = "WITH " + ",".join([CURRENT_TAGS_SQL_PART, CLEANER_RULES_SQL_PART, OK_CLEANER_CHECKS_SQL_PART])

VALUES_SQL_PART = f"""
vals AS (
  SELECT 'CRM_CUSTOMER' AS obj, k.col, k.rule_code, k.kind, k.value_type, k.allowed_values, k.expression,
         c.c_customer_sk AS record_key, {_value_case("c", CUSTOMER_COLUMNS)} AS v
  FROM crm_customer c JOIN ok k ON k.obj = 'CRM_CUSTOMER'
  UNION ALL
  SELECT 'CRM_ADDRESS', k.col, k.rule_code, k.kind, k.value_type, k.allowed_values, k.expression,
         a.ca_address_sk, {_value_case("a", ADDRESS_COLUMNS)}
  FROM crm_address a JOIN ok k ON k.obj = 'CRM_ADDRESS')"""

LOV_VIOLATIONS_SQL = _WITH_CLEANER + "," + VALUES_SQL_PART + """
SELECT obj AS table_name, col AS column_name, rule_code, record_key, v AS value
FROM vals
WHERE kind = 'LOV' AND v IS NOT NULL AND CASE
  WHEN value_type = 'NUMBER' THEN NOT coalesce(list_contains(
         list_transform(allowed_values, lambda x: TRY_CAST(x AS DOUBLE)), TRY_CAST(v AS DOUBLE)), false)
  ELSE NOT list_contains(allowed_values, v) END"""


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _lov_checks(tables: TableFolder, object_name: str | None = None) -> list[Check]:
    checks, _ = cm.cleaner_checks(tables, "LOV", object_name)
    return checks


def _violations(tables: TableFolder, names: list[str]) -> DataFrame:
    checks = _lov_checks(tables)
    parts = []
    for name in names:
        mine = [c for c in checks if c.object_name == name]
        parts.append(rp.lov_violations(tables(name), name, TABLE_KEY_COLUMN[name], mine))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lov_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a list rule bound to their column, on both subject tables."""
    return _violations(_tables(spark, folder), [cm.CUSTOMER, cm.ADDRESS])


CHECK_PATTERNS_SQL = _WITH_CLEANER + "," + VALUES_SQL_PART + """
SELECT k.obj AS table_name, k.col AS column_name, k.rule_code,
       CAST(count(v.v) AS BIGINT) AS nb_rows_checked,
       CAST(count(*) FILTER (WHERE v.v IS NOT NULL AND NOT coalesce(v.ok, false)) AS BIGINT) AS nb_rows_invalid
FROM ok k LEFT JOIN (
  SELECT obj, col, rule_code, v,
    CASE WHEN lower(trim(expression)) = 'email' THEN (SELECT """ + CHECK_FUNCTION_SQL_PART.replace(
    "CASE k.function_name", "CASE 'IS_EMAIL'") + """)
         WHEN lower(trim(expression)) = 'ssn' THEN regexp_full_match(v, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
         ELSE regexp_full_match(v, expression) END AS ok
  FROM vals WHERE kind = 'PAT') v ON v.obj = k.obj AND v.col = k.col AND v.rule_code = k.rule_code
WHERE k.kind = 'PAT' AND k.obj IN ('CRM_CUSTOMER', 'CRM_ADDRESS')
GROUP BY k.obj, k.col, k.rule_code"""


def _pattern_report(tables: TableFolder, names: list[str], frames: dict[str, DataFrame] | None = None) -> DataFrame:
    checks, _ = cm.cleaner_checks(tables, "PAT")
    parts = []
    for name in names:
        mine = [c for c in checks if c.object_name == name]
        df = frames[name] if frames and name in frames else tables(name)
        parts.append(pl.check_patterns(df, name, mine))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pattern binding on both tables: values checked and values failing."""
    return _pattern_report(_tables(spark, folder), [cm.CUSTOMER, cm.ADDRESS])


CHECK_COHERENCE_SQL = """
SELECT CAST(c_customer_sk AS VARCHAR) AS record_id, p.predicate,
  CASE p.predicate
    WHEN 'GENDER_MATCHES_SALUTATION' THEN CASE
      WHEN c_salutation IS NULL OR cust_c_gender IS NULL THEN NULL
      WHEN c_salutation IN ('Mr.', 'Sir') THEN cust_c_gender = 'M'
      WHEN c_salutation IN ('Mrs.', 'Ms.', 'Miss') THEN cust_c_gender = 'F'
      ELSE true END
    WHEN 'REGISTERED_AFTER_BIRTH' THEN CASE
      WHEN c_birth_year IS NULL OR registration_date IS NULL THEN NULL
      ELSE registration_date >= make_date(c_birth_year, 1, 1) END
    WHEN 'BIRTH_DATE_REAL' THEN CASE
      WHEN c_birth_year IS NULL OR c_birth_month IS NULL OR c_birth_day IS NULL THEN NULL
      ELSE coalesce(TRY_CAST(printf('%04d-%02d-%02d', c_birth_year, c_birth_month, c_birth_day) AS DATE) <= DATE '2025-03-01'
                    AND c_birth_month BETWEEN 1 AND 12 AND c_birth_day BETWEEN 1 AND 31 AND c_birth_year BETWEEN 1 AND 9999, false) END
  END AS is_valid
FROM crm_customer,
  (VALUES ('GENDER_MATCHES_SALUTATION'), ('REGISTERED_AFTER_BIRTH'), ('BIRTH_DATE_REAL')) AS p(predicate)"""


def check_coherence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-column coherence verdicts of every customer row."""
    return pl.check_coherence(_tables(spark, folder)("crm_customer"), "c_customer_sk", pl.customer_predicates(cm.AS_OF))


# -------------------------------------------------------------- preparation

#: Salutation to gender code, exact text.  ``Mrs.`` with a dot is not in it.
GENDER_MAP = {"Ms.": "F", "Mr.": "M", "Miss": "F", "Sir": "M", "Mrs": "F"}

DERIVE_GENDER_SQL = """
SELECT c_customer_sk, c_salutation,
  CASE c_salutation WHEN 'Ms.' THEN 'F' WHEN 'Mr.' THEN 'M' WHEN 'Miss' THEN 'F' WHEN 'Sir' THEN 'M'
    WHEN 'Mrs' THEN 'F' END AS derived_gender, cust_c_gender
FROM crm_customer"""


def derive_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gender code derived from the salutation beside the stored gender."""
    df = prep.derive_mapped_column(_tables(spark, folder)("crm_customer"), "c_salutation", "derived_gender", GENDER_MAP)
    return df.select("c_customer_sk", "c_salutation", "derived_gender", "cust_c_gender")


def assign_row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """A content-derived surrogate id for every customer row."""
    df = _tables(spark, folder)("crm_customer")
    return df.select("c_customer_sk", "updated_at", prep.content_row_id(df).alias("row_id"))


def prepare_working_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the customer master with a stored uuid on every row."""
    df = _tables(spark, folder)("crm_customer")
    target = SnapshotTable(spark, cm.run_folder(spark, "prepare_working_customer") + "/working_customer")
    return prep.snapshot_table(prep.with_missing_uuids(df), target).select(*df.columns)


def customer_corrections() -> list[prep.Correction]:
    """Known slips of the customer master and what to write instead."""
    none = F.lit(None)
    return [
        prep.Correction("misspelt Miss", F.col("c_salutation") == "Mis", {"c_salutation": F.lit("Miss"), "cust_c_gender": F.lit("F")}),
        prep.Correction("placeholder e-mail", F.col("c_email_address") == "noreply@example.com", {"c_email_address": none}),
        prep.Correction("impossible birth month", ~F.col("c_birth_month").between(1, 12), {"c_birth_day": none, "c_birth_month": none}),
        prep.Correction("blocked without e-mail", (F.col("status") == "blocked") & F.col("c_email_address").isNull(), {"status": F.lit("inactive")}),
    ]


PATCH_ROWS_SQL = """
WITH fixed AS (
  SELECT c_customer_sk, updated_at,
    CASE WHEN c_salutation = 'Mis' THEN 'Miss' ELSE c_salutation END AS c_salutation,
    CASE WHEN c_salutation = 'Mis' THEN 'F' ELSE cust_c_gender END AS cust_c_gender,
    CASE WHEN c_email_address = 'noreply@example.com' THEN NULL ELSE c_email_address END AS c_email_address,
    CASE WHEN c_birth_month < 1 OR c_birth_month > 12 THEN NULL ELSE c_birth_day END AS c_birth_day,
    CASE WHEN c_birth_month < 1 OR c_birth_month > 12 THEN NULL ELSE c_birth_month END AS c_birth_month, status
  FROM crm_customer)
SELECT * REPLACE (CASE WHEN status = 'blocked' AND c_email_address IS NULL THEN 'inactive' ELSE status END AS status) FROM fixed"""


def correct_rows(
    spark: SparkSession, folder: str, table: str, corrections: list[prep.Correction]
) -> tuple[DataFrame, DataFrame]:
    """Apply corrections to the named table; the new snapshot and the matching rows per correction, both written."""
    fixed, report = prep.patch_rows(_tables(spark, folder)(table), corrections)
    base = cm.run_folder(spark, "correct_rows")
    return _snapshot(spark, base, table.lower(), fixed), _snapshot(spark, base, "report", report)


def patch_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows after the standard corrections."""
    fixed, _ = correct_rows(spark, folder, cm.CUSTOMER, customer_corrections())
    return fixed.select(
        "c_customer_sk", "updated_at", "c_salutation", "cust_c_gender", "c_email_address", "c_birth_day", "c_birth_month", "status"
    )


LOOKUP_ROWS_SQL = """
SELECT c_customer_sk, c_salutation, cust_c_gender, status, updated_at FROM crm_customer WHERE c_salutation = 'Dr.'"""


def lookup_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose salutation is exactly 'Dr.'."""
    return prep.lookup_rows(_tables(spark, folder)("crm_customer"), "c_salutation", ["Dr."]).select(
        "c_customer_sk", "c_salutation", "cust_c_gender", "status", "updated_at"
    )


COLUMN_DOMAIN_SQL = "SELECT c_salutation AS value, count(*) AS n_rows FROM crm_customer GROUP BY c_salutation"


def column_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct salutation with its row count, NULL included."""
    return prep.column_domain(_tables(spark, folder)("crm_customer"), "c_salutation")


# ----------------------------------------------------------------- matching


def _single_check(tables: TableFolder, object_name: str, column: str) -> Check:
    for c in _lov_checks(tables, object_name):
        if c.column_name == column.upper():
            return c
    raise LookupError(f"no active list rule bound to {object_name}.{column}")


def match_string_lov_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best and literal fuzzy proposals for each distinct salutation outside its list."""
    tables = _tables(spark, folder)
    check = _single_check(tables, cm.CUSTOMER, "C_SALUTATION")
    values = rp.distinct_unmatched(tables("crm_customer"), "c_salutation", check)
    return rp.match_string_values(spark, values, check)


MATCH_NUMERIC_LOV_SQL = _WITH_CLEANER + """,
rule AS (SELECT allowed_values FROM ok WHERE obj = 'CRM_ADDRESS' AND col = 'CA_GMT_OFFSET' AND kind = 'LOV'),
entries AS (SELECT TRY_CAST(e.x AS DOUBLE) AS num, e.pos FROM rule,
            (SELECT unnest(allowed_values) AS x, generate_subscripts(allowed_values, 1) AS pos FROM rule) e),
bad AS (SELECT DISTINCT ca_gmt_offset AS value FROM crm_address
        WHERE ca_gmt_offset IS NOT NULL AND ca_gmt_offset NOT IN (SELECT num FROM entries WHERE num IS NOT NULL))
SELECT value,
  (SELECT num FROM entries WHERE num IS NOT NULL ORDER BY abs(value - num), pos LIMIT 1) AS best_value,
  (SELECT num FROM entries WHERE num IS NOT NULL ORDER BY value - num, pos LIMIT 1) AS literal_value
FROM bad"""


def match_numeric_lov_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest and literal list entries for each distinct UTC offset outside its list."""
    tables = _tables(spark, folder)
    check = _single_check(tables, cm.ADDRESS, "CA_GMT_OFFSET")
    values = rp.distinct_unmatched(tables("crm_address"), "ca_gmt_offset", check)
    return rp.match_numeric_values(values, check)


def _preview(tables: TableFolder) -> DataFrame:
    spark = tables.spark
    violations = _violations(tables, [cm.CUSTOMER, cm.ADDRESS])
    checks = _lov_checks(tables)
    rmap = rp.repair_map(violations, checks_frame(spark, checks))
    rmap, _ = rp.sized(rmap, rp.DEFAULT_BROADCAST_LIMIT)
    return rp.preview_repairs(violations, rmap)


def preview_repairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: each violating row's key, old value and the value cleaning would write."""
    return _preview(_tables(spark, folder))


# ------------------------------------------------------------------ cleaning


def _snapshot(spark: SparkSession, base: str, name: str, df: DataFrame) -> DataFrame:
    target = SnapshotTable(spark, f"{base}/{name}")
    target.write(df)
    return target.read(df.schema)


def apply_repairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write salutation repairs back to a new customer snapshot; other values stay."""
    tables = _tables(spark, folder)
    df = tables("crm_customer")
    check = _single_check(tables, cm.CUSTOMER, "C_SALUTATION")
    res = rp.clean_lov(df, cm.CUSTOMER, "c_customer_sk", [check])
    base = cm.run_folder(spark, "apply_repairs")
    stored = _snapshot(spark, base, "crm_customer", res.cleaned)
    return stored.select("c_customer_sk", "uuid", "c_salutation", "updated_at", "cust_c_gender", "status")


def cleaning_log_rows(
    spark: SparkSession, report_rows: list, checks: list[Check], start: dt.datetime, first_id: int = 1,
    refused: list[tuple[Check, str]] = (),
) -> DataFrame:
    """The cleaning log of one list-of-values run: a reset entry, then per
    binding its statements and its staged-row count, and the rules that could not run."""
    rows = [("clean_table_lov", "report table reset", None)]
    counts = {(r["column_name"], r["rule_code"]): r["nb_rows_cleaned"] for r in report_rows}
    for pos, c in enumerate(sorted(checks, key=lambda c: (c.column_name, c.rule_code)), start=1):
        lst = ", ".join(f"'{v}'" for v in (c.allowed_values or ()))
        rows += [
            ("clean_lov_rule", "bindings seen", str(pos)),
            ("clean_lov_rule", "violation query",
             f"select key, {c.column_name.lower()} from {c.object_name.lower()} where not ({c.column_name.lower()} in ({lst}))"),
            ("clean_lov_rule", "staging query",
             f"distinct violating values of {c.column_name.lower()} scored against rule {c.rule_code} at threshold {c.threshold}"),
            ("clean_lov_rule", "update statement",
             f"join repairs on value and write {c.column_name.lower()} into a new snapshot of {c.object_name.lower()}"),
            ("clean_lov_rule", "rows staged", str(counts.get((c.column_name, c.rule_code), 0))),
        ]
    rows += [("clean_lov_rule", "rule refused", f"{c.rule_code} on {c.column_name.lower()}: {reason}") for c, reason in refused]
    logged = [(first_id + i, p, s, v, start + dt.timedelta(microseconds=i)) for i, (p, s, v) in enumerate(rows)]
    return spark.createDataFrame(logged, PROCESS_LOG_SCHEMA)


@dataclass
class CleanedTable:
    """What one cleaning run leaves in ``folder``: the cleaned rows, its report and its log."""

    rows: DataFrame
    report: DataFrame
    log: DataFrame
    folder: str
    refused: list[tuple[Check, str]]


def _key_of(table: str, df: DataFrame, key: str | None) -> str:
    return key or TABLE_KEY_COLUMN.get(table.upper(), df.columns[0])


def clean_table_lov(
    spark: SparkSession, folder: str, table: str, key: str | None = None, with_changes: bool = False,
    job: str = "clean_table_lov", first_id: int = 1,
) -> CleanedTable:
    """Repair every column of the named table that is bound to an active list rule.

    ``key`` is the table's id column, by default that of the standard tables, else
    the first one.  The cleaned snapshot, the log and nothing else are written, to a
    fresh folder.  A rule that cannot be read is logged and returned as refused.
    """
    tables = _tables(spark, folder)
    df = tables(table)
    res = rp.clean_lov(df, table, _key_of(table, df, key), _lov_checks(tables, table), with_changes=with_changes)
    base = cm.run_folder(spark, job)
    rows = _snapshot(spark, base, table.lower(), res.cleaned)
    report = session.stored(res.report.orderBy("column_name", "rule_code"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = cleaning_log_rows(spark, report.collect(), res.checks, now, first_id, res.refused)
    AppendLog(spark, f"{base}/process_logging", PROCESS_LOG_SCHEMA).append(log)
    return CleanedTable(rows, report, log, base, res.refused)


def clean_table_lov_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean CRM_CUSTOMER's list-bound columns; one count per binding."""
    return clean_table_lov(spark, folder, cm.CUSTOMER).report


def cleaning_audit_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning log one list-of-values run on CRM_CUSTOMER writes."""
    base = clean_table_lov(spark, folder, cm.CUSTOMER).folder
    return (
        AppendLog(spark, f"{base}/process_logging", PROCESS_LOG_SCHEMA).read()
        .select(F.col("id").alias("seq"), "process", "step", "value").orderBy("seq")
    )


def clean_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer row, the changes list-of-values cleaning made to it."""
    rows = clean_table_lov(spark, folder, cm.CUSTOMER, with_changes=True).rows
    return rows.where(F.size("changes") > 0).select("c_customer_sk", "updated_at", "changes")


def clean_schema_lov_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both subject tables' list-bound columns in one run; one report row per binding."""
    customers = clean_table_lov(spark, folder, cm.CUSTOMER)
    addresses = clean_table_lov(spark, folder, cm.ADDRESS, first_id=customers.log.count() + 1)
    return customers.report.unionByName(addresses.report)


TRANSFORM_COLUMNS_SQL = """
SELECT c_customer_sk, updated_at, trim(c_first_name, ' \t\n\r') AS c_first_name,
       trim(c_last_name, ' \t\n\r') AS c_last_name, lower(trim(status, ' \t\n\r')) AS status,
       lower(trim(c_email_address, ' \t\n\r')) AS c_email_address
FROM crm_customer"""


def transform_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered text normalisation of customer names, status and e-mail.

    The number of rows changed per column goes to a report table of the run.
    """
    out, report = pl.transform_columns(_tables(spark, folder)("crm_customer"), pl.CUSTOMER_TRANSFORMS)
    _snapshot(spark, cm.run_folder(spark, "transform_columns"), "report", report)
    return out.select("c_customer_sk", "updated_at", "c_first_name", "c_last_name", "status", "c_email_address")


DEDUP_BY_KEY_SQL = """
SELECT * FROM crm_customer QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY updated_at DESC) = 1"""


def dedup_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version per customer key."""
    return pl.dedup_by_key(_tables(spark, folder)("crm_customer"), ["c_customer_sk"], "updated_at")


#: Text normalisation that full cleaning applies to a table.
TABLE_TRANSFORMS = {cm.CUSTOMER: pl.CUSTOMER_TRANSFORMS}


def clean_table(
    spark: SparkSession, folder: str, table: str, key: str | None = None, version: str | None = "updated_at",
    transforms: list[pl.Transform] | None = None,
) -> CleanedTable:
    """Full cleaning of the named table: LOV, TRANSFORM, PATTERN, DEDUP, with one report.

    ``key`` identifies a record; of its rows the one with the greatest ``version``
    stays (without such a column, the greatest by all others).  ``transforms``
    default to those of the standard tables, else none.

    Each stage that changes the table writes a snapshot before the next stage
    reads it, so no stage re-runs the ones before it; the last stage's snapshot is
    the cleaned table.  The LOV stage's change lists get a snapshot of their own.
    """
    tables = _tables(spark, folder)
    table = table.upper()
    pat_checks, _ = cm.cleaner_checks(tables, "PAT", table)
    lov = clean_table_lov(spark, folder, table, key, with_changes=True, job="clean_table")
    key, base = _key_of(table, lov.rows, key), lov.folder
    versioned = version in lov.rows.columns
    keys = [key, version] if versioned else [key]
    _snapshot(spark, base, "clean_metrics", lov.rows.where(F.size("changes") > 0).select(*keys, "changes"))
    transforms = TABLE_TRANSFORMS.get(table, []) if transforms is None else transforms
    counter = itertools.count(1)
    stages = [
        *([pl.transform_stage(table, transforms)] if transforms else []),
        pl.pattern_stage(table, pat_checks),
        pl.dedup_stage(table, [key], version if versioned else None),
    ]
    # The last stage's output is the cleaned table itself.
    rest = pl.run_stages(
        lov.rows.drop("changes"), stages,
        materialize=lambda d, last: _snapshot(spark, base, "cleaned" if last else f"stage_{next(counter)}", d),
    )
    report = session.stored(lov.report.select(F.lit("LOV").alias("stage"), "*").unionByName(rest.report))
    now, first_id = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), lov.log.count() + 1
    stage_log = spark.createDataFrame([
        (first_id + i, "master_clean_table", f"stage {r['stage']}", f"{r['column_name']}:{r['rule_code']}={r['nb_rows_changed']}", now + dt.timedelta(microseconds=i))
        for i, r in enumerate(report.collect())
    ], PROCESS_LOG_SCHEMA)
    AppendLog(spark, f"{base}/process_logging", PROCESS_LOG_SCHEMA).append(stage_log)
    return CleanedTable(rest.df, report, lov.log.unionByName(stage_log), base, lov.refused)


def master_clean_table_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report of the full cleaning of CRM_CUSTOMER."""
    return clean_table(spark, folder, cm.CUSTOMER).report


FIXED_POINT_COLUMNS = [
    "c_customer_sk", "updated_at", "c_salutation", "cust_c_gender", "c_birth_month", "c_birth_country",
    "status", "c_first_name", "c_last_name", "c_email_address",
]


def _fingerprint(df: DataFrame) -> tuple:
    """An order-independent digest of a table's rows (row count and sums of row hashes)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
               F.sum(F.hash(*[F.col(c) for c in df.columns]).cast("bigint")).alias("t")).first()
    return (r["n"], r["s"], r["t"])


def clean_to_fixed_point_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat transformation and list cleaning until a pass changes nothing.

    Every pass is written as a snapshot (cutting the lineage) and its change
    count decides whether another pass runs.  Passes are not capped: a pass
    that changes values but returns the table to the state of an earlier
    pass means the rules undo each other, and the job fails rather than
    return rows that are not stable.
    """
    tables = _tables(spark, folder)
    current = tables("crm_customer")
    checks = _lov_checks(tables, cm.CUSTOMER)
    base = cm.run_folder(spark, "clean_to_fixed_point")
    passes = 0
    seen: dict[tuple, int] = {}
    while True:
        passes += 1
        transformed, t_report = pl.transform_columns(current, pl.CUSTOMER_TRANSFORMS)
        res = rp.clean_lov(transformed, cm.CUSTOMER, "c_customer_sk", checks)
        t_changed = t_report.agg(F.sum("rows_changed")).first()[0] or 0
        l_changed = res.report.agg(F.sum("nb_rows_changed")).first()[0] or 0
        current = _snapshot(spark, base, f"pass_{passes:03d}", res.cleaned)
        if (t_changed + l_changed) == 0:
            break
        state = _fingerprint(current)
        if state in seen:
            raise RuntimeError(
                f"cleaning does not converge: pass {passes} returns the table of pass {seen[state]}"
            )
        seen[state] = passes
    return current.select(*FIXED_POINT_COLUMNS, F.lit(passes).cast("int").alias("passes"))
