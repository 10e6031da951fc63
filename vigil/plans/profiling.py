"""Standard profiling and patch-feed jobs on the customer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigil.operators import patches as pt
from vigil.operators import profile as pf
from vigil.plans import common as cm
from vigil.plans.cleaning import _WITH_CLEANER, _lov_checks, _preview
from vigil.sources.store import SnapshotTable
from vigil.sources.tables import TableFolder

#: Customer columns a patch may change, with their types.
PATCHABLE_COLUMNS: dict[str, T.DataType] = {
    "c_salutation": T.StringType(),
    "cust_c_gender": T.StringType(),
    "c_birth_month": T.IntegerType(),
    "c_email_address": T.StringType(),
    "phone": T.StringType(),
    "status": T.StringType(),
    "c_birth_country": T.StringType(),
    "ssn": T.StringType(),
    "c_last_name": T.StringType(),
}


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)("crm_customer")


def _profile_arm(c: str, kind: str) -> str:
    blank = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if kind == "s" else "0"
    if kind == "ts":
        lo, hi = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S.%f')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
        f"CAST({blank} AS BIGINT) AS n_blank, count(DISTINCT {c}) AS n_distinct, {lo} AS min_value, {hi} AS max_value "
        "FROM crm_customer"
    )


_PROFILE_KINDS = {
    "c_customer_sk": "n", "c_customer_id": "s", "uuid": "s", "c_salutation": "s", "c_first_name": "s",
    "c_last_name": "s", "cust_c_gender": "s", "c_birth_day": "n", "c_birth_month": "n", "c_birth_year": "n",
    "c_birth_country": "s", "c_email_address": "s", "phone": "s", "registration_date": "d", "status": "s",
    "ssn": "s", "c_current_addr_sk": "n", "updated_at": "ts",
}

EXACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_arm(c, k) for c, k in _PROFILE_KINDS.items())


def exact_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values, minimum and maximum of every customer column."""
    return pf.exact_column_profile(_customers(spark, folder))


def _customer_lists(tables: TableFolder) -> dict[str, list[str]]:
    """Allowed lists of CRM_CUSTOMER columns bound to an active list rule
    (first rule by code when a column has several)."""
    lists: dict[str, list[str]] = {}
    for c in sorted(_lov_checks(tables, cm.CUSTOMER), key=lambda c: (c.column_name, c.rule_code)):
        lists.setdefault(c.column_name.lower(), list(c.allowed_values or ()))
    return lists


_CUSTOMER_LISTS_SQL_PART = """,
lists AS (SELECT col, first(allowed_values ORDER BY rule_code) AS allowed_values
          FROM ok WHERE obj = 'CRM_CUSTOMER' AND kind = 'LOV' GROUP BY col),
long AS (SELECT u.col, u.value FROM crm_customer
         CROSS JOIN LATERAL (VALUES ('C_SALUTATION', c_salutation), ('CUST_C_GENDER', cust_c_gender),
            ('C_BIRTH_MONTH', CAST(c_birth_month AS VARCHAR)), ('STATUS', status),
            ('C_BIRTH_COUNTRY', c_birth_country), ('C_FIRST_NAME', c_first_name), ('C_LAST_NAME', c_last_name),
            ('C_EMAIL_ADDRESS', c_email_address), ('PHONE', phone), ('SSN', ssn)) AS u(col, value)
         WHERE u.value IS NOT NULL AND u.col IN (SELECT col FROM lists)),
counts AS (SELECT col, value, count(*) AS n_rows FROM long GROUP BY col, value)"""

VALUE_FREQUENCY_TOP_K_SQL = _WITH_CLEANER + _CUSTOMER_LISTS_SQL_PART + """
SELECT c.col AS column_name, CAST(row_number() OVER (PARTITION BY c.col ORDER BY n_rows DESC, value) AS INTEGER) AS rank,
       c.value, c.n_rows, list_contains(l.allowed_values, c.value) AS in_list
FROM counts c JOIN lists l USING (col)
QUALIFY rank <= 10"""


def value_frequency_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten commonest values of each list-bound customer column."""
    tables = TableFolder(spark, folder)
    return pf.value_frequency_top_k(tables("crm_customer"), _customer_lists(tables), 10)


INFER_VALUE_LISTS_SQL = _WITH_CLEANER + _CUSTOMER_LISTS_SQL_PART + """,
shares AS (SELECT col, value, n_rows, n_rows * 1.0 / sum(n_rows) OVER (PARTITION BY col) AS share FROM counts)
SELECT s.col AS column_name, s.value, s.n_rows, s.share, list_contains(l.allowed_values, s.value) AS in_list
FROM shares s JOIN lists l USING (col) WHERE share >= 0.01"""


def infer_value_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values holding at least 1% of a list-bound customer column's non-NULL rows."""
    tables = TableFolder(spark, folder)
    return pf.infer_value_lists(tables("crm_customer"), _customer_lists(tables), 0.01)


def top_unmatched_lov_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per list binding, the 20 commonest violating values repair cannot fix."""
    return pf.top_unmatched_values(_preview(TableFolder(spark, folder)), 20)


DUPLICATE_KEY_REPORT_SQL = """
SELECT c_customer_sk, count(*) AS n_rows, count(DISTINCT updated_at) AS n_versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_customer d WHERE d.c_customer_sk = c.c_customer_sk)) AS n_exact_copies,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM crm_customer c GROUP BY c_customer_sk HAVING count(*) >= 2"""


def duplicate_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys on more than one row: versions against exact copies."""
    return pf.duplicate_key_report(_customers(spark, folder), "c_customer_sk", "updated_at")


ORPHAN_ADDRESS_REFS_SQL = """
SELECT c_customer_sk, c_current_addr_sk, count(*) AS n_rows FROM crm_customer
WHERE c_current_addr_sk IS NOT NULL AND c_current_addr_sk NOT IN (SELECT ca_address_sk FROM crm_address WHERE ca_address_sk IS NOT NULL)
GROUP BY ALL"""


def orphan_address_refs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose current address key matches no address."""
    tables = TableFolder(spark, folder)
    return pf.orphan_refs(tables("crm_customer"), "c_customer_sk", "c_current_addr_sk", tables("crm_address"), "ca_address_sk")


PATCH_CONFLICTS_SQL = """
WITH p AS (SELECT *, lower(trim(column_name)) AS col FROM customer_patches),
t AS (SELECT c_customer_sk, col, max(patched_at) AS patched_at FROM p GROUP BY ALL),
g AS (SELECT p.c_customer_sk, p.col AS "column", p.patched_at, count(*) AS n_patches,
             list_sort(list_distinct(list(p.new_value) FILTER (WHERE p.new_value IS NOT NULL))) AS "values",
             bool_or(p.new_value IS NULL) AS has_null
      FROM p JOIN t ON p.c_customer_sk = t.c_customer_sk AND p.col = t.col AND p.patched_at = t.patched_at
      GROUP BY ALL)
SELECT * FROM g WHERE n_patches >= 2 AND len("values") + CASE WHEN has_null THEN 1 ELSE 0 END >= 2"""


def patch_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer columns whose newest patches tie in time and disagree."""
    return pt.patch_conflicts(TableFolder(spark, folder)("customer_patches"), "c_customer_sk")


APPLY_CUSTOMER_PATCHES_SQL = """
WITH base AS (SELECT * FROM crm_customer QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY updated_at DESC) = 1),
w AS (SELECT c_customer_sk, lower(trim(column_name)) AS col, new_value, patched_at FROM customer_patches
      QUALIFY row_number() OVER (PARTITION BY c_customer_sk, lower(trim(column_name)) ORDER BY patched_at DESC, patch_id DESC) = 1),
ok AS (SELECT w.* FROM w JOIN base USING (c_customer_sk)
       WHERE col IN ('c_salutation','cust_c_gender','c_birth_month','c_email_address','phone','status','c_birth_country','ssn','c_last_name')
         AND (col <> 'c_birth_month' OR new_value IS NULL OR TRY_CAST(trim(new_value) AS INTEGER) IS NOT NULL)),
p AS (SELECT c_customer_sk, max(patched_at) AS last_patched_at,
        bool_or(col = 'c_salutation') AS h1, max(new_value) FILTER (WHERE col = 'c_salutation') AS v1,
        bool_or(col = 'cust_c_gender') AS h2, max(new_value) FILTER (WHERE col = 'cust_c_gender') AS v2,
        bool_or(col = 'c_birth_month') AS h3, max(new_value) FILTER (WHERE col = 'c_birth_month') AS v3,
        bool_or(col = 'c_email_address') AS h4, max(new_value) FILTER (WHERE col = 'c_email_address') AS v4,
        bool_or(col = 'phone') AS h5, max(new_value) FILTER (WHERE col = 'phone') AS v5,
        bool_or(col = 'status') AS h6, max(new_value) FILTER (WHERE col = 'status') AS v6,
        bool_or(col = 'c_birth_country') AS h7, max(new_value) FILTER (WHERE col = 'c_birth_country') AS v7,
        bool_or(col = 'ssn') AS h8, max(new_value) FILTER (WHERE col = 'ssn') AS v8,
        bool_or(col = 'c_last_name') AS h9, max(new_value) FILTER (WHERE col = 'c_last_name') AS v9
      FROM ok GROUP BY c_customer_sk)
SELECT b.c_customer_sk,
  CASE WHEN p.h1 THEN p.v1 ELSE b.c_salutation END AS c_salutation,
  CASE WHEN p.h2 THEN p.v2 ELSE b.cust_c_gender END AS cust_c_gender,
  CASE WHEN p.h3 THEN CAST(trim(p.v3) AS INTEGER) ELSE b.c_birth_month END AS c_birth_month,
  CASE WHEN p.h4 THEN p.v4 ELSE b.c_email_address END AS c_email_address,
  CASE WHEN p.h5 THEN p.v5 ELSE b.phone END AS phone,
  CASE WHEN p.h6 THEN p.v6 ELSE b.status END AS status,
  CASE WHEN p.h7 THEN p.v7 ELSE b.c_birth_country END AS c_birth_country,
  CASE WHEN p.h8 THEN p.v8 ELSE b.ssn END AS ssn,
  CASE WHEN p.h9 THEN p.v9 ELSE b.c_last_name END AS c_last_name,
  p.last_patched_at
FROM base b LEFT JOIN p USING (c_customer_sk)"""


def apply_customer_patches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the patch feed into the newest customer rows; quarantine bad patches.

    The merged table and the quarantine (rejected winners with a reason) are
    written as snapshots; applying the same feed again gives the same rows.
    """
    tables = TableFolder(spark, folder)
    base = cm.newest_versions(tables("crm_customer"))
    winners = pt.patch_winners(tables("customer_patches"), "c_customer_sk")
    merged, rejected = pt.apply_winners(base, winners, "c_customer_sk", PATCHABLE_COLUMNS)
    run = cm.run_folder(spark, "apply_customer_patches")
    SnapshotTable(spark, f"{run}/patch_quarantine").write(rejected)
    target = SnapshotTable(spark, f"{run}/crm_customer_patched")
    target.write(merged)
    return target.read(merged.schema)


def draft_rules_job(
    spark: SparkSession, folder: str, names: tuple[str, ...] = ("customer", "supplier", "part", "orders", "lineitem")
) -> DataFrame:
    """Rule proposals for tables that have none yet."""
    tables = TableFolder(spark, folder)
    return reduce(DataFrame.unionByName, [pf.draft_rules(tables(name), name) for name in names])
