"""Jobs about rules themselves: rules with any operator, tables under new rules,
bindings that went stale, and the versions of a rule that past runs used."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import catalog as cat
from vigil.operators.conditions import ConditionRule, check_conditions
from vigil.operators.repair import clean_lov
from vigil.operators.validate import (
    RUN_LOG_SCHEMA,
    RunContext,
    TableInput,
    failing_changes,
    make_run_id,
    run_validation,
    validation_summary_of,
)
from vigil.plans import common as cm
from vigil.plans.validation import (
    ADDRESS_COLUMNS,
    CHECK_FUNCTION_SQL_PART,
    CURRENT_TAGS_SQL_PART,
    CUSTOMER_COLUMNS,
    VALIDATOR_RULES_SQL_PART,
    _value_case,
)
from vigil.session import stored
from vigil.sources.store import AppendLog, SnapshotTable, VerdictStore
from vigil.sources.tables import TableFolder

# ------------------------------------------------------- rules with an operator

#: Rules on customers.  The last one's operator does not exist.
CUSTOMER_CONDITIONS = [
    ConditionRule("N1", "STATUS", "NOT IN", "('blocked','closed')"),
    ConditionRule("N2", "C_BIRTH_YEAR", ">=", "1940"),
    ConditionRule("N3", "C_EMAIL_ADDRESS", "LIKE", "'%@%.%'"),
    ConditionRule("N4", "C_BIRTH_MONTH", "BETWEEN", "1 AND 12"),
    ConditionRule("N5", "REGISTRATION_DATE", "<=", "'2025-03-01'"),
    ConditionRule("N6", "C_LAST_NAME", "RESEMBLES", "'Kelmor'"),
]

OPERATOR_VIOLATIONS_SQL = """
SELECT 'N1' AS rule_code, 'STATUS' AS column_name, 'NOT IN' AS operator, true AS supported, count(status) AS nb_rows_checked,
       count(*) FILTER (WHERE NOT status NOT IN ('blocked', 'closed')) AS nb_rows_invalid FROM crm_customer
UNION ALL SELECT 'N2', 'C_BIRTH_YEAR', '>=', true, count(c_birth_year), count(*) FILTER (WHERE NOT c_birth_year >= 1940) FROM crm_customer
UNION ALL SELECT 'N3', 'C_EMAIL_ADDRESS', 'LIKE', true, count(c_email_address), count(*) FILTER (WHERE NOT c_email_address LIKE '%@%.%') FROM crm_customer
UNION ALL SELECT 'N4', 'C_BIRTH_MONTH', 'BETWEEN', true, count(c_birth_month), count(*) FILTER (WHERE NOT c_birth_month BETWEEN 1 AND 12) FROM crm_customer
UNION ALL SELECT 'N5', 'REGISTRATION_DATE', '<=', true, count(registration_date), count(*) FILTER (WHERE NOT registration_date <= DATE '2025-03-01') FROM crm_customer
UNION ALL SELECT 'N6', 'C_LAST_NAME', 'RESEMBLES', false, NULL, NULL"""


def check_table_conditions(
    spark: SparkSession, folder: str, table: str, key: str, rules: list[ConditionRule]
) -> tuple[DataFrame, DataFrame]:
    """Check the caller's rules on a table: the report, and the violating rows as written."""
    report, violations = check_conditions(TableFolder(spark, folder)(table), key, rules)
    target = SnapshotTable(spark, cm.run_folder(spark, "check_conditions") + "/violations")
    target.write(violations)
    return report, target.read(violations.schema)


def operator_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers checked against rules with other operators than a list; an unknown one is reported."""
    report, _ = check_table_conditions(spark, folder, cm.CUSTOMER, "c_customer_sk", CUSTOMER_CONDITIONS)
    return report.drop("problem")


# ------------------------------------------------------------- a new table


@dataclass(frozen=True)
class ListRule:
    """The values that a column may hold, and how similar a wrong value must be to be repaired."""

    rule_code: str
    column_name: str
    allowed: tuple[str, ...]
    threshold: int = 80


@dataclass
class Onboarded:
    """What a first run on a table leaves: one report row a rule, the run's id and the cleaned rows."""

    report: DataFrame
    run_id: str
    cleaned: DataFrame


def onboard(
    df: DataFrame, table: str, key: list[str], check_rules: DataFrame, tags: list[tuple[str, str]], list_rules: list[ListRule],
    store: VerdictStore, target: SnapshotTable, run_at: dt.datetime, run_log: AppendLog | None = None,
) -> Onboarded:
    """Bring a table under control: validate, clean and report in one go.

    ``tags`` are (column, rule code) pairs; a pair whose rule is missing or inactive is
    logged and gives no row.  Verdicts are added to ``store`` under a new run id.  The
    rows repaired by ``list_rules`` are written to ``target``; ``df`` stays as it is.

    The report counts, per column and rule, all records, the valid and the invalid ones,
    errors, and the records that cleaning changed.  NULLs count in the total alone.
    """
    spark, table = df.sparkSession, table.upper()
    schema = "object_database string, object_schema string, object_name string, column_name string, tag_schema string, tag_name string, rule_set string, rule_code string"
    bound = spark.createDataFrame([
        (None, None, table, column.upper(), cat.VALIDATOR_TAG_SCHEMA, f"{cat.VALIDATOR_TAG_PREFIX}_{i}", cat.VALIDATOR, code)
        for i, (column, code) in enumerate(dict.fromkeys(tags), 1)
    ], schema)
    rules = cat.validator_catalog(check_rules)
    checks, skipped = cat.collect_checks(cat.resolve_bindings(bound, rules), cat.VALIDATOR)
    ctx = RunContext(run_id=make_run_id(run_at, unique=True), run_at=run_at)
    outcome = run_validation({table: TableInput(df, key)}, checks, skipped, cm.registry(spark), ctx, store, run_log)
    report = validation_summary_of(outcome.verdicts).withColumn("changed_records", F.lit(0).cast("bigint"))

    lists = [
        cat.Check(table, r.column_name.upper(), "", r.rule_code, "LOV", value_type="STRING", allowed_values=r.allowed, threshold=r.threshold)
        for r in list_rules
    ]
    result = clean_lov(df, table, key[0], lists)
    target.write(result.cleaned)
    names = {c.upper(): c for c in df.columns}
    sizes = df.agg(F.count(F.lit(1)), *[F.count(names[c.column_name]) for c in result.checks]).first()
    filled = spark.createDataFrame(
        [(c.column_name, c.rule_code, sizes[0], n) for c, n in zip(result.checks, sizes[1:])],
        "column_name string, rule_code string, total_records bigint, filled bigint",
    )
    cleaned = result.report.join(filled, ["column_name", "rule_code"]).select(
        "table_name", "column_name", "rule_code", "total_records", (F.col("filled") - F.col("nb_rows_cleaned")).alias("valid_records"),
        F.col("nb_rows_cleaned").alias("invalid_records"), F.lit(0).cast("bigint").alias("error_records"),
        F.col("nb_rows_changed").alias("changed_records"),
    )
    refused = spark.createDataFrame(
        [(table, c.column_name, c.rule_code, 1, 0, 0, 1, 0) for c, _ in result.refused],
        "table_name string, column_name string, rule_code string, total_records bigint, valid_records bigint,"
        " invalid_records bigint, error_records bigint, changed_records bigint",
    )
    return Onboarded(stored(report.unionByName(cleaned).unionByName(refused)), ctx.run_id, target.read(df.schema))


ORDER_TAGS = [
    ("O_ORDERSTATUS", "R003"), ("O_ORDERSTATUS", "R007"), ("O_ORDERPRIORITY", "R004"), ("O_ORDERPRIORITY", "R006"),
    ("O_ORDERDATE", "R002"), ("O_COMMENT", "R003"),
]
ORDER_LISTS = [
    ListRule("L1", "O_ORDERPRIORITY", ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-UNSPECIFIED", "5-LOW")),
    ListRule("L2", "O_ORDERSTATUS", ("O", "F")),
]


def onboard_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """First validation and cleaning of the orders table, under rules given here."""
    tables, base = TableFolder(spark, folder), cm.run_folder(spark, "onboard_table")
    return onboard(
        tables("orders"), "ORDERS", ["o_orderkey"], tables("check_rules"), ORDER_TAGS, ORDER_LISTS,
        VerdictStore(spark, f"{base}/verdict_store"), SnapshotTable(spark, f"{base}/orders"), dt.datetime(2001, 1, 1),
        AppendLog(spark, f"{base}/run_log", RUN_LOG_SCHEMA),
    ).report


# ------------------------------------------------------------ stale bindings

STALE_BINDINGS_SQL = "WITH " + ",".join([CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART]) + """,
live AS (
  SELECT * FROM schema_columns QUALIFY row_number() OVER (
    PARTITION BY upper(object_database), upper(object_schema), upper(object_name), upper(column_name)
    ORDER BY added_at DESC, column_def_id DESC) = 1),
c AS (SELECT code, type FROM lov_rules QUALIFY row_number() OVER (PARTITION BY code ORDER BY version DESC, update_date DESC) = 1),
told AS (
  SELECT b.*, l.data_type, l.column_name IS NULL OR l.dropped_at IS NOT NULL AS missing,
    CASE WHEN b.rule_set = 'VALIDATOR' THEN CASE WHEN v.rule_code IS NULL THEN NULL WHEN v.function_name = 'MAX_ONE_YEAR_OLD' THEN 'DATE' ELSE 'TEXT' END
         WHEN c.type = 'STRING' THEN 'TEXT' WHEN c.type = 'NUMBER' THEN 'NUMBER' END AS needed,
    CASE WHEN regexp_matches(upper(l.data_type), '^(VARCHAR|STRING|TEXT)') THEN 'TEXT'
         WHEN regexp_matches(upper(l.data_type), '^(NUMBER|INT|FLOAT)') THEN 'NUMBER'
         WHEN regexp_matches(upper(l.data_type), '^(DATE|TIMESTAMP)') THEN 'DATE' END AS own
  FROM bindings b LEFT JOIN live l ON upper(l.object_database) = b.db AND upper(l.object_schema) = b.sch
    AND upper(l.object_name) = b.obj AND upper(l.column_name) = b.col
  LEFT JOIN v_rules v ON b.rule_set = 'VALIDATOR' AND v.rule_code = b.rule_code
  LEFT JOIN c ON b.rule_set = 'CLEANER' AND c.code = b.rule_code)
SELECT obj AS object_name, col AS column_name, tsch AS tag_schema, tname AS tag_name, rule_code,
       CASE WHEN missing THEN 'COLUMN_MISSING' ELSE 'TYPE_MISMATCH' END AS reason,
       CASE WHEN NOT missing THEN data_type END AS data_type
FROM told WHERE missing OR needed IS DISTINCT FROM own AND needed IS NOT NULL"""


def stale_bindings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current bindings whose column is gone from the live schema or has an unsuitable type."""
    tables = TableFolder(spark, folder)
    return cat.stale_bindings(cm.resolved_of(tables), tables("schema_columns"))


# --------------------------------------------------------------- rule versions

RULE_VERSION_USAGE_SQL = """
WITH versions AS (
  SELECT rule_code, created_date, max(function_name) AS function_name,
         row_number() OVER (PARTITION BY rule_code ORDER BY created_date) AS version
  FROM check_rules GROUP BY rule_code, created_date),
runs AS (SELECT validation_id, min(validation_timestamp) AS run_started_at FROM validation_results GROUP BY validation_id),
codes AS (SELECT rule_code FROM check_rules UNION SELECT rule_code FROM validation_results),
used AS (SELECT validation_id, rule_code, count(*) AS n FROM validation_results GROUP BY ALL)
SELECT c.rule_code, r.validation_id, r.run_started_at, v.version AS rule_version, v.created_date AS version_created_at,
       v.function_name, coalesce(u.n, 0) AS verdicts
FROM runs r CROSS JOIN codes c
LEFT JOIN versions v ON v.rule_code = c.rule_code AND v.created_date <= r.run_started_at
LEFT JOIN used u ON u.validation_id = r.validation_id AND u.rule_code = c.rule_code
QUALIFY row_number() OVER (PARTITION BY r.validation_id, c.rule_code ORDER BY v.created_date DESC NULLS LAST) = 1"""


def rule_version_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every run of the history and every rule: the version in force and its verdicts."""
    tables = TableFolder(spark, folder)
    return cat.rule_version_usage(tables("validation_results"), tables("check_rules"))


# ------------------------------------------------------------ a change of rules


@dataclass(frozen=True)
class ProposedRule:
    """A rule that would take the place of every rule with its code."""

    rule_code: str
    function_name: str
    active: bool = True


PROPOSED_RULES = [
    ProposedRule("R001", "IS_EMAIL"), ProposedRule("R006", "NOT_BLANK"), ProposedRule("R007", "NOT_BLANK"),
    ProposedRule("R009", "NOT_BLANK"), ProposedRule("R002", "MAX_ONE_YEAR_OLD", active=False),
]

_PROPOSED = ", ".join(f"('{r.rule_code}', '{r.function_name}', {r.active})" for r in PROPOSED_RULES)


def _failing_sql(function: str) -> str:
    return f"known AND coalesce(NOT ({CHECK_FUNCTION_SQL_PART.replace('k.function_name', f'k.{function}')}), false)"


RULE_CHANGE_PREVIEW_SQL = "WITH " + ",".join([CURRENT_TAGS_SQL_PART, VALIDATOR_RULES_SQL_PART]) + f""",
proposed AS (SELECT * FROM (VALUES {_PROPOSED}) p(rule_code, function_name, active)),
pairs AS (
  SELECT DISTINCT b.obj, b.col, b.rule_code, r.function_name AS function_before, CASE WHEN p.active THEN p.function_name END AS function_after
  FROM bindings b JOIN proposed p ON p.rule_code = b.rule_code LEFT JOIN v_rules r ON r.rule_code = b.rule_code AND r.active
  WHERE b.rule_set = 'VALIDATOR' AND b.db = 'CRM_DB' AND b.sch = 'CORE'),
vals AS (
  SELECT p.*, {_value_case("c", CUSTOMER_COLUMNS, "p")} AS v, p.col IN {tuple(c.upper() for c in CUSTOMER_COLUMNS)} AS known
  FROM crm_customer c JOIN pairs p ON p.obj = 'CRM_CUSTOMER'
  UNION ALL
  SELECT p.*, {_value_case("a", ADDRESS_COLUMNS, "p")} AS v, p.col IN {tuple(c.upper() for c in ADDRESS_COLUMNS)} AS known
  FROM crm_address a JOIN pairs p ON p.obj = 'CRM_ADDRESS'),
told AS (SELECT *, {_failing_sql("function_before")} AS b, {_failing_sql("function_after")} AS a FROM vals k)
SELECT obj AS table_name, col AS column_name, rule_code, function_before, function_after, count(*) FILTER (WHERE b) AS failing_before,
  count(*) FILTER (WHERE a) AS failing_after, count(*) FILTER (WHERE a AND NOT b) AS newly_failing,
  count(*) FILTER (WHERE b AND NOT a) AS no_longer_failing
FROM told GROUP BY ALL"""


def preview_rules(spark: SparkSession, folder: str, proposed: list[ProposedRule], names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Dry run of new rules on the named tables: counts per binding, and the records that
    start or stop failing, as written.  Rule tables and verdicts stay as they are."""
    tables = TableFolder(spark, folder)
    codes = [r.rule_code for r in proposed]
    old = tables("check_rules")
    new = spark.createDataFrame([(r.rule_code, r.function_name, None, r.active, cm.AS_OF) for r in proposed], old.schema)
    rules = old.where(~F.col("rule_code").isin(codes)).unionByName(new)
    sides = []
    for catalog in (cm.catalog_of(tables), cat.rule_catalog(rules, tables("lov_rules"))):
        resolved = cat.resolve_bindings(cat.binding_rows(tables("column_tags")), catalog).where(F.col("rule_code").isin(codes))
        sides.append(cat.collect_checks(resolved, cat.VALIDATOR, database=cm.SCHEMA_DATABASE, schema=cm.SCHEMA_NAME))
    counts, changed = [], []
    for name, table in cm.subject_tables(tables, names).items():
        own = [[c for c in side if c.object_name.upper() == name] for side in (sides[0][0], sides[1][0], sides[0][1])]
        bindings = sorted({(b.column_name.upper(), b.rule_code) for b in own[0] + own[2]})
        if bindings:
            told = failing_changes(table.df, name, table.key, own[0], own[1], bindings, cm.registry(spark), cm.run_context())
            counts.append(told[0])
            changed.append(told[1])
    if not counts:
        raise ValueError("no column of these tables has a rule with a proposed code")
    target = SnapshotTable(spark, f"{cm.run_folder(spark, 'preview_rules')}/changed_records")
    target.write(reduce(DataFrame.unionByName, changed))
    return reduce(DataFrame.unionByName, counts), target.read()


def rule_change_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows would start or stop failing under the proposed rules."""
    return preview_rules(spark, folder, PROPOSED_RULES, [cm.CUSTOMER, cm.ADDRESS])[0]
