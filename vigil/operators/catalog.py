"""Rules and bindings as tables: the rule catalog, current bindings, checks.

Control tables (rules, tag assignments) are small by nature; the rules side
of the binding join is broadcast once its row count has been checked, and
only the resolved check list, one row per binding, is ever collected to the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.conditions import operator_name
from vigil.functions.text import list_literal_entries
from vigil.operators.sizing import broadcast_within

VALIDATOR = "VALIDATOR"
CLEANER = "CLEANER"

#: Tag families that bind rules to columns: validator tags live in tag schema
#: CORE and start with DATA_QUALITY_RULE (``_2``, ``_3`` add more rules to a
#: column); cleaner tags are DATA_QUALITY.RULE.
VALIDATOR_TAG_SCHEMA = "CORE"
VALIDATOR_TAG_PREFIX = "DATA_QUALITY_RULE"
CLEANER_TAG_SCHEMA = "DATA_QUALITY"
CLEANER_TAG_NAME = "RULE"

CATALOG_COLUMNS = [
    "rule_set", "rule_code", "name", "description", "kind", "value_type", "function_name",
    "operator", "expression", "allowed_values", "threshold", "version", "active",
    "created_at", "updated_at",
]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def rule_catalog(check_rules: DataFrame, lov_rules: DataFrame) -> DataFrame:
    """One current row per rule set and code, from both rule shapes.

    Function rules (the validator's) keep, per code, the row with the latest
    ``created_date`` (ties: larger function name).  Declarative rules (the
    cleaner's) keep the highest version, then the latest update.  A NULL
    ``active`` means active; inactive rules stay in the catalog.  List rules
    get their values as an array.
    """
    return validator_catalog(check_rules).unionByName(_cleaner_catalog(lov_rules))


def validator_catalog(check_rules: DataFrame) -> DataFrame:
    """The catalog's function rules alone."""
    v_order = F.struct("created_date", "function_name")
    return (
        check_rules.groupBy("rule_code")
        .agg(F.max_by(F.struct(*check_rules.columns), v_order).alias("r"))
        .select("r.*")
        .select(
            F.lit(VALIDATOR).alias("rule_set"),
            "rule_code",
            _null("string").alias("name"),
            "description",
            F.lit("FUNCTION").alias("kind"),
            _null("string").alias("value_type"),
            "function_name",
            _null("string").alias("operator"),
            _null("string").alias("expression"),
            _null("array<string>").alias("allowed_values"),
            _null("int").alias("threshold"),
            _null("int").alias("version"),
            F.coalesce("active", F.lit(True)).alias("active"),
            F.col("created_date").alias("created_at"),
            _null("timestamp_ntz").alias("updated_at"),
        )
        .select(*CATALOG_COLUMNS)
    )


def _cleaner_catalog(lov_rules: DataFrame) -> DataFrame:
    """The catalog's declarative rules alone."""
    c_order = F.struct("version", "update_date")
    return (
        lov_rules.groupBy("code")
        .agg(F.max_by(F.struct(*lov_rules.columns), c_order).alias("r"))
        .select("r.*")
        .select(
            F.lit(CLEANER).alias("rule_set"),
            F.col("code").alias("rule_code"),
            "name",
            "description",
            F.col("attribute_type").alias("kind"),
            F.col("type").alias("value_type"),
            _null("string").alias("function_name"),
            "operator",
            "expression",
            F.when(F.col("attribute_type") == "LOV", list_literal_entries(F.col("expression"))).alias(
                "allowed_values"
            ),
            F.col("threshold").cast("int").alias("threshold"),
            F.col("version").cast("int").alias("version"),
            F.coalesce("active", F.lit(True)).alias("active"),
            F.col("creation_date").alias("created_at"),
            F.col("update_date").alias("updated_at"),
        )
        .select(*CATALOG_COLUMNS)
    )


def current_tag_values(column_tags: DataFrame) -> DataFrame:
    """The tag assignment in force per object, column and tag name.

    Identifiers compare case-insensitively and come out upper case; the latest
    ``set_at`` wins, ties to the larger event id; a winning NULL value means the
    tag was unset and gives no row.
    """
    ident = [
        "object_database", "object_schema", "object_name", "column_name",
        "tag_database", "tag_schema", "tag_name",
    ]
    upper = column_tags.select(
        *[F.upper(F.col(c)).alias(c) for c in ident], "tag_value", "set_at", "tag_event_id"
    )
    won = (
        upper.groupBy(*ident)
        .agg(F.max_by(F.struct("tag_value", "set_at"), F.struct("set_at", "tag_event_id")).alias("w"))
        .select(*ident, F.col("w.tag_value").alias("tag_value"), F.col("w.set_at").alias("set_at"))
    )
    return won.where(F.col("tag_value").isNotNull())


def binding_rows(column_tags: DataFrame) -> DataFrame:
    """Current rule bindings of both families, with database and schema.

    Columns: object_database, object_schema, object_name, column_name,
    tag_schema, tag_name, rule_set, rule_code, set_at.
    """
    schema_u = F.upper(F.col("tag_schema"))
    name_u = F.upper(F.col("tag_name"))
    family = (
        (schema_u == VALIDATOR_TAG_SCHEMA) & name_u.startswith(VALIDATOR_TAG_PREFIX)
    ) | ((schema_u == CLEANER_TAG_SCHEMA) & (name_u == CLEANER_TAG_NAME))
    current = current_tag_values(column_tags.where(family))
    return current.select(
        "object_database", "object_schema", "object_name", "column_name", "tag_schema", "tag_name",
        F.when(F.col("tag_schema") == VALIDATOR_TAG_SCHEMA, F.lit(VALIDATOR)).otherwise(F.lit(CLEANER)).alias(
            "rule_set"
        ),
        F.col("tag_value").alias("rule_code"),
        "set_at",
    )


def current_bindings(column_tags: DataFrame) -> DataFrame:
    """One row per binding in force: object, column, tag schema and name, code."""
    return binding_rows(column_tags).select(
        "object_name", "column_name", "tag_schema", "tag_name", "rule_code", "set_at"
    )


def tag_listing(column_tags: DataFrame, object_name: str) -> DataFrame:
    """The validator tags set on one object's columns, sorted."""
    return (
        binding_rows(column_tags)
        .where((F.col("rule_set") == VALIDATOR) & (F.col("object_name") == object_name.upper()))
        .select("object_name", "column_name", "tag_name", "rule_code")
        .orderBy("object_name", "column_name", "tag_name")
    )


RESOLVED_COLUMNS = [
    "object_name", "column_name", "tag_schema", "tag_name", "rule_code", "status", "kind",
    "function_name", "value_type", "allowed_values", "expression", "threshold",
]


def resolve_bindings(bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bindings joined to their rule set's rule, with a status.

    ``RULE_NOT_FOUND`` when the set has no such code, ``INACTIVE`` when the rule
    is inactive, else ``OK``.  Keeps database, schema and rule set columns.
    """
    rules = catalog.select(
        "rule_set", "rule_code", "kind", "function_name", "value_type", "allowed_values",
        "expression", "threshold", "active", "description", "operator",
    )
    joined = bindings.join(broadcast_within(rules), ["rule_set", "rule_code"], "left")
    status = (
        F.when(F.col("active").isNull(), F.lit("RULE_NOT_FOUND"))
        .when(~F.col("active"), F.lit("INACTIVE"))
        .otherwise(F.lit("OK"))
    )
    return joined.withColumn("status", status).drop("active")


def resolve_checks(bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Which bindings become checks and which are skipped, and why."""
    return resolve_bindings(bindings, catalog).select(*RESOLVED_COLUMNS)


def rule_coverage(bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rules with their current bindings, plus bound codes with no rule."""
    bound = bindings.groupBy("rule_set", "rule_code").agg(
        F.array_sort(F.collect_set(F.concat_ws(".", "object_name", "column_name"))).alias("bound_columns"),
        F.count(F.lit(1)).alias("n_bindings"),
    )
    rules = catalog.select("rule_set", "rule_code", "active", F.lit(True).alias("in_catalog"))
    return rules.join(bound, ["rule_set", "rule_code"], "full").select(
        "rule_set",
        "rule_code",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        "active",
        F.coalesce("bound_columns", F.array().cast("array<string>")).alias("bound_columns"),
        F.coalesce("n_bindings", F.lit(0)).cast("bigint").alias("n_bindings"),
    )


#: Starts of a stored type's name, by what the type holds.
TYPE_FAMILIES = {"TEXT": ("VARCHAR", "STRING", "TEXT"), "NUMBER": ("NUMBER", "INT", "FLOAT"), "DATE": ("DATE", "TIMESTAMP")}


def stale_bindings(resolved: DataFrame, schema_columns: DataFrame) -> DataFrame:
    """Bindings that no longer fit the live schema, with the reason.

    ``COLUMN_MISSING``: the newest definition of the column is dropped, or there is
    none.  ``TYPE_MISMATCH``: the rule needs text, a number or a date and the column
    holds something else.  A binding without a rule needs nothing.
    """
    place = ["object_database", "object_schema", "object_name", "column_name"]
    live = (
        schema_columns.groupBy(*[F.upper(c).alias(c) for c in place])
        .agg(F.max_by(F.struct("dropped_at", "data_type"), F.struct("added_at", "column_def_id")).alias("live"))
    )
    own = F.lit(None).cast("string")
    for family, starts in TYPE_FAMILIES.items():
        own = F.when(F.upper("live.data_type").rlike(f"^({'|'.join(starts)})"), family).otherwise(own)
    needed = (
        F.when(F.col("function_name").isNotNull(), F.when(F.col("function_name") == "MAX_ONE_YEAR_OLD", "DATE").otherwise("TEXT"))
        .when(F.col("value_type") == "STRING", "TEXT").when(F.col("value_type") == "NUMBER", "NUMBER")
    )
    missing = F.col("live").isNull() | F.col("live.dropped_at").isNotNull()
    reason = F.when(missing, "COLUMN_MISSING").when(needed.isNotNull() & ~needed.eqNullSafe(own), "TYPE_MISMATCH")
    return (
        resolved.join(broadcast_within(live), place, "left").withColumn("reason", reason).where("reason is not null")
        .select(
            "object_name", "column_name", "tag_schema", "tag_name", "rule_code", "reason",
            F.when(F.col("reason") == "TYPE_MISMATCH", F.col("live.data_type")).alias("data_type"),
        )
    )


def rule_version_usage(results: DataFrame, check_rules: DataFrame) -> DataFrame:
    """Every run with every rule code: the rule's version at the run's start and its verdicts.

    Each distinct ``created_date`` of a code starts a version, numbered by time.  The
    verdicts are counted in one pass; after that there is one row a run.
    """
    dated = check_rules.groupBy("rule_code", "created_date").agg(F.max("function_name").alias("function_name"))
    versions = dated.groupBy("rule_code").agg(F.sort_array(F.collect_list(F.struct("created_date", "function_name"))).alias("versions"))
    used = results.groupBy("validation_id", "rule_code").agg(F.count(F.lit(1)).alias("n"), F.min("validation_timestamp").alias("at"))
    runs = used.groupBy("validation_id").agg(
        F.min("at").alias("run_started_at"), F.map_from_entries(F.collect_list(F.struct("rule_code", "n"))).alias("counts")
    )
    codes = check_rules.select("rule_code").union(results.select("rule_code")).agg(F.collect_set("rule_code")).scalar()
    current = F.filter(F.coalesce("versions", F.array()), lambda v: v["created_date"] <= F.col("run_started_at"))
    last = F.try_element_at(current, F.lit(-1))
    return (
        runs.withColumn("rule_code", F.explode(codes)).join(broadcast_within(versions), "rule_code", "left")
        .select(
            "rule_code", "validation_id", "run_started_at", F.nullif(F.size(current), F.lit(0)).cast("bigint").alias("rule_version"),
            last["created_date"].alias("version_created_at"), last["function_name"].alias("function_name"),
            F.coalesce(F.try_element_at("counts", F.col("rule_code")), F.lit(0)).alias("verdicts"),
        )
    )


@dataclass(frozen=True)
class Check:
    """One resolved check: a binding of an active rule to a column."""

    object_name: str
    column_name: str
    tag_name: str
    rule_code: str
    kind: str
    function_name: str | None = None
    value_type: str | None = None
    allowed_values: tuple[str, ...] | None = None
    expression: str | None = None
    threshold: int | None = None
    object_database: str | None = None
    object_schema: str | None = None
    operator: str | None = None


@dataclass(frozen=True)
class Skipped:
    """A binding that yields no check, and why."""

    object_name: str
    column_name: str
    tag_name: str
    rule_code: str
    status: str


def collect_checks(
    resolved: DataFrame, rule_set: str, kind: str | None = None, object_name: str | None = None,
    database: str | None = None, schema: str | None = None,
) -> tuple[list[Check], list[Skipped]]:
    """Bring the resolved bindings of one rule set to the driver.

    The input has one row per tag binding (a fixed-size control table), so
    this is bounded by the number of bindings, never by the data.
    """
    df = resolved.where(F.col("rule_set") == rule_set)
    if object_name is not None:
        df = df.where(F.col("object_name") == object_name.upper())
    if database is not None:
        df = df.where(F.col("object_database") == database.upper())
    if schema is not None:
        df = df.where(F.col("object_schema") == schema.upper())
    checks: list[Check] = []
    skipped: list[Skipped] = []
    for r in df.orderBy("object_name", "column_name", "rule_code", "tag_name").collect():
        if r["status"] != "OK":
            skipped.append(Skipped(r["object_name"], r["column_name"], r["tag_name"], r["rule_code"], r["status"]))
            continue
        if kind is not None and r["kind"] != kind:
            continue
        checks.append(
            Check(
                object_name=r["object_name"], column_name=r["column_name"], tag_name=r["tag_name"],
                rule_code=r["rule_code"], kind=r["kind"], function_name=r["function_name"],
                value_type=r["value_type"],
                allowed_values=tuple(r["allowed_values"]) if r["allowed_values"] is not None else None,
                expression=r["expression"], threshold=r["threshold"],
                object_database=r["object_database"], object_schema=r["object_schema"],
                operator=r["operator"],
            )
        )
    return checks, skipped


def checks_frame(spark, checks: list[Check]) -> DataFrame:
    """The resolved checks as a small DataFrame (for broadcast joins).  Only the values
    that a check allows are listed, so a rule with another operator than ``IN`` has none."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("rule_code", T.StringType()),
            T.StructField("value_type", T.StringType()),
            T.StructField("allowed_values", T.ArrayType(T.StringType())),
            T.StructField("threshold", T.IntegerType()),
        ]
    )
    rows = [
        (c.object_name, c.column_name, c.rule_code, c.value_type,
         list(c.allowed_values) if c.allowed_values is not None and operator_name(c.operator) == "IN" else None, c.threshold)
        for c in checks
    ]
    return spark.createDataFrame(rows, schema)
