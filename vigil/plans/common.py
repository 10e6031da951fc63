"""Shared parameters and loaders of the standard jobs.

A job takes ``(spark, folder)``: the folder holds the input tables as
``<name>.parquet``.  Jobs write what they write (verdict stores, snapshots,
logs) to a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.checks import CheckRegistry
from vigil.operators import catalog as cat
from vigil.operators.validate import RunContext, TableInput
from vigil.session import new_run_folder
from vigil.sources.tables import TableFolder

#: The as-of time of the standard jobs, and the run id of a run started then.
AS_OF = dt.datetime(2025, 3, 1, 0, 0, 0)
RUN_ID = "DQ_1740787200"
#: The validator's subject schema and the key of each subject table.
SCHEMA_DATABASE = "CRM_DB"
SCHEMA_NAME = "CORE"
CUSTOMER = "CRM_CUSTOMER"
ADDRESS = "CRM_ADDRESS"
TABLE_KEYS = {CUSTOMER: ["c_customer_sk"], ADDRESS: ["ca_address_sk"]}
#: The backfill run that holds about a tenth of the verdict history.
BACKFILL_RUN_ID = "DQ_1733022927"
#: The validator's procedure name in its log.
VALIDATOR_PROCEDURE = "VALIDATE_DATA_QUALITY"


def run_context(session_id: str | None = None) -> RunContext:
    if session_id is None:
        return RunContext(run_id=RUN_ID, run_at=AS_OF)
    return RunContext(run_id=RUN_ID, run_at=AS_OF, session_id=session_id)


def catalog_of(tables: TableFolder) -> DataFrame:
    return cat.rule_catalog(tables("check_rules"), tables("lov_rules"))


def resolved_of(tables: TableFolder) -> DataFrame:
    """Every current binding with its rule and status (database and schema kept)."""
    return cat.resolve_bindings(cat.binding_rows(tables("column_tags")), catalog_of(tables))


def validator_checks(tables: TableFolder, object_name: str | None = None, schema_wide: bool = False):
    return cat.collect_checks(
        resolved_of(tables), cat.VALIDATOR, object_name=object_name,
        database=SCHEMA_DATABASE if schema_wide else None, schema=SCHEMA_NAME if schema_wide else None,
    )


def cleaner_checks(tables: TableFolder, kind: str, object_name: str | None = None):
    checks, skipped = cat.collect_checks(resolved_of(tables), cat.CLEANER, kind=kind, object_name=object_name)
    return checks, skipped


def subject_tables(
    tables: TableFolder, names: list[str], keys: dict[str, list[str]] = TABLE_KEYS
) -> dict[str, TableInput]:
    """The named tables that the folder holds.  One without a key in ``keys`` goes by its first column."""
    found = {n.upper(): tables(n) for n in names if tables.has(n)}
    return {n: TableInput(df, keys.get(n, df.columns[:1])) for n, df in found.items()}


def registry(spark: SparkSession) -> CheckRegistry:
    return CheckRegistry(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def newest_versions(customers: DataFrame) -> DataFrame:
    """The newest version per customer key (see ``dedup_by_key``)."""
    from vigil.operators.pipeline import dedup_by_key

    return dedup_by_key(customers, ["c_customer_sk"], "updated_at")

