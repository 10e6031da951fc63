"""Standard streaming jobs: the input tables read as append streams.

Each job starts a Structured Streaming query with an ``availableNow``
trigger (process everything present, then stop), waits for it, and returns
the final state of its sink.  Progress and sink live under ``state``: a job
started again with the same folder goes on where it stopped and neither loses
nor repeats input.  Without it each call starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans import common as cm
from vigil.plans.profiling import PATCHABLE_COLUMNS
from vigil.sources.store import VERDICT_SCHEMA, SnapshotTable, VerdictStore, path_exists
from vigil.sources.tables import TableFolder
from vigil.streaming.log_alerts import alert_stream, open_windows
from vigil.streaming.patch_stream import merge_into_target, patch_stream
from vigil.streaming.summary_stream import summarise_stream
from vigil.streaming.validate_stream import validate_stream


def stream_validate_customers_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Validate crm_customer as an append stream; return the verdicts written."""
    tables = TableFolder(spark, folder)
    checks, _ = cm.validator_checks(tables, object_name=cm.CUSTOMER)
    base = state or cm.run_folder(spark, "stream_validate_customers")
    store = VerdictStore(spark, f"{base}/verdict_store")
    query = validate_stream(
        tables.stream("crm_customer", max_files_per_trigger=1), cm.CUSTOMER, cm.TABLE_KEYS[cm.CUSTOMER],
        checks, cm.registry(spark), cm.AS_OF, store, f"{base}/checkpoint",
    )
    query.awaitTermination()
    return store.read()


def stream_validation_summary_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running per-run summary of validation_results read as a stream."""
    tables = TableFolder(spark, folder)
    base = state or cm.run_folder(spark, "stream_validation_summary")
    target = SnapshotTable(spark, f"{base}/summary")
    query = summarise_stream(tables.stream("validation_results"), target, f"{base}/checkpoint")
    query.awaitTermination()
    return target.read()


def stream_log_alerts_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hourly windows per procedure with warnings or errors, from the debug log stream.

    Closed windows come from the stream's append sink; windows still inside
    the four-day watermark delay when the bounded input ends are computed
    from the tail of the log.
    """
    tables = TableFolder(spark, folder)
    base = state or cm.run_folder(spark, "stream_log_alerts")
    sink = f"{base}/alerts"
    query = alert_stream(tables.stream("debug_log"), sink, f"{base}/checkpoint")
    query.awaitTermination()
    log = tables("debug_log")
    if not path_exists(spark, f"{sink}/_spark_metadata"):
        return open_windows(log, None)
    closed = spark.read.schema(open_windows(log, None).schema).parquet(sink)
    newest = closed.agg(F.max("window_start")).first()[0]
    return closed.unionByName(open_windows(log, newest))


def stream_apply_patches_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge customer_patches, read as a stream, into the newest customer rows.

    A start without new patches still applies those merged before to the
    customers of now.
    """
    tables = TableFolder(spark, folder)
    base = state or cm.run_folder(spark, "stream_apply_patches")
    customers = cm.newest_versions(tables("crm_customer"))
    stored = SnapshotTable(spark, f"{base}/base")
    stored.write(customers)
    current, target = stored.read(customers.schema), SnapshotTable(spark, f"{base}/target")
    before = target.latest_path()
    query = patch_stream(
        tables.stream("customer_patches"), current, "c_customer_sk", PATCHABLE_COLUMNS, base, f"{base}/checkpoint"
    )
    query.awaitTermination()
    if target.latest_path() == before:
        merge_into_target(current, "c_customer_sk", PATCHABLE_COLUMNS, base)
    return target.read()


__all__ = [
    "VERDICT_SCHEMA", "stream_validate_customers_job", "stream_validation_summary_job",
    "stream_log_alerts_job", "stream_apply_patches_job",
]
