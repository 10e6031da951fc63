"""Running per-run summary of a verdict stream.

A streaming aggregate keeps one state row per (run, table, column, rule) in
the checkpointed state store, so late rows, however late, still count.
Each trigger writes the complete result as a new snapshot; readers always
see the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.sources.store import SnapshotTable

SUMMARY_KEY = ["validation_id", "table_name", "column_name", "rule_code"]


def summary_aggregate(verdicts: DataFrame) -> DataFrame:
    no_error = F.col("error_message").isNull()
    return verdicts.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid") & no_error).alias("valid_records"),
        F.count_if(~F.col("is_valid") & no_error).alias("invalid_records"),
        F.count_if(~no_error).alias("error_records"),
    )


def summarise_stream(verdicts: DataFrame, target: SnapshotTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running summary; each trigger replaces the summary snapshot."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target.write(batch)

    writer = (
        summary_aggregate(verdicts).writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
