"""Continuous upsert of a patch stream into the customer table.

Each micro-batch reduces its patches to winners per (key, column), merges
them with the winners so far (the same newest-wins rule, so a late, older
patch never overwrites a newer one), and writes new snapshots of the
winners, the merged target table and the quarantine.  A replayed batch
re-applies an idempotent rule, so each patch takes effect once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.patches import apply_winners, merge_winners, patch_winners
from vigil.sources.store import SnapshotTable

WINNER_SCHEMA = T.StructType(
    [T.StructField("c_customer_sk", T.LongType()), T.StructField("column", T.StringType()),
     T.StructField("new_value", T.StringType()), T.StructField("patch_id", T.LongType()),
     T.StructField("patched_at", T.TimestampNTZType())]
)


def merge_into_target(base: DataFrame, key: str, columns: dict[str, T.DataType], root: str) -> None:
    """Apply the winners kept under ``root`` to ``base``; write the merged table and the quarantine."""
    spark = base.sparkSession
    winners_table = SnapshotTable(spark, f"{root}/winners")
    kept = winners_table.latest_path() is not None
    winners = winners_table.read(WINNER_SCHEMA) if kept else spark.createDataFrame([], WINNER_SCHEMA)
    merged, rejected = apply_winners(base, winners, key, columns)
    SnapshotTable(spark, f"{root}/quarantine").write(rejected)
    SnapshotTable(spark, f"{root}/target").write(merged)


def patch_stream(
    patches: DataFrame, base: DataFrame, key: str, columns: dict[str, T.DataType], root: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging ``patches`` into ``base``; tables are kept under ``root``."""
    spark = patches.sparkSession
    winners_table = SnapshotTable(spark, f"{root}/winners")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = patch_winners(batch, key)
        if winners_table.latest_path() is not None:
            fresh = merge_winners(winners_table.read(WINNER_SCHEMA), fresh, key)
        winners_table.write(fresh)
        merge_into_target(base, key, columns, root)

    writer = patches.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
