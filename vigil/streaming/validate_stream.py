"""Continuous validation of an append stream of subject rows.

Each micro-batch is validated exactly like a batch run (one projection and
``inline``, no shuffle) and written as its own run partition of the verdict
store.  The run id is derived from the stream's start epoch and the batch
id, so a batch replayed after a failure overwrites its own partition
instead of adding rows: with the checkpoint, every input row is validated
once.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.checks import CheckRegistry
from vigil.operators.catalog import Check
from vigil.operators.validate import RunContext, plan_checks, verdict_rows
from vigil.sources.store import VerdictStore, read_text, write_text


def stream_epoch(spark, checkpoint: str) -> int:
    """The epoch seconds of the stream's first start, kept beside its checkpoint."""
    path = f"{checkpoint}/_stream_epoch"
    text = read_text(spark, path)
    if text:
        return int(text.strip())
    epoch = int(time.time())
    write_text(spark, path, str(epoch))
    return epoch


def validate_stream(
    source: DataFrame, table_name: str, key: list[str], checks: list[Check], registry: CheckRegistry,
    as_of: dt.datetime, store: VerdictStore, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Start validating ``source``; verdicts go to ``store`` per micro-batch.

    Checks that cannot be planned are left out of the stream (a batch run
    reports them as error rows).
    """
    spark = source.sparkSession
    epoch = stream_epoch(spark, checkpoint)
    planning = RunContext(run_id="DQ_0", run_at=as_of, as_of=as_of)
    planned, _ = plan_checks(source, checks, registry, planning)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ctx = RunContext(run_id=f"DQ_{epoch}{batch_id:06d}", run_at=now, as_of=as_of)
        store.write_run(verdict_rows(batch, table_name, key, planned, ctx))

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
