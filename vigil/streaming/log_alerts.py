"""Alerts on the validator log stream: hourly windows with warnings or errors.

Event time is ``log_timestamp``; a watermark of four days accepts late rows
within that delay.  In append mode each window is emitted once, when the
watermark has passed its end and it can no longer change.  When a bounded
stream ends, the windows still open (inside the watermark delay) are
computed from the tail of the input with the same aggregate, so the final
result covers every window.  The tail begins after the newest window in the
sink: windows close in order of time, so it also holds after a restart that
found nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ALERT_LEVELS = ["WARNING", "ERROR"]


def alert_windows(log: DataFrame) -> DataFrame:
    """Hourly windows per procedure over the warning and error rows."""
    rows = log.where(F.col("log_level").isin(ALERT_LEVELS))
    return rows.groupBy(F.window("log_timestamp", "1 hour").alias("w"), "procedure_name").agg(
        F.count_if(F.col("log_level") == "WARNING").alias("n_warnings"),
        F.count_if(F.col("log_level") == "ERROR").alias("n_errors"),
        F.size(F.collect_set("session_id")).cast("bigint").alias("n_sessions"),
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "procedure_name", "n_warnings", "n_errors",
        "n_sessions",
    )


def alert_stream(
    log: DataFrame, sink: str, checkpoint: str, delay: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """Start the alert stream, appending closed windows to Parquet at ``sink``."""
    # Event time must be a zoned timestamp; with the session in UTC the
    # wall-clock values are unchanged.
    timed = log.withColumn("log_timestamp", F.col("log_timestamp").cast("timestamp"))
    windows = alert_windows(timed.withWatermark("log_timestamp", delay))
    writer = (
        windows.writeStream.outputMode("append").format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_windows(log: DataFrame, newest_closed: dt.datetime | None) -> DataFrame:
    """Windows after the newest closed one; all of them when none is closed."""
    if newest_closed is None:
        return alert_windows(log)
    return alert_windows(log.where(F.col("log_timestamp") >= F.lit(newest_closed + dt.timedelta(hours=1)).cast("timestamp_ntz")))
