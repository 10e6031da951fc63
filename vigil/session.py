"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every vigil job relies on: UTC wall-clock time, adaptive query
#: execution (runtime broadcast decisions, partition coalescing, skew splits)
#: and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "vigil", **conf: str) -> SparkSession:
    """Return a SparkSession with the settings vigil expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Jobs
    write their stores and snapshots below it, so every executor sees them
    and a lost executor never takes a written table with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the whole cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder for the rest of the job.

    Unlike a cached frame it survives lost executors and is never taken for a
    later read of the same files, which may have changed by then.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vigil/{job}/{uuid.uuid4().hex}"
