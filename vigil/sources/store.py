"""Written tables: the verdict store, versioned snapshots and append-only logs.

Tables are Parquet folders on the shared file system.  Nothing is updated in
place: a change writes a new snapshot or replaces one run's partition.
Folder listing goes through the Hadoop FileSystem of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("validation_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule_code", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("validation_timestamp", T.TimestampNTZType()),
    ]
)
VERDICT_COLUMNS = [f.name for f in VERDICT_SCHEMA.fields]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a high-water mark)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class VerdictStore:
    """Append-only verdict table partitioned by run id (``validation_id``).

    Writing a run replaces only that run's partition, so a retried or resumed
    run ends with exactly one verdict set and other runs stay untouched.

    ``earlier`` are verdicts kept elsewhere, which the store begins with: they are
    read together with its own and never copied or changed.
    """

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.earlier = earlier

    def write_run(self, verdicts: DataFrame, add: bool = False) -> None:
        """Replace the partitions of the run ids present in ``verdicts``, or ``add`` to them."""
        (
            verdicts.select(*VERDICT_COLUMNS)
            .write.mode("append" if add else "overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("validation_id")
            .parquet(self.path)
        )

    def append(self, verdicts: DataFrame) -> None:
        rows = verdicts.select(*VERDICT_COLUMNS).hint("rebalance", "validation_id")
        rows.write.mode("append").partitionBy("validation_id").parquet(self.path)

    def run_ids(self) -> list[str]:
        prefix = "validation_id="
        return [n[len(prefix):] for n in list_children(self.spark, self.path) if n.startswith(prefix)]

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], VERDICT_SCHEMA) if self.earlier is None else self.earlier.select(*VERDICT_COLUMNS)
        df = (
            self.spark.read.schema(VERDICT_SCHEMA)
            .option("basePath", self.path)
            .parquet(self.path)
        ).select(*VERDICT_COLUMNS)
        return df if self.earlier is None else self.earlier.select(*VERDICT_COLUMNS).unionByName(df)

    def read_run(self, run_id: str) -> DataFrame:
        """One run's verdicts; the filter prunes to that partition."""
        return self.read().filter(F.col("validation_id") == F.lit(run_id))


class SnapshotTable:
    """A table kept as numbered snapshots; readers see the newest committed one.

    A new snapshot is written beside the old ones and becomes current only
    when its write has committed (Spark's ``_SUCCESS`` marker), so a failed
    write never replaces a good table.
    """

    PREFIX = "snapshot-"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[int]:
        versions = []
        for name in list_children(self.spark, self.path):
            if name.startswith(self.PREFIX) and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                versions.append(int(name[len(self.PREFIX):]))
        return sorted(versions)

    def latest_path(self) -> str | None:
        versions = self._committed()
        return f"{self.path}/{self.PREFIX}{versions[-1]:06d}" if versions else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        versions = self._committed()
        target = f"{self.path}/{self.PREFIX}{(versions[-1] + 1 if versions else 1):06d}"
        if partition_by:
            # One file a partition unless it outgrows the target size, not one a task.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        latest = self.latest_path()
        if latest is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(latest)


class AppendLog:
    """An append-only log table (one Parquet folder)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def append(self, rows: DataFrame) -> None:
        rows.select(*[f.name for f in self.schema.fields]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
