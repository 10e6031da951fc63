"""Reading the input tables of a folder and addressing them by object name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.store import is_folder, path_exists


class TableFolder:
    """A folder of Parquet tables, one ``<name>.parquet`` per table.

    Object names from tags (``CRM_CUSTOMER``) resolve case-insensitively to
    the table files (``crm_customer.parquet``).
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.lower()}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as an append stream of its files, be it one file or a folder of them."""
        reader = self.spark.readStream.format("parquet").schema(self.read(name).schema)
        whole = is_folder(self.spark, self.path(name))
        if not whole:
            reader = reader.option("pathGlobFilter", f"{name.lower()}.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(self.path(name) if whole else self.root)
