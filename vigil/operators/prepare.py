"""Table preparation: working snapshots, row ids, derived columns, lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.store import SnapshotTable


#: NULLs and microseconds count in a row's content.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def snapshot_table(df: DataFrame, target: SnapshotTable, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of ``target`` and return the stored rows.

    Reading back the written snapshot fixes every nondeterministic value
    (such as generated ids) once, so later joins see the same values.
    """
    target.write(df, partition_by)
    return target.read(df.schema)


def with_missing_uuids(df: DataFrame, column: str = "uuid") -> DataFrame:
    """Fill NULL row ids with new random UUIDs (36-character lower-case hex).

    The values are generated per row and change between evaluations, so
    write the result out (``snapshot_table``) before anything joins on it.
    """
    return df.withColumn(column, F.coalesce(F.col(column), F.expr("uuid()")))


def content_row_id(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A deterministic id from a row's content: SHA-256 of its JSON form.

    Equal rows get equal ids and rows differing in any column (NULL included)
    get different ids; 64 hexadecimal characters, never NULL.
    """
    cols = columns or df.columns
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS), 256)


def derive_mapped_column(df: DataFrame, src: str, dst: str, mapping: dict[str, str]) -> DataFrame:
    """Add ``dst`` from ``src`` through an exact value map; others give NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(dst, F.try_element_at(m, F.col(src)))


@dataclass(frozen=True)
class Correction:
    """New values for the rows that meet a condition."""

    name: str
    where: Column
    values: dict[str, Column]


def patch_rows(df: DataFrame, corrections: list[Correction]) -> tuple[DataFrame, DataFrame]:
    """Overwrite columns on matching rows, each correction on the result of those before.

    A condition that is NULL is not met.  Other rows and columns stay, and new values
    take the column's type.  Returns the rows and a report (correction, n_rows) of the
    rows that each correction matched.
    """
    types = {f.name: f.dataType for f in df.schema}
    out = df
    for i, c in enumerate(corrections):
        out = out.withColumn(f"__met{i}", F.coalesce(c.where, F.lit(False)))
        out = out.withColumns({n: F.when(F.col(f"__met{i}"), v.cast(types[n])).otherwise(F.col(n)) for n, v in c.values.items()})
    rows = [F.struct(F.lit(c.name).alias("correction"), F.count_if(f"__met{i}").alias("n_rows")) for i, c in enumerate(corrections)]
    empty = F.array().cast("array<struct<correction:string,n_rows:bigint>>")
    report = out.agg((F.array(*rows) if rows else empty).alias("told")).select(F.inline("told"))
    return out.select(*df.columns), report


def lookup_rows(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` holds one of ``values`` (exact); the filter reaches the scan."""
    return df.where(F.col(column).isin(values))


def column_domain(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column with its row count, NULL included."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
