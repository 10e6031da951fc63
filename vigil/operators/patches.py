"""Merging a feed of single-column patches into current rows.

Per (key, column) the newest patch wins (latest ``patched_at``, ties to the
greater ``patch_id``) whatever order patches arrive in, so applying the
feed again, or in another order, gives the same rows.  Winners are found
with a ``max_by`` aggregate, whose partial aggregation collapses a hot
key's many patches before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalised_column(c: str = "column_name") -> Column:
    return F.lower(F.trim(F.col(c)))


def patch_winners(patches: DataFrame, key: str) -> DataFrame:
    """The winning patch per (key, normalised column).

    Columns: key, column, new_value, patch_id, patched_at.
    """
    norm = patches.withColumn("column", normalised_column())
    won = norm.groupBy(key, "column").agg(
        F.max_by(F.struct("new_value", "patch_id", "patched_at"), F.struct("patched_at", "patch_id")).alias("w")
    )
    return won.select(key, "column", "w.new_value", "w.patch_id", "w.patched_at")


def merge_winners(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Combine two sets of winners into one (the same rule applied again)."""
    both = older.unionByName(newer)
    won = both.groupBy(key, "column").agg(
        F.max_by(F.struct("new_value", "patch_id", "patched_at"), F.struct("patched_at", "patch_id")).alias("w")
    )
    return won.select(key, "column", "w.new_value", "w.patch_id", "w.patched_at")


def _converted(new_value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return new_value
    return F.trim(new_value).try_cast(dtype)


def apply_winners(
    base: DataFrame, winners: DataFrame, key: str, columns: dict[str, T.DataType]
) -> tuple[DataFrame, DataFrame]:
    """Apply winning patches to ``base`` (one row per key).

    Returns the merged rows (key, the patchable columns, last_patched_at) and
    the rejected winners with a reason: no such key, unknown column, or a
    value that does not convert to the column's type.  A rejected winner
    leaves the value as it was; a NULL value sets NULL.
    """
    known = list(columns)
    keys = base.select(key).withColumn("__has_key", F.lit(True))
    w = winners.join(keys, key, "left")
    ok_value = F.lit(True)
    for name, dtype in columns.items():
        if not isinstance(dtype, T.StringType):
            ok_value = F.when(F.col("column") == name, F.col("new_value").isNull() | _converted(F.col("new_value"), dtype).isNotNull()).otherwise(ok_value)
    reason = (
        F.when(F.col("__has_key").isNull(), F.lit("no such customer"))
        .when(~F.col("column").isin(known), F.lit("unknown column"))
        .when(~ok_value, F.lit("value does not convert to the column type"))
    )
    checked = w.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select(key, "column", "new_value", "patch_id", "patched_at", "reason")
    accepted = checked.where(F.col("reason").isNull())
    wide = accepted.groupBy(key).agg(
        *[F.max(F.when(F.col("column") == c, F.struct(F.col("new_value").alias("v")))).alias(f"__p_{c}") for c in known],
        F.max("patched_at").alias("last_patched_at"),
    )
    merged = base.select(key, *known).join(wide, key, "left")
    out = merged.select(
        key,
        *[
            F.when(F.col(f"__p_{c}").isNotNull(), _converted(F.col(f"__p_{c}.v"), dt).cast(dt)).otherwise(F.col(c)).alias(c)
            for c, dt in columns.items()
        ],
        "last_patched_at",
    )
    return out, rejected


def patch_conflicts(patches: DataFrame, key: str) -> DataFrame:
    """(key, column) whose newest patches share a time but disagree on the value."""
    norm = patches.withColumn("column", normalised_column())
    per_time = norm.groupBy(key, "column", "patched_at").agg(
        F.count(F.lit(1)).alias("n_patches"),
        F.array_sort(F.collect_set("new_value")).alias("values"),
        F.bool_or(F.col("new_value").isNull()).alias("has_null"),
    )
    newest = per_time.groupBy(key, "column").agg(
        F.max_by(F.struct("patched_at", "n_patches", "values", "has_null"), F.col("patched_at")).alias("t")
    ).select(key, "column", "t.*")
    distinct_values = F.size("values") + F.when(F.col("has_null"), 1).otherwise(0)
    return newest.where((F.col("n_patches") >= 2) & (distinct_values >= 2)).select(
        key, "column", "patched_at", "n_patches", "values", "has_null"
    )
