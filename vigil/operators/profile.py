"""Profiles of subject tables: column statistics, value frequencies, list
suggestions, duplicate keys and broken references."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import value_as_text


def _text(df: DataFrame, c: str):
    return value_as_text(F.col(c), df.schema[c].dataType)


def exact_column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank strings, exact distinct count, min and max as text.

    Counts, minima and maxima come from one aggregate over the table.  The
    distinct counts come from a long (column, value) form aggregated twice,
    with partial aggregation at both levels, rather than one Expand per
    column.
    """
    stats = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        blank = F.count_if(F.trim(F.col(c)) == "") if isinstance(dtype, T.StringType) else F.lit(0)
        stats += [
            F.count_if(F.col(c).isNull()).alias(f"null_{c}"),
            blank.alias(f"blank_{c}"),
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *stats)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("n_rows"),
                F.col(f"null_{c}").cast("bigint").alias("n_null"),
                F.col(f"blank_{c}").cast("bigint").alias("n_blank"),
                value_as_text(F.col(f"min_{c}"), df.schema[c].dataType).alias("min_value"),
                value_as_text(F.col(f"max_{c}"), df.schema[c].dataType).alias("max_value"),
            )
            for c in df.columns
        ]
    )
    basic = wide.select(F.inline(per_col))
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _text(df, c).alias("v")) for c in df.columns]))
    ).where(F.col("v").isNotNull())
    distinct = long.select("column_name", "v").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    # One row per column of ``df``.
    out = basic.join(F.broadcast(distinct), "column_name", "left")
    return out.select(
        "column_name", "n_rows", "n_null", "n_blank",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "min_value", "max_value",
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name upper case, value as text, n_rows) over non-NULL values."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), _text(df, c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with ``rank`` 1..k.

    A rank filter over a window: Spark runs it as a group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def value_frequency_top_k(df: DataFrame, lists: dict[str, list[str]], k: int = 10) -> DataFrame:
    """The ``k`` commonest values of each listed column, and whether each is in its list."""
    counts = value_counts(df, list(lists))
    allowed = df.sparkSession.createDataFrame(
        [(c.upper(), v) for c, vs in lists.items() for v in vs], "column_name string, value string"
    ).distinct().withColumn("in_list", F.lit(True))
    top = top_k_per_group(counts, ["column_name"], [F.desc("n_rows"), F.asc("value")], k)
    # ``allowed`` comes from lists the driver holds.
    return top.join(F.broadcast(allowed), ["column_name", "value"], "left").select(
        "column_name", "rank", "value", "n_rows", F.coalesce("in_list", F.lit(False)).alias("in_list")
    )


def infer_value_lists(df: DataFrame, lists: dict[str, list[str]], min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of a column's non-NULL rows."""
    counts = value_counts(df, list(lists))
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    allowed = df.sparkSession.createDataFrame(
        [(c.upper(), v) for c, vs in lists.items() for v in vs], "column_name string, value string"
    ).distinct().withColumn("in_list", F.lit(True))
    # ``totals`` has one row per listed column; ``allowed`` comes from lists the driver holds.
    shared = counts.join(F.broadcast(totals), "column_name").withColumn("share", F.col("n_rows") / F.col("total"))
    return shared.where(F.col("share") >= min_share).join(F.broadcast(allowed), ["column_name", "value"], "left").select(
        "column_name", "value", "n_rows", "share", F.coalesce("in_list", F.lit(False)).alias("in_list")
    )


def top_unmatched_values(preview: DataFrame, k: int = 20) -> DataFrame:
    """Per binding, the commonest violating values that repair leaves unchanged."""
    unmatched = preview.where(F.col("new_value") == F.col("old_value"))
    counts = unmatched.groupBy("table_name", "column_name", "rule_code", F.col("old_value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    top = top_k_per_group(counts, ["table_name", "column_name", "rule_code"], [F.desc("n_rows"), F.asc("value")], k)
    return top.select("table_name", "column_name", "rule_code", "rank", "value", "n_rows")


def duplicate_key_report(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys on more than one row: rows, versions, exact copies, version time range."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_version = distinct_rows.groupBy(key, version).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    per_key = per_version.groupBy(key).agg(
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.count(version).alias("n_versions"),
        F.sum("__distinct").alias("__distinct"),
        F.min(version).alias("first_updated_at"),
        F.max(version).alias("last_updated_at"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        key, "n_rows", "n_versions", (F.col("n_rows") - F.col("__distinct")).cast("bigint").alias("n_exact_copies"),
        "first_updated_at", "last_updated_at",
    )


def orphan_refs(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct (child key, reference) pairs whose reference matches no parent key.

    Child rows are counted per pair before the anti-join, so the join moves
    one row per pair instead of every version and copy.
    """
    pairs = child.where(F.col(ref).isNotNull()).groupBy(child_key, ref).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
    return pairs.join(parents, ref, "left_anti").select(child_key, ref, "n_rows")


#: Per cent that a drafted rule needs: of rows filled, or of filled rows covered; and of filled rows per listed value.
MOSTLY, LISTED = 95, 1

_DIGITS_LETTERS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_SHAPES = "9" * 10 + "A" * 26 + "a" * 26


def draft_rules(df: DataFrame, table_name: str) -> DataFrame:
    """Rules that a table's own values suggest, one row each, for a user to review.

    ``KEY``: every row is filled and no value repeats (text and integer columns).  The
    others are for text: ``NOT_BLANK`` if nearly all rows are filled, ``LOV`` if a few
    common values cover nearly all filled rows, else ``PAT`` if one shape does, digits
    written as 9 and letters as A or a.  A value is filled if it holds more than spaces.
    ``violating_rows`` counts the rows that would break the rule.

    One scan counts rows, a second counts values; equal values are combined before they
    are shuffled.  A list has at most a hundred values, as each has a hundredth of the rows.
    """
    kinds = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema if isinstance(f.dataType, (T.StringType, T.IntegralType))}
    schema = "table_name string, column_name string, kind string, allowed_values array<string>, shape string, violating_rows bigint"
    if not kinds:
        return df.sparkSession.createDataFrame([], schema)
    texts = {name: F.col(f"`{name}`").cast("string") for name in kinds}
    sizes = df.agg(F.count(F.lit(1)), *[F.count_if(F.trim(text) != "") for text in texts.values()]).first()
    about = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(is_text).alias("is_text"), F.lit(n).cast("bigint").alias("filled"), texts[name].alias("value"))
        for (name, is_text), n in zip(kinds.items(), sizes[1:])
    ])
    column = ["name", "is_text", "filled"]
    values = df.select(F.inline(about)).where(F.trim("value") != "").groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    common = (F.col("n") >= 2) & (100 * F.col("n") >= LISTED * F.col("filled")) & F.col("is_text")
    shapes = values.groupBy(*column, F.when(F.col("is_text"), F.translate("value", _DIGITS_LETTERS, _SHAPES)).alias("shape")).agg(
        F.sum("n").alias("shaped"), F.max("n").alias("most"), F.sum(F.when(common, F.col("n")).otherwise(0)).alias("listed"),
        F.collect_list(F.when(common, F.col("value"))).alias("values"),
    )
    columns = shapes.groupBy(*column).agg(
        F.max(F.struct("shaped", "shape")).alias("top"), F.max("most").alias("most"), F.sum("listed").alias("listed"),
        F.array_sort(F.flatten(F.collect_list(F.when(F.size("values") > 0, F.col("values"))))).alias("values"),
    )
    filled, rows, is_text = F.col("filled"), F.lit(sizes[0]).cast("bigint"), F.col("is_text")
    is_list = is_text & (100 * F.col("listed") >= MOSTLY * filled)

    def proposal(when: Column, kind: str, violating: Column, allowed: Column | None = None, shape: Column | None = None) -> Column:
        return F.when(when, F.struct(
            F.lit(kind).alias("kind"), (F.lit(None) if allowed is None else allowed).cast("array<string>").alias("allowed_values"),
            (F.lit(None) if shape is None else shape).cast("string").alias("shape"), violating.cast("bigint").alias("violating_rows"),
        ))

    drafted = F.array_compact(F.array(
        proposal((filled == rows) & (F.col("most") == 1), "KEY", rows - filled),
        proposal(is_text & (100 * filled >= MOSTLY * rows), "NOT_BLANK", rows - filled),
        proposal(is_list, "LOV", filled - F.col("listed"), allowed=F.col("values")),
        proposal(is_text & ~is_list & (100 * F.col("top.shaped") >= MOSTLY * filled), "PAT", filled - F.col("top.shaped"), shape=F.col("top.shape")),
    ))
    return columns.select(F.lit(table_name.upper()).alias("table_name"), F.upper("name").alias("column_name"), F.inline(drafted))
