"""Quality rules with a likelihood ratio between trusted and raw text.

Bigrams are hashed into a fixed number of buckets.  One
multinomial over the buckets is estimated from trusted documents, one from the
whole corpus.  A document's log likelihood ratio, divided by its number of
bigrams, tells how much it reads like trusted text; below a fixed threshold it
goes.  Plain counting rules for length and repetition come first.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, for Java's regular expressions and for ``translate``.
SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

BUCKETS = 1 << 14
WINDOW = 8

#: Mean log ratio below which a document reads unlike trusted text.
THRESHOLD = -0.15


def words_of(text: Column) -> Column:
    """The words of a text; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _bigrams(hashes: Column) -> Column:
    """Bucket of every word with the word after it; the last word stands with 0."""
    following = F.concat(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), F.array(F.lit(0).cast("bigint")))
    return F.zip_with(hashes, following, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"))


def ratio_weights(documents: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> list[float]:
    """Log ratio of every bucket's share in trusted and in all documents.

    ``trusted`` holds the keys of all trusted documents.  Every bucket starts at one, so no
    ratio is infinite.  Texts meet the keys as bucket numbers of two bytes a word, at
    any size by the same join.  One row a bucket reaches the driver.
    """
    keys = (
        trusted.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
        .withColumn("trusted", F.lit(1))
    )
    counts = (
        documents.select(F.col(key).alias("__key"), _bigrams(word_hashes(F.col(text))).cast("array<smallint>").alias("buckets"))
        .join(keys.hint("shuffle_hash"), "__key", "left")
        .select("trusted", F.explode("buckets").alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good")).collect()
    )
    raw, good = [1] * BUCKETS, [1] * BUCKETS
    for bucket, n, m in counts:
        raw[bucket] += n
        good[bucket] += m
    shift = math.log(sum(raw) / sum(good))
    return [math.log(g / r) + shift for g, r in zip(good, raw)]


def likelihood_ratio(hashes: Column, weights: list[float]) -> Column:
    """Mean log likelihood ratio of the bigrams of hashed words; 0 without words."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(_bigrams(hashes), F.lit(0.0), lambda told, b: told + F.get(table, b))
    return F.when(F.size(hashes) > 0, total / F.size(hashes)).otherwise(0.0)


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """Number of words in windows of ``window`` words found twice or more in the text.

    Windows are compared by a 64-bit hash.  Texts without a repeat, nearly
    all, are told by one distinct; for the others the repeated windows are
    sorted by place and each adds the words that the next one does not cover.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(1)))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))
    ordered = F.sort_array(F.arrays_zip(windows.alias("hash"), starts.alias("at")))
    earlier = F.concat(F.array(F.lit(None).cast("bigint")), F.slice(F.sort_array(windows), 1, F.size(windows) - 1))
    later = F.slice(F.sort_array(windows), 2, F.size(windows))
    near = F.arrays_zip(ordered.alias("own"), earlier.alias("earlier"), later.alias("later"))
    twice = F.filter(near, lambda x: x["own"]["hash"].eqNullSafe(x["earlier"]) | x["own"]["hash"].eqNullSafe(x["later"]))
    places = F.sort_array(F.transform(twice, lambda x: x["own"]["at"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda s, p: F.struct(
            (p + window).alias("to"), (s["n"] + window - F.greatest(F.lit(0), s["to"] - p)).alias("n")
        ),
        lambda s: s["n"],
    )
    return (
        F.when(F.size(hashes) <= window, 0)
        .when(F.size(F.array_distinct(windows)) == F.size(hashes) - (window - 1), 0)
        .otherwise(covered)
    )


def quality_rules(
    documents: DataFrame, weights: list[float], threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """Every document with the counts behind the rules and the verdict ``kept``.

    Columns of the input that share a name with a result column are replaced.
    A NULL or empty text has no words and fails the length rule.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def without(marks: str) -> Column:
        return F.length(F.translate(content, marks, ""))

    full_lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.withColumn("__words", word_hashes(F.col(text))).withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "word_chars": without(SPACES).cast("bigint"),
        "n_symbols": (F.length(content) - without(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size(full_lines) - F.size(F.array_distinct(full_lines))).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("bigint"),
        "ratio": likelihood_ratio(F.col("__words"), weights),
    })
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).drop("__words")
    )
