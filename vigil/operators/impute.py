"""Imputing a categorical column with a naive Bayes model built from counts.

Training is a handful of grouped counts (class sizes and per-feature value
counts by class), so it runs as ordinary aggregates over any number of
rows.  Prediction joins each row's feature values to those counts, one
row per candidate class, and keeps the class with the highest posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import stored


@dataclass
class NaiveBayesModel:
    """Class counts, per-feature (class, value) counts and vocabulary sizes."""

    classes: DataFrame
    features: dict[str, DataFrame]
    vocab: dict[str, int]
    labels: list[str]
    total: int


def train(df: DataFrame, label: str, features: list[str], labels: list[str]) -> NaiveBayesModel:
    """Count-based naive Bayes over rows whose ``label`` is one of ``labels``.

    Feature values are used as given (NULL is a value of its own).
    """
    rows = df.where(F.col(label).isin(labels))
    classes = stored(rows.groupBy(F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("n_cls")))
    feats = {}
    vocab = {}
    for f in features:
        value = F.coalesce(F.col(f).cast("string"), F.lit("\u0000null"))
        counts = rows.groupBy(F.col(label).alias("cls"), value.alias("val")).agg(F.count(F.lit(1)).alias("n"))
        feats[f] = stored(counts)
        vocab[f] = counts.select("val").distinct().count()
    total = classes.agg(F.sum("n_cls")).first()[0] or 0
    present = [r["cls"] for r in classes.collect()]
    return NaiveBayesModel(classes, feats, vocab, [c for c in labels if c in present], int(total))


def predict(model: NaiveBayesModel, df: DataFrame, key: str) -> DataFrame:
    """(key, predicted, probability) per row of ``df`` (one row per key).

    Each row is paired with every known class by exploding the class list,
    joined to the feature counts with add-one smoothing, and the class with
    the highest log posterior wins; the probability is its softmax share.
    """
    rows = df.select(key, *[F.coalesce(F.col(f).cast("string"), F.lit("\u0000null")).alias(f) for f in model.features])
    paired = rows.withColumn("cls", F.explode(F.array(*[F.lit(c) for c in model.labels])))
    # One row per class; the classes are a list the driver holds.
    paired = paired.join(F.broadcast(model.classes), "cls")
    logp = F.log(F.col("n_cls") / F.lit(float(model.total)))
    for f, counts in model.features.items():
        c = counts.select("cls", F.col("val").alias(f), F.col("n").alias(f"__n_{f}"))
        paired = paired.join(c, ["cls", f], "left")
        logp = logp + F.log((F.coalesce(F.col(f"__n_{f}"), F.lit(0)) + 1) / (F.col("n_cls") + F.lit(model.vocab[f])))
    scored = paired.select(key, "cls", logp.alias("lp"))
    best = scored.groupBy(key).agg(
        F.max_by("cls", "lp").alias("predicted"), F.max("lp").alias("__best"),
        F.collect_list("lp").alias("__all"),
    )
    norm = F.aggregate(F.col("__all"), F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("__best")))
    return best.select(key, "predicted", (F.lit(1.0) / norm).alias("probability"))
