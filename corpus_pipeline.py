"""Preparation of a training corpus, stage by stage.

Each stage is a function of (spark, documents, folder).  Its result is written as
Parquet and read again as the next stage's documents, so a stage can be repeated
alone.  All but the last return the columns of the documents they were given.

A document may lack its id or text: it is then told apart by its text, and NULL
reads as empty.  Equal rows count as copies.  Empty tables give empty results.
Columns that a stage does not know pass through it, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.fingerprints import near_duplicates
from vigil.llm.jobs import CUTOFF, piece_model, quality_model, read
from vigil.llm.leakage import leaks
from vigil.llm.line_quality import quality
from vigil.llm.pieces import encode
from vigil.llm.repeats import without_repeats
from vigil.session import shared_dir


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines the quality model finds good.  If the labels do not hold both
    good and bad documents, nothing can be told apart and all stay."""
    model = quality_model(spark, folder)
    return documents.where(quality(F.col("text"), model)["score"] >= CUTOFF) if model.learned else documents


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, of those with
    equal ids the one with the smallest hash of its text.  Documents without an id go first."""
    identity = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("hash"))
    known = documents.withColumn("__own", identity)
    others = near_duplicates(known.select("__own", "text"), key="__own").where("__own != component").select("__own").distinct()
    copy = F.row_number().over(Window.partitionBy("__own").orderBy("__own"))
    kept = known.join(others, "__own", "left_anti").withColumn("__copy", copy).where("__copy = 1")
    return kept.select(*documents.columns)


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus.  Untouched texts stay
    as they are; a document of which nothing is left goes."""
    cut = without_repeats(documents, into="__repeats").where("__repeats.n_removed = 0 or __repeats.kept != ''")
    changed = {"text": F.when(F.col("__repeats.n_removed") > 0, F.col("__repeats.kept")).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(
            F.col("__repeats.n_removed") > 0, F.length("__repeats.kept").cast("bigint")
        ).otherwise(F.col("n_chars"))
    return cut.withColumns(changed).select(*documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = leaks(documents, read(spark, folder, "benchmark"), into="__leaks")
    return found.where("__leaks.n_hit = 0").select(*documents.columns)


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    coded = documents.select("doc_id", encode(F.col("text"), piece_model()).alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("low quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages."""
    documents = read(spark, folder, "documents")
    place = f"{shared_dir(spark)}/vigil/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{place}/{number}")
        documents = spark.read.parquet(f"{place}/{number}")
    return documents
