"""The corpus jobs: each reads the tables of a folder and runs one operator over them.

Every job is a function of (spark, folder) and returns a DataFrame.  Model
folds are dealt out by a checksum of the document's id, and a model never sees
the fold it is measured on.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.centroids import cluster_vectors
from vigil.llm.fingerprints import near_duplicates
from vigil.llm.language import fit_languages, identify, language_sample
from vigil.llm.leakage import leaks
from vigil.llm.line_quality import LineModel, fit_lines, quality
from vigil.llm.novelty import find_secrets
from vigil.llm.pieces import round_trip
from vigil.llm.repeats import without_repeats
from vigil.llm.rows import fold, labelled_sample
from vigil.llm.suffix_tree import score_texts
from vigil.llm.target_ratio import quality_rules, ratio_weights
from vigil.llm.toxicity import fit_toxicity, toxicity
from vigil.llm.turns import repair_report, repaired_turns
from vigil.llm.wrapper import main_text
from vigil.session import stored

#: Score from which a document counts as having the label.
CUTOFF = 0.7

#: Labelled documents of each class that a model is trained on.
TOXICITY_SAMPLE = 2_000
QUALITY_SAMPLE = 1_500

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in small hex digits."""
    return F.sha2(text.cast("binary"), 256)


def _scored(documents: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    return documents.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int")
    )


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside fold 1 of 3."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity(labelled_sample(documents, read(spark, folder, "labels"), "toxic", TOXICITY_SAMPLE, 3, 1))
    return _scored(documents, toxicity(F.col("text"), model)["score"], 3, 1)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text(read(spark, folder, "pages"), into="main_text")
    return pages.select("page_id", "url", F.col("main_text").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that stand earlier in the corpus."""
    kept = without_repeats(read(spark, folder, "documents")).select("doc_id", "repeats")
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", digest(F.col("repeats.kept")).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def quality_model(spark: SparkSession, folder: str) -> LineModel:
    """Line model learned from quality labels outside fold 2 of 4."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return fit_lines(labelled_sample(documents, labels, "quality", QUALITY_SAMPLE, 4, 2))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside fold 2 of 4."""
    model = quality_model(spark, folder)
    return _scored(read(spark, folder, "documents"), quality(F.col("text"), model)["score"], 4, 2)


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default the one in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).read_bytes()


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = read(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), piece_model()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"), digest(F.array_join(F.col("coded.ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules and the likelihood ratio to trusted text, for every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    weights = ratio_weights(documents, read(spark, folder, "labels").where("quality = 1"))
    return quality_rules(documents, weights).drop("text")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = leaks(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("bigint").alias("n_items"),
        digest(F.array_join("leaks.items", ",")).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix-tree and word-frequency scores of every document, learned outside fold 2 of 7."""
    documents = read(spark, folder, "documents")
    scores = score_texts(documents, fold("doc_id", 7) != 2)
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside fold 2 of 4."""
    documents = read(spark, folder, "documents")
    model = fit_languages(language_sample(documents.where(fold("doc_id", 4) != 2)))
    found = documents.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), identify(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes and the places of all."""
    found = find_secrets(read(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    shapes = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in shapes]
    return found.select("doc_id", *counts, digest(places(of(*shapes))).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines.  A conversation's turns
    must come together and in order, as they do from ``repaired_turns``."""
    key = turns.schema["conv_id"].dataType.simpleString()

    def hashed(batches):
        own, told = None, None
        for batch in batches:
            done = []
            for conversation, at, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if at == 0:
                    done += [] if told is None else [(own, told.hexdigest())]
                    own, told = conversation, hashlib.sha256()
                told.update(f"{chr(10) if at else ''}{role}:{text}".encode())
            yield rows(done, batch.column(0).type)
        if told is not None:
            yield rows([(own, told.hexdigest())], batch.column(0).type)

    def rows(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    return turns.select("conv_id", "at", "role", "text").mapInArrow(hashed, f"conv_id {key}, sha256 string")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair and a digest of the repaired text."""
    reports = stored(repair_report(conversations))
    digests = transcript_digests(repaired_turns(conversations, reports)).withColumnRenamed("conv_id", "__conv_id")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("__conv_id")), "left").drop("__conv_id").withColumn(
        "repaired_sha256", F.coalesce("sha256", digest(F.lit("")))
    ).drop("sha256")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, by five rounds of k-means from 40 seeds."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows, centroids, inertia = cluster_vectors(read(spark, folder, "embeddings"), seeds=40, rounds=5, order=order)
    clusters = spark.createDataFrame(
        [(i, told, sum(inertia), ",".join(map(str, c))) for i, (c, told) in enumerate(zip(centroids, inertia))],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid string",
    )
    told = clusters.withColumn("centroid_sha256", digest(F.col("centroid"))).drop("centroid")
    return rows.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", *told.columns[1:])
