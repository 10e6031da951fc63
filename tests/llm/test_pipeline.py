"""The corpus pipeline and each of its stages, on the given tables and on rows made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vigil.llm import line_quality

SCHEMA = "doc_id bigint, text string, n_chars bigint, fingerprint string, component string, kept string, `__key` string, label int"
FILTERS = corpus_pipeline.STAGES[:-1]


def prose(n, seed):
    return " ".join(random.Random(seed).choices([a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "so", "ti", "vu")], k=n)) + "."


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Clean texts, equal rows, a repeated id, rows without id or text, and columns named like the operators' own."""
    texts = [(1, prose(200, 1)), (1, prose(200, 1)), (1, prose(150, 2)), (2, prose(200, 3)), (3, None), (4, ""), (None, prose(90, 4)), (None, prose(90, 4))]
    return spark.createDataFrame([(k, t, len(t or ""), "f", "c", "k", "x", 7) for k, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_run(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "n_tokens"]
    assert 0.5 * documents.count() < result.count() <= documents.count()
    assert result.select("doc_id").distinct().count() == result.count()


@pytest.mark.parametrize("name,stage", FILTERS, ids=[n for n, _ in FILTERS])
def test_filters_take_odd_rows(spark, folder, odd_rows, name, stage):
    kept = stage(spark, odd_rows, folder)
    assert kept.schema.names == odd_rows.schema.names and kept.count() <= odd_rows.count()
    assert kept.where("label != 7 or `__key` != 'x'").count() == 0
    assert stage(spark, odd_rows.limit(0), folder).count() == 0


def test_last_stage_takes_odd_rows(spark, folder, odd_rows):
    stage = corpus_pipeline.STAGES[-1][1]
    assert stage(spark, odd_rows, folder).count() == odd_rows.count() and stage(spark, odd_rows.limit(0), folder).count() == 0


def test_one_copy_of_each_text_stays(spark, folder, odd_rows):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_rows, folder).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(1, prose(200, 1)), (1, prose(150, 2)), (2, prose(200, 3)), (3, ""), (0, prose(90, 4))]
    )


@pytest.mark.parametrize("labels", ["quality = 1", "false"])
def test_labels_of_one_kind_drop_nothing(spark, folder, tmp_path, odd_rows, labels):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        (rows.where(labels) if name == "labels" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.drop_low_quality(spark, odd_rows, str(tmp_path)).count() == odd_rows.count()


def test_line_quality_of_long_text_equals_that_of_blocks(monkeypatch):
    texts = pa.array([b"", b"a\n\nB c 1\n", b"\n", b"x" * 3000 + b"\n" + b"y z\n" * 500, b"last line"], pa.binary())
    whole = line_quality.traits(texts)
    monkeypatch.setattr(line_quality, "BLOCK", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, line_quality.traits(texts)))
