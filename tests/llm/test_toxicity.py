"""Toxicity scores on held-out texts, and defined results for odd ones."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from costsplit.llm.toxicity import features, fit_toxicity, score_toxicity


def test_held_out_texts_are_told_apart(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = fit_toxicity(docs, labels.where("doc_id % 2 = 0"))
    assert len(weights) < 20_000
    held_out = score_toxicity(docs, weights).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = held_out.where((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right / held_out.count() > 0.95


def test_features_are_distinct_words_pairs_and_skips():
    places, bounds = features(pa.array(["a b c", None, "A, b! (c) a b c", ""]))
    sizes = [int(b - a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert sizes == [3 + 2 + 1, 0, 3 + 3 + 3, 0]
    assert set(places[: bounds[1]]) <= set(places[bounds[2] : bounds[3]])


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 100_000), (None, "y")], "doc_id long, text string").withColumn("toxicity", F.lit("clash"))
    none = fit_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert [r.toxicity for r in score_toxicity(docs, none).collect()] == [0.5] * 4
    assert score_toxicity(docs.limit(0), none).count() == 0
