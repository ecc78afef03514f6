"""Language identification: segmentation sums against enumeration, and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costsplit.llm.languages import START, UNKNOWN, Lattice, expected_pieces, fit_languages, forward, identify_languages


def segmentations(text, vocabulary):
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        if text[:k] in vocabulary or k == 1:
            for rest in segmentations(text[k:], vocabulary):
                yield [text[:k], *rest]


def test_forward_and_expected_counts_equal_enumeration():
    pieces = ["a", "b", "ab", "ba", "aba", START, START + "a", "é"]
    chances = np.array([0.2, 0.1, 0.15, 0.05, 0.2, 0.1, 0.1, 0.1, UNKNOWN])
    strings = [START + "abab", "aba", "éxb", "a", START + "a" * 9]
    lengths, edges = Lattice(pieces).edges(strings)
    _, whole = forward(lengths, edges, chances[:, None])
    expected = np.zeros(9)
    for i, s in enumerate(strings):
        ways = [[pieces.index(p) if p in pieces else 8 for p in way] for way in segmentations(s, pieces)]
        weights = [math.prod(chances[w]) for w in ways]
        assert whole[i, 0] == pytest.approx(sum(weights))
        for way, weight in zip(ways, weights, strict=True):
            np.add.at(expected, way, (i + 1) * weight / sum(weights))
    assert expected_pieces(lengths, edges, chances, np.arange(1, 6)) == pytest.approx(expected)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    training, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    result = identify_languages(rest, fit_languages(training))
    right, known = result.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right > 0.97 and known == rest.count()


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    assert model.languages == ["de", "en"]
    rows = [(None,), ("",), ("12 !?",), ("the dog",), ("und der Hund",), ("the" * 20000,), ("the cat " * 20000,), ("\U0001f600 the",)]
    docs = spark.createDataFrame(rows, "text string").withColumn("lang_pred", F.lit(1)).withColumn("lang", F.lit("xx"))
    result = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in result] == ["und", "und", "und", "en", "de", "en", "en", "en"]
    assert all(0 <= r.lang_score <= 1 and r.lang == "xx" for r in result)
    assert identify_languages(docs.limit(0), model).count() == 0
    untrained = fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, untrained).collect()} == {"und"}


def test_identify_batches_of_any_size():
    from costsplit.llm.languages import LanguageModel

    model = LanguageModel(["a", "b", START], ["x", "y"], np.array([[0.8, 0.1], [0.1, 0.8], [0.1, 0.1], [UNKNOWN, UNKNOWN]]))
    assert model.identify(pa.array([], pa.string()))[0] == []
    assert model.identify(pa.array(["aa", "b b", None]))[0] == ["x", "y", "und"]
