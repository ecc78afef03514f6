"""Language-model scores: exact counts and base scores, proper probabilities, and better held-out scores than the base."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costsplit.llm import language_model as lm
from costsplit.llm.work import WorkFolder


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w] + [""]


def check_counts(rows, result):
    counts = Counter(t for _, text, training in rows if training for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(result) == len(rows)
    for (_, text, _), r in zip(sorted(rows), sorted(result), strict=True):
        own = tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0 and math.isfinite(r.score)


def test_counts_and_base_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm, "NUMBERED", 500)
    monkeypatch.setattr(lm, "HEAD", 5)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 5 != 0).alias("training"))
    rows = [tuple(r) for r in docs.collect()]
    check_counts(rows, lm.score_texts(docs, F.col("training")).collect())


def test_held_out_texts_are_likelier_than_under_the_base(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    scores = lm.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_every_word_is_a_context(spark, monkeypatch):
    names = range(60)
    rows = [(1000 + i, f"k{i % 60} v{i % 60}", True) for i in range(300)]
    rows += [(i, f"k{i} v{i}", False) for i in names] + [(100 + i, f"k{i} v{(i + 1) % 60}", False) for i in names]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    scores = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("training")).collect()}
    assert all(scores[i] > scores[100 + i] + 0.5 for i in names)
    monkeypatch.setattr(lm, "HEAD", 1)  # from here on pairs are packed with their texts, in several buckets
    monkeypatch.setattr(lm, "BUCKET", 200)
    assert {r.doc_id: r.score for r in lm.score_texts(docs, F.col("training")).collect()} == pytest.approx(scores, rel=0.03)
    monkeypatch.setattr(lm, "NUMBERED", 10)  # and from here on words and pairs are joined instead of looked up
    monkeypatch.setattr(lm, "FREQUENT_PAIRS", 10)
    assert {r.doc_id: r.score for r in lm.score_texts(docs, F.col("training")).collect()} == pytest.approx(scores, rel=0.03)


def test_pairs_of_many_texts_travel_once(spark, monkeypatch):
    monkeypatch.setattr(lm, "BUCKET", 200)
    monkeypatch.setattr(lm, "NUMBERED", 10)
    rows = [(i // 2, f"k{i % 60} v{i % 60}", True) for i in range(300)]  # two texts share each doc_id
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").coalesce(1)
    work = WorkFolder(spark, "test")
    assert [r.n_known for r in lm.score_texts(docs, F.col("training"), work).collect()] == [3] * 300
    replies = spark.read.parquet(f"{work.root}/weighed-0")
    assert replies.count() <= 5  # buckets, however many texts hold their pairs
    assert replies.agg(F.sum("size")).first()[0] == 180  # different pairs


def test_odd_texts(spark):
    rows = [(1, None, True), (2, "", True), (3, "A a É é \U0001f600", True), (4, "z" * 3000, False), (5, "a " * 50_000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").withColumn("score", F.lit("clash"))
    check_counts(rows, lm.score_texts(docs, F.col("training")).collect())
    assert lm.score_texts(docs.limit(0), F.col("training")).count() == 0
    assert lm.score_texts(docs, F.lit(False)).count() == 5


def test_letters_in_context():
    spelling = lm.Spelling(np.array([97, 98], np.uint32))
    cells, _, other = spelling.cells(pa.array(["ab", "", "ax"]))
    last = lm.SYMBOLS - 1
    assert cells.tolist() == [1, 2 + lm.SYMBOLS, 2 * lm.SYMBOLS + lm.SYMBOLS**2, 0, 1, last + lm.SYMBOLS, last * lm.SYMBOLS + lm.SYMBOLS**2]
    assert other.tolist() == [False, False, False, False, False, True, False]


@pytest.mark.parametrize("limit", [1_000_000, 40])
def test_letter_probabilities_add_up(spark, monkeypatch, limit):
    monkeypatch.setattr(lm, "CELLS", limit)
    words = ["the", "then", "ten", "net", "teen", "hen", "he", ""]
    spelling = lm.Spelling(np.sort([ord(c) for c in "then"]).astype(np.uint32))
    counts = lm.letter_counts(spark.createDataFrame([(w,) for w in words], "word string"), spelling)
    assert sum(n.sum() for _, n in counts.values()) == sum(len(w) + 1 for w in words)
    spelling.levels = lm.fit_letters(counts)
    for context in (0, 1, 4 * lm.SYMBOLS + 2, 3 + 2 * lm.SYMBOLS + 4 * lm.SYMBOLS**2):
        following = context * lm.SYMBOLS + np.arange(lm.SYMBOLS)
        assert (10 ** spelling.letter_log10(following)).sum() == pytest.approx(1, abs=0.02)  # averages of products differ a little


def test_seating_matches_its_expectation():
    rng = np.random.default_rng(0)
    tables = lm.sample_tables(np.full(4000, 2000), np.full(4000, 5.0), 0.0, rng)
    assert tables.mean() == pytest.approx(1 + sum(5 / (5 + i) for i in range(1, 2000)), rel=0.02)
