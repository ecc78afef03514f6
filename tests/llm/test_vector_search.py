"""Top-k search against scoring every pair."""

import numpy as np
import pytest

from costsplit.llm import vector_search

SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("scale", [100, 2**27])
def test_equals_scoring_every_pair(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    monkeypatch.setattr(vector_search, "STEP", 16)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(500, 8)) * scale).astype(int)
    vectors[100:160] = vectors[3]  # a common vector, for ties
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    items = spark.createDataFrame(rows + [(5001, None), (5002, []), (5003, [1, None]), (5004, [7, 7])], SCHEMA)
    result = vector_search.top_inner_products(items.where("vec_id % 5 = 0"), items).collect()
    expected = set()
    for q, v in rows:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if i != q)[:5]
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1, 2])], SCHEMA)
    assert vector_search.top_inner_products(one, one).count() == 0
    assert vector_search.top_inner_products(one.limit(0), one.limit(0)).count() == 0
