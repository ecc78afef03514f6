"""Budgets against a step-by-step filling of the tree, and the chosen prefixes against their budgets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from costsplit.llm import source_mix
from costsplit.llm.source_mix import leaf_budgets, mix_sources


def fill(nodes, budget):
    """Share a budget by weight among ``{name: (capacity, weight)}``, giving each surplus back to the others."""
    given, budget = dict.fromkeys(nodes, 0.0), min(budget, sum(c for c, _ in nodes.values()))
    while budget > 1e-9:
        free = {n: w for n, (c, w) in nodes.items() if given[n] < c - 1e-9}
        if not free:
            break
        step = min(budget / sum(free.values()), *((nodes[n][0] - given[n]) / w for n, w in free.items()))
        for n, w in free.items():
            given[n] += step * w
        budget -= step * sum(free.values())
    return given


def expected_budgets(leaves, weights, budget, epochs):
    def capacity(prefix):
        return sum(
            epochs * t for p, t in leaves.items() if p[: len(prefix)] == prefix and all(weights.get(p[: k + 1], 1) > 0 for k in range(3))
        )

    given = {(): budget}
    for depth in (1, 2, 3):
        for parent in [p for p in given if len(p) == depth - 1]:
            children = {p[:depth] for p in leaves if p[: depth - 1] == parent}
            given |= fill({c: (capacity(c), weights.get(c, 1)) for c in children if capacity(c) > 0}, given[parent])
    return {p: given.get(p, 0.0) for p in leaves}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_step_by_step_filling(spark, seed):
    rng = random.Random(seed)
    leaves = {(rng.choice("abc"), rng.choice("xyz"), f"s{i}"): rng.randrange(1, 1000) for i in range(25)}
    weights = {p[:k]: rng.choice([0, 0.5, 2, 7]) for p in leaves for k in (1, 2, 3) if rng.random() < 0.5}
    budget, epochs = sum(leaves.values()) * rng.choice([0.2, 0.9, 3]), rng.choice([1, 2.5])
    supply = spark.createDataFrame([(*p, t) for p, t in leaves.items()], "domain string, lang string, source string, tokens long")
    result = {(r.domain, r.lang, r.source): r.budget for r in leaf_budgets(supply, weights, budget, epochs).collect()}
    assert result == pytest.approx(expected_budgets(leaves, weights, budget, epochs), abs=1e-6)


def test_each_leaf_meets_its_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_DOCUMENTS", 16)
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 40), rng.choice(["en", "de", None]), rng.choice(["hot"] * 8 + ["b", "c"])) for i in range(900)]
    rows += [(1000, None, "en", "b"), (1001, " \n", "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit("clash"))
    domain = F.when(F.col("source") == "hot", "crawl").otherwise("books")
    weights = {("crawl",): 1, ("books",): 2, ("books", "en"): 3}
    chosen = mix_sources(docs, weights, domain, share=0.8, epochs=2.5, seed=3).collect()
    leaf = lambda r: ("crawl" if r[3] == "hot" else "books", r[2] or "", r[3])
    supply = Counter()
    for r in rows:
        supply[leaf(r)] += len((r[1] or "").split())
    budgets = expected_budgets(supply, weights, 0.8 * sum(supply.values()), 2.5)
    got = Counter()
    for r in chosen:
        got[("crawl" if r.source == "hot" else "books", r.lang or "", r.source)] += r.n_words
    assert all(abs(got[p] - b) <= 20 for p, b in budgets.items())
    times = Counter(r.doc_id for r in chosen)
    assert Counter((r.doc_id, r.epoch) for r in chosen).most_common(1)[0][1] == 1
    assert max(times.values()) == 3 and not {1000, 1001} & set(times)


def test_everything_fits_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", f"s{i % 3}") for i in range(50)], "doc_id long, text string, lang string, source string")
    assert mix_sources(docs, {}, F.lit("all"), share=2.0).count() == 50
    assert mix_sources(docs.limit(0), {}, F.lit("all")).count() == 0
