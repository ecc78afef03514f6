"""Contained benchmark items against comparing every item with every document."""

import random

from pyspark.sql import functions as F

from costsplit.llm import benchmark_leaks as leaks
from tests.llm.test_near_duplicates import edited


def windows(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def made_up(seed=8):
    """Invented items, and long invented documents that hold some of them with a few words changed."""
    rng = random.Random(seed)
    vocabulary = [f"t{i}" for i in range(900)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(3, 80)))) for i in range(60)] + [(90, None), (91, ""), (92, "one two")]
    docs = []
    for i in range(200):
        words = " ".join(rng.choices(vocabulary, k=rng.randrange(0, 3000)))
        item = rng.choice(items[:60])[1]
        docs.append((i, f"{words} {edited(rng, item.split(), rng.randrange(0, 4)).upper()} {words[::-1]}" if i % 2 else words))
    return docs + [(500, None), (501, ""), (502, "One TWO"), (503, "one two three")], items


def test_equals_all_comparisons(spark, monkeypatch):
    docs, items = made_up()
    expected = set()
    for d, t in docs:
        own = {width: windows(t, width) for width in range(1, 6)}
        for i, item in items:
            width = min(5, len((item or "").split()))
            wanted = windows(item, width) if width else set()
            shared = len(wanted & own[width]) if wanted else 0
            if wanted and 100 * shared >= 75 * len(wanted):
                expected.add((d, i, len(wanted), shared))
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in leaks.benchmark_leaks(docs, items).collect()} == expected
    monkeypatch.setattr(leaks, "BLOCK_SHINGLES", 300)  # several blocks of items
    assert {tuple(r) for r in leaks.benchmark_leaks(docs, items).collect()} == expected
    clean = leaks.without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {e[0] for e in expected}


def test_short_items_are_found_inside_long_documents(spark):
    filler = "some other words " * 2000
    docs = [(1, f"{filler} the Capital of France is Paris {filler}"), (2, f"{filler} the capital of a country {filler}"), (3, "capital of"), (4, None)]
    items = [(1, "capital of France is"), (2, "France"), (3, "capital of"), (4, "is capital"), (5, " ")]
    found = leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (1, 3), (2, 3), (3, 3)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.benchmark_leaks(docs, none).count() == 0
    assert leaks.without_leaks(docs, none).count() == 1
    assert leaks.without_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_a_contained_item_cannot_miss_its_whole_sketch():
    for n in range(1, 5000):
        assert leaks.sketch_size(n) > n - -(-75 * n // 100)
