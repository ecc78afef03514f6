"""Near duplicates against all-pairs comparison of word shingles."""

import random

from costsplit.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = [w for w in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_documents(seed=3):
    """Invented texts: a dense group of near copies, small groups, exact copies and unrelated ones."""
    rng = random.Random(seed)
    vocabulary = [f"t{i}" for i in range(400)]
    texts = []
    base = rng.choices(vocabulary, k=146)
    texts += [edited(rng, base, rng.randrange(0, 7)) for _ in range(250)]
    for _ in range(60):
        other = rng.choices(vocabulary, k=rng.randrange(5, 300))
        texts += [edited(rng, other, rng.randrange(0, 1 + len(other) // 25)) for _ in range(rng.randrange(1, 6))]
    texts += [" ".join(base)] * 40
    texts += [None, "", " \t\n", "one", "ONE", "one two three", "One  two\nthree", "é É", "é é", "long " * 30000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows):
    result = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)
    assert len(result) == len(rows)


def test_equals_all_pairs_comparison(spark):
    check(spark, made_up_documents())


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 50)
    check(spark, made_up_documents(4))


def test_empty_repeated_and_null_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(1, "a b c d e f", 5), (1, "a b c d e f", 6), (None, "a b c d e f", 7), (2, None, None)]
    result = nd.near_duplicates(spark.createDataFrame(odd, SCHEMA + ", component_id int")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in result) == [(0, 1), (1, 1), (1, 1), (2, 2)]
