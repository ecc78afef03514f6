"""Passage removal against a literal reading of the rule."""

import random
import re

from pyspark.sql import functions as F

from costsplit.llm.repeated_passages import WINDOW, remove_repeated_passages


def brute_force(rows):
    seen, result = {}, {}
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW + 1):
            seen.setdefault(tuple(words[i][k : k + WINDOW]), (i, k))
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - WINDOW + 1):
            if seen[tuple(own[k : k + WINDOW])] < (i, k):
                gone |= set(range(k, k + WINDOW))
        result[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    return result


def test_equals_the_rule_word_for_word(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "x\x1cy", " "]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 50, 70)]
    rows = []
    for i in range(300):  # invented texts that share passages, some within one text
        words = []
        for _ in range(rng.randrange(0, 6)):
            words += rng.choices(vocabulary, k=rng.randrange(0, 40)) + rng.choice(passages)
        rows.append((i * 7 % 300, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "a " * 5000), (904, "a " * 5000 + "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).withColumn("extra", F.lit(1))
    result = remove_repeated_passages(docs.repartition(7)).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, re.findall("[^\x20\x09-\x0d]+", r.text or "")) for r in result}
    assert found == brute_force(rows)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed and r.extra == 1 for r in result)


def test_empty_table_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(30)))
    rows = remove_repeated_passages(spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]
