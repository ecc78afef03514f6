"""Byte-pair ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costsplit.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from costsplit.llm.jobs import tokenized_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(n=3000):
    rng = random.Random(2)
    parts = ["a", "b", "the", "ing", " ", " ", " ", "  ", "\n", "\t", "é", "中国", "\U0001f600", "'s", "1", "23", "!", "--",
             "<|endoftext|>", " ", "　", "\xa0", "“", "«", "A", "aaaa", "՘", "\x00", "\x85", "​", "▁"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 60))) for _ in range(n)]
    return [None, "", " ", "  ", "a" * 3000, " " * 5000, "".join(rng.choice("etaoin") for _ in range(20_000)), *texts, "same text", "same text"]


def test_ids_and_texts_equal_the_library():
    with open(PATH, encoding="utf-8") as file:
        mine = BytePairs(file.read())
    library, texts = Tokenizer.from_file(PATH), made_up_texts()
    ids, starts = mine.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])] == expected
    assert mine.decode(ids, starts) == [t or "" for t in texts]
    broken = [[ids[-1], 10**6, -1], [*library.encode("é\U0001f600", add_special_tokens=False).ids[1:-1]], []]
    lengths = np.concatenate([[0], np.cumsum([len(b) for b in broken])])
    known = [[i for i in b if 0 <= i < mine.size] for b in broken]
    assert mine.decode(np.array(sum(broken, [])), lengths) == [library.decode(b, skip_special_tokens=False) for b in known]


def test_columns_keep_every_row(spark):
    texts = made_up_texts(50)
    rows = spark.createDataFrame([(i, t, "replaced") for i, t in enumerate(texts)], "number long, text string, ids string").repartition(5)
    found = decode_texts(encode_texts(rows, PATH), PATH)
    assert {r.number: r.text for r in found.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(rows.limit(0), PATH).count() == 0
    assert decode_texts(spark.createDataFrame([(None,), ([],)], "ids array<int>"), PATH).collect() == [("",), ("",)]


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        BytePairs(file.read())


def test_documents_decode_to_themselves(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    found = tokenized_documents(spark, odd)
    assert found.exceptAll(found.join(documents.withColumnRenamed("doc_id", "d"), F.col("sha") == F.col("decoded_sha256"), "left_semi")).count() == 0
    assert found.select("doc_id").exceptAll(documents.select("doc_id")).count() == 0 == documents.select("doc_id").exceptAll(found.select("doc_id")).count()
