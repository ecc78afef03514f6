"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word skipped of a
whole text, hashed to ``2**BITS`` places. Several learners each take a share of
the training texts in their own task; every coordinate has its own learning
rate, and L1 regularisation leaves few non-zero weights, whose average is small
enough to send to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.words import hash_strings, mix, slices, split_words

BITS = 20
TRAINING_TEXTS = 16_000  # labelled texts read at most, half of each class where there are enough
LEARNER_TEXTS = 4_000  # of which each learner gets about so many
PASSES = 4
RATE, DAMPING, L1, L2 = 1.0, 1.0, 7.0, 0.01
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature places of each text, sorted, and where each text's places start."""
    words, starts = split_words(texts, lower=True)
    bare = np.zeros(0, np.uint64)
    if len(words):
        bare = hash_strings(pc.ascii_trim(words.dictionary, characters=PUNCTUATION))[words.indices.to_numpy(zero_copy_only=False)]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    kinds = [(owner, bare)]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        kinds.append((owner[gap:][same], mix(bare[:-gap][same] * np.uint64(2 * gap + 1) + bare[gap:][same])))
    keys = np.concatenate([o.astype(np.uint64) << np.uint64(BITS) | h >> np.uint64(64 - BITS) for o, h in kinds])
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), bounds


def _chance(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class Learner:
    """FTRL-proximal state: one sum of adjusted gradients and one of squared gradients per coordinate; the last is the bias."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, l1 = self.z[at], np.full(self.z[at].shape, L1)
        l1[-1] = 0  # the bias comes last and is not shrunk
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((DAMPING + np.sqrt(self.n[at])) / RATE + L2))

    def learn(self, places: np.ndarray, label: int) -> None:
        at = np.append(places, 1 << BITS)
        weights = self.weights(at)
        slope = float(_chance(weights.sum())) - label
        before = self.n[at]
        self.n[at] = before + slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / RATE * weights


def _learn(table: pa.Table) -> pa.Table:
    texts = []
    labels = table["label"].to_numpy()
    for batch in table.select(["text"]).to_batches():
        for part in slices(batch):
            places, bounds = features(part.column("text"))
            texts += [places[bounds[i] : bounds[i + 1]].astype(np.int32) for i in range(part.num_rows)]
    learner, order = Learner(), np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            learner.learn(texts[i], labels[i])
    weights = learner.weights()
    used = np.flatnonzero(weights)
    return pa.table({"place": used, "weight": weights[used]})


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Non-zero weights ``place, weight`` learned from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``TRAINING_TEXTS`` labelled texts are drawn, by a hash of their id,
    up to half of them of either class. The bias is corrected for that choice.
    Null labels and unlabelled texts are ignored; without labels there are no weights.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("label"))
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    learners = -(-sum(min(n, TRAINING_TEXTS // 2) for n in sizes.values()) // LEARNER_TEXTS) or 1
    drawn = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS // 2)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most TRAINING_TEXTS small rows
    shares = texts.select("text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(learners)).alias("learner")).groupBy("learner")
    weights = shares.applyInArrow(_learn, "place long, weight double").groupBy("place").agg((F.sum("weight") / learners).alias("weight")).toPandas()
    if sizes.get(0) and sizes.get(1):
        shift = np.log(min(sizes[0], TRAINING_TEXTS // 2) / sizes[0]) - np.log(min(sizes[1], TRAINING_TEXTS // 2) / sizes[1])
        weights.loc[weights["place"] == 1 << BITS, "weight"] += shift
    return weights


def score_toxicity(docs: DataFrame, weights: pd.DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, the learned chance (0 to 1) that a text is toxic.

    A column of that name is replaced; others stay. A null or empty text gets
    the chance of a text about which nothing is known.
    """
    dense = np.zeros((1 << BITS) + 1, np.float32)
    dense[weights["place"].to_numpy(np.int64)] = weights["weight"]
    shared = docs.sparkSession.sparkContext.broadcast(dense)  # 4 MB whatever the corpus
    docs = docs.drop("toxicity").withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                places, bounds = features(part.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(shared.value[places], dtype=np.float64)])
                scores = _chance(sums[bounds[1:]] - sums[bounds[:-1]] + float(shared.value[-1]))
                yield pa.record_batch(dict(zip(part.schema.names, part.columns, strict=True)) | {"toxicity": pa.array(scores)})

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*kinds, "toxicity double"]))
