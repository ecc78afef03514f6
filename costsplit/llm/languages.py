"""Language identification with segmentation-marginalised unigrams.

Every language has its own probabilities over the pieces of one fixed public
vocabulary. A word's probability is the sum over all its segmentations into
pieces, by the forward algorithm; a text's is the product over its words. The
probabilities are fitted by expectation maximisation on the word counts of
labelled texts: Spark counts words and sums expected pieces, so only a table of
vocabulary size times languages returns to the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.words import slices, split_words

TRAINING_TEXTS = 1500  # labelled texts per language, about; the fit needs no more
ROUNDS = 3
SPAN = 32  # characters segmented together; longer words are scored in parts of this length
LONGEST_PIECE = 12
UNKNOWN = 1e-7  # a character that the vocabulary lacks
SMOOTHING = 0.5  # expected counts added to each piece
START = "▁"  # marks the start of a word in the vocabulary
BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 8 << 20
UNDETERMINED = "und"


def read_pieces(vocabulary: str | None = None) -> list[str]:
    """The text pieces of a sentencepiece model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    import sentencepiece

    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p for p in pieces if len(p) <= LONGEST_PIECE]


def _codes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts], np.int64)
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width), lengths


class Lattice:
    """All segmentations of many short strings into vocabulary pieces."""

    def __init__(self, pieces: list[str]):
        codes, lengths = _codes(pieces, LONGEST_PIECE)
        keys = np.zeros(len(pieces), np.uint64)
        for i in range(LONGEST_PIECE):
            keys = np.where(i < lengths, keys * BASE + codes[:, i] + np.uint64(1), keys)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.passing = np.zeros(1 << 20, bool)
        self.passing[self.keys >> np.uint64(44)] = True
        self.unknown = len(pieces)

    def edges(self, strings: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Lengths, and for every end and start position the strings (by number) and pieces that fit between."""
        codes, lengths = _codes(strings, SPAN + 1)
        edges = []
        for end in range(1, int(lengths.max(initial=0)) + 1):
            rows = np.flatnonzero(lengths >= end)
            key, power = np.zeros(len(rows), np.uint64), np.uint64(1)
            for start in range(end - 1, max(-1, end - 1 - LONGEST_PIECE), -1):
                key = key + (codes[rows, start] + np.uint64(1)) * power
                with np.errstate(over="ignore"):
                    power = power * BASE
                some = np.flatnonzero(self.passing[key >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, key[some]), len(self.keys) - 1)
                same = self.keys[at] == key[some]
                found, piece = rows[some[same]], self.order[at[same]]
                if start == end - 1:
                    lacking = np.ones(len(rows), bool)
                    lacking[some[same]] = False
                    found = np.concatenate([found, rows[lacking]])
                    piece = np.concatenate([piece, np.full(int(lacking.sum()), self.unknown)])
                if len(found):
                    edges.append((end, start, found, piece))
        return lengths, edges


def forward(lengths: np.ndarray, edges: list, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix probabilities ``[string, position, language]`` and whole-string probabilities."""
    total = np.zeros((len(lengths), SPAN + 2, chances.shape[1]))
    total[:, 0] = 1
    for end, start, rows, pieces in edges:
        total[rows, end] += total[rows, start] * chances[pieces]
    return total, total[np.arange(len(lengths)), lengths]


def expected_pieces(lengths: np.ndarray, edges: list, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected number of each piece under all segmentations of strings seen ``counts`` times, for one language."""
    before, whole = forward(lengths, edges, chances[:, None])
    after = np.zeros((len(lengths), SPAN + 2))
    after[np.arange(len(lengths)), lengths] = counts / whole[:, 0]
    expected = np.zeros(len(chances))
    for end, start, rows, pieces in reversed(edges):
        step = chances[pieces] * after[rows, end]
        expected += np.bincount(pieces, before[rows, start, 0] * step, len(chances))
        after[rows, start] += step
    return expected


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with their start mark, cut into spans, and the word that each span belongs to."""
    spans, owners = [], []
    for i, word in enumerate(words):
        marked = START + word
        for k in range(0, len(marked), SPAN):
            spans.append(marked[k : k + SPAN])
            owners.append(i)
    return spans, np.array(owners, np.int64)


@dataclass
class LanguageModel:
    """Languages and, per piece (and one unknown character), the probability in each."""

    pieces: list[str]
    languages: list[str]
    chances: np.ndarray

    def __post_init__(self):
        self._lattice = None

    def __getstate__(self):
        return {**self.__dict__, "_lattice": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        self._lattice = self._lattice or Lattice(self.pieces)
        scores = np.zeros((len(words), len(self.languages)))
        for i in range(0, len(words), 20_000):
            spans, owners = _parts(words[i : i + 20_000])
            _, whole = forward(*self._lattice.edges(spans), self.chances)
            np.add.at(scores, i + owners, np.log(whole))
        return scores

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text with its posterior probability under equal priors."""
        words, starts = split_words(texts)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        scores = self.word_scores(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(scores, axis=0)])
        totals = sums[starts[1:]] - sums[starts[:-1]]
        chances = np.exp(totals - totals.max(axis=1, initial=-np.inf, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, letters, strict=True)]
        return names, np.where(letters, chances.max(axis=1), 0.0)


def _expect(pieces: list[str], languages: list[str], chances: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        sums = np.zeros_like(chances)
        for batch in batches:
            names, counts = np.array(batch.column("lang").to_pylist()), batch.column("count").to_numpy()
            for k, language in enumerate(languages):
                rows = np.flatnonzero(names == language)
                for i in range(0, len(rows), 20_000):
                    spans, owners = _parts(batch.column("word").take(pa.array(rows[i : i + 20_000])).to_pylist())
                    sums[:, k] += expected_pieces(*lattice.edges(spans), chances[:, k], counts[rows[i : i + 20_000]][owners])
        piece, language = np.nonzero(sums[:-1])
        yield pa.record_batch({"piece": pa.array(piece, pa.int32()), "language": pa.array(language, pa.int32()), "expected": sums[piece, language]})

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, starts = split_words(part.column("text"))
            lang = part.column("lang").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(starts))))
            table = pa.table({"lang": lang, "word": words.cast(pa.large_string()).cast(pa.string())})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "count"]).to_batches()


def fit_languages(labelled: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Fit piece probabilities on ``labelled(text, lang)``; rows without text or language are ignored.

    About ``TRAINING_TEXTS`` whole texts of each language are used, drawn at
    random with a fixed seed. The number of languages must be small; they come
    from the labels.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = read_pieces(vocabulary)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = UNKNOWN
    if not languages:
        return LanguageModel(pieces, languages, chances)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, TRAINING_TEXTS / sizes[name]))])
    chosen = labelled.where(F.rand(7) < shares[F.col("lang")])
    counts = chosen.mapInArrow(_count_words, "lang string, word string, count long")
    counts = counts.groupBy("lang", "word").agg(F.sum("count").alias("count")).persist()
    for _ in range(ROUNDS):
        parts = counts.mapInArrow(_expect(pieces, languages, chances), "piece int, language int, expected double")
        sums = parts.groupBy("piece", "language").agg(F.sum("expected").alias("expected")).toPandas()
        chances = np.full((len(pieces) + 1, len(languages)), SMOOTHING)
        chances[sums["piece"], sums["language"]] += sums["expected"]
        chances /= chances[:-1].sum(axis=0)
        chances[-1] = UNKNOWN
    counts.unpersist()
    return LanguageModel(pieces, languages, chances)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from whole texts only.

    Columns of these names are replaced; all others stay. A text that is null or
    has no letter gets ``und`` and 0. Without any learned language every text does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary and the number of languages
    docs = docs.drop("lang_pred", "lang_score").withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                if shared.value.languages:
                    names, scores = shared.value.identify(part.column("text"))
                else:
                    names, scores = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                yield pa.record_batch(dict(zip(part.schema.names, part.columns, strict=True)) | {"lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(scores)})

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*kinds, "lang_pred string", "lang_score double"]))
