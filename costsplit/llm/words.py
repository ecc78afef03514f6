"""Words of whole texts as hashed columns, for code that runs inside Spark tasks.

A word is a run of characters other than space and ``\\x09``-``\\x0D``. Texts are
split and dictionary-encoded by Arrow, and only distinct words are hashed, so a
task never holds one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

HASH_KEY = "0123456789abcdef"
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch whose texts hold about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts).

    ``lower`` folds A-Z only. A null text has no words.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(filled)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    full = pc.not_equal(pc.binary_length(words), 0)  # white space at either end leaves an empty string
    if not pc.all(full, min_count=0).as_py():
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        words, ends = words.filter(full), kept[ends]
    words = words.dictionary_encode()
    if lower:  # a few distinct words instead of whole texts; entries that become equal stay apart but hash alike
        words = pa.DictionaryArray.from_arrays(words.indices, pc.ascii_lower(words.dictionary))
    return words, ends


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    return pd.util.hash_array(values.cast(pa.large_binary()).to_numpy(zero_copy_only=False), hash_key=HASH_KEY, categorize=False)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and where each text's words start."""
    words, ends = split_words(texts, lower)
    if not len(words):
        return np.zeros(0, np.uint64), ends
    return hash_strings(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)], ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of hashed ``width``-word shingles, sorted, and where each set starts.

    Words are lower-cased (A-Z). A text with fewer words has its whole sequence
    as its only shingle; one without words has an empty set.
    """
    words, ends = word_hashes(texts, lower=True)
    counts = np.diff(ends)
    n = len(words)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        rolled[: n - k] = mix(rolled[: n - k] + words[k:])
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = np.uint64(counts[i])
        for w in words[ends[i] : ends[i + 1]]:
            short = mix(np.array([short]) + w)[0]
        rolled[ends[i]] = short
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.repeat(ends[:-1], per_text)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    values = rolled[first + within]
    starts = np.concatenate([[0], np.cumsum(per_text)])
    for i in range(len(counts)):
        values[starts[i] : starts[i + 1]].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(counts)))])


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``width`` consecutive words of one text.

    Returns the hashes with the text and the first word (counted within the
    text) of each window. Powers and sums wrap at 64 bits; the base is odd, so
    dividing by its powers is exact.
    """
    counts = np.maximum(np.diff(starts) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(starts[:-1], counts) + within
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(len(words), base, np.uint64))
        down = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
        return mix((sums[first + width] - sums[first]) * down[first]), text, within
