"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Texts are split into words by the tokenizer's own rule. The symbols of many
words lie in one flat array; each round finds every word's pair with the lowest
rank and merges all its occurrences at once. A pair's rank comes from a binary
search over the sorted keys of all merges.
"""

from __future__ import annotations

import functools
import itertools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from costsplit.llm.chunks import blocks, cut_texts, gather, replace_column

SLICE_BYTES = 4 << 20  # text whose distinct words are merged together
DECODED_TOGETHER = 1 << 20  # tokens
NONE = np.iinfo(np.int32).max  # the rank of a pair that never merges


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(token: str, letters: dict[str, int]) -> bytes:
    """The bytes that a vocabulary entry stands for; special tokens are ordinary text."""
    return bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()


class BytePairs:
    """A byte-level BPE tokenizer, read from the JSON of a tokenizer file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        described = json.loads(definition)
        model, splitter = described["model"], described["pre_tokenizer"] or {}
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in described["added_tokens"])
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or described["normalizer"] or not plain:
            raise ValueError("not a byte-level BPE tokenizer without normaliser, prefix space and stripping tokens")
        self.split_words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = byte_letters()
        self.byte_of = np.zeros(max(map(ord, letters)) + 1, np.uint8)
        self.byte_of[[ord(c) for c in letters]] = list(letters.values())
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbol[byte] = vocabulary[letter]
        self.size = max(*vocabulary.values(), *self.special.values(), 0) + 1
        entries = [b""] * self.size
        for token, i in (vocabulary | self.special).items():
            entries[i] = token_bytes(token, letters)
        self.entries = np.frombuffer(b"".join(entries), np.uint8)
        self.entry_starts = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.keys, self.key_ranks = np.unique(keys, return_index=True)

    def _ranks(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of the pairs that start at the given positions."""
        ranks = np.full(len(at), NONE, np.int32)
        inside = np.flatnonzero(at + 1 < len(symbols))
        inside = inside[words[at[inside]] == words[at[inside] + 1]]
        if len(inside) and len(self.keys):
            wanted = symbols[at[inside]] * self.size + symbols[at[inside] + 1]
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            ranks[inside] = np.where(self.keys[found] == wanted, self.key_ranks[found], NONE)
        return ranks

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words: ``symbols`` of all words in order and the word of each, after all merges."""
        ranks = self._ranks(symbols, words, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(words))))
            open_ = lowest != NONE
            if not open_.all():
                done.append((symbols[~open_], words[~open_]))
                symbols, words, ranks, lowest = symbols[open_], words[open_], ranks[open_], lowest[open_]
                if not len(symbols):
                    break
            hit = ranks == lowest
            # Where a symbol repeats, as in "aaaa", pairs overlap: every second one merges.
            place = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), place, 0))
            at = np.flatnonzero(hit & ((place - first) % 2 == 0))
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, words, ranks = symbols[keep], words[keep], ranks[keep]
            at -= np.arange(len(at))
            near = np.zeros(len(symbols), bool)
            near[at] = near[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(near)
            ranks[changed] = self._ranks(symbols, words, changed)
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in order, and where each text's ids start."""
        chunks, chunk_starts = cut_texts(texts)
        numbers: dict[str, int] = {}
        words_of, sizes = [], []
        for chunk in chunks.dictionary.to_pylist():
            before = len(words_of)
            for part in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
                for word in [part] if part in self.special else [w for w, _ in self.split_words(part)]:
                    words_of.append(numbers.setdefault(word, len(numbers)))
            sizes.append(len(words_of) - before)
        plain = ["" if w in self.special else w for w in numbers]
        letters = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
        symbols, words = self.merge(self.symbol[self.byte_of[letters]], np.repeat(np.arange(len(plain)), [len(w) for w in plain]))
        marks = [(i, self.special[w]) for i, w in enumerate(numbers) if w in self.special]
        if marks:
            owners, ids = np.array(marks).T
            words, symbols = np.append(words, owners), np.append(symbols, ids)
            order = np.argsort(words, kind="stable")
            symbols, words = symbols[order], words[order]
        word_starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=len(plain)))]).astype(np.int64)
        of_chunks, starts = gather(symbols, word_starts, np.array(words_of, np.int64))
        starts = starts[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        ids, starts = gather(of_chunks, starts, chunks.indices.to_numpy(zero_copy_only=False))
        return ids, starts[chunk_starts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text of each row of ids; ids outside the vocabulary are left out, broken characters become U+FFFD."""
        texts = []
        for first, last in blocks(starts, DECODED_TOGETHER):
            some = ids[starts[first] : starts[last]]
            known = (some >= 0) & (some < self.size)
            counts = np.concatenate([[0], np.cumsum(known)])[starts[first : last + 1] - starts[first]]
            data, ends = gather(self.entries, self.entry_starts, some[known])
            data = data.tobytes()
            texts += [data[a:b].decode("utf-8", "replace") for a, b in itertools.pairwise(ends[counts].tolist())]
        return texts


@functools.lru_cache(maxsize=2)
def load(definition: str) -> BytePairs:
    """The tokenizer, built once in each worker process."""
    return BytePairs(definition)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``, its tokens by the tokenizer file at ``path`` (array of int).

    A null or empty text has no tokens. Strings of special tokens inside a text
    become those tokens, as in the tokenizer itself. The file is read here and
    sent to the tasks, so only the machine that starts the job needs it.
    """
    definition = _shared(docs, path)

    def make(texts: pa.Array) -> list[pa.Array]:
        ids, starts = load(definition.value).encode(texts)
        return [pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids.astype(np.int32)))]

    return replace_column(docs, "text", "ids array<int>", make, SLICE_BYTES)


def decode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` turned back into ``text``; null or no ids give an empty text."""
    definition = _shared(docs, path)

    def make(rows: pa.Array) -> list[pa.Array]:
        sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        return [pa.array(load(definition.value).decode(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])), pa.string())]

    return replace_column(docs, "ids", "text string", make)


def _shared(docs: DataFrame, path: str) -> Broadcast[str]:
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
