"""Which tokens of two tokenizers cover the same text, and how often each pair ends together in a corpus.

One tokenizer is a byte-level BPE read by ``tokenizers``, the other a
``sentencepiece`` model that sets a space before each text. The spans that the
libraries report cut the text coarsely. Where a character is split among
tokens, its spans say nothing, and the tokens' own bytes give their ends.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.byte_pairs import byte_letters, token_bytes
from costsplit.llm.chunks import cut_texts, gather, replace_column
from costsplit.llm.work import WorkFolder

SPACE = "▁"  # stands for a space in a sentencepiece vocabulary
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>"
BLOCK = 8192  # chunks that are tokenized at once
SLICE_BYTES = 4 << 20  # text whose distinct chunks are found together
STRENGTH = "n_links long, n_best long, count_sum long"


def _joined(values: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Each row of strings as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), values), separator)


class Vocabulary:
    """The bytes that each token of a tokenizer stands for."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
        self.sizes = np.diff(self.starts)

    def spells(self, chunks: pa.Array, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each chunk's tokens, whose rows start at ``starts``, join to exactly its text."""
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[: len(chunks) + 1]
        text = np.frombuffer(chunks.buffers()[2], np.uint8)
        same = np.diff(np.concatenate([[0], np.cumsum(self.sizes[ids])])[starts]) == np.diff(offsets)
        rows = np.flatnonzero(same)
        wanted, ends = gather(text, offsets, rows)
        spelled, _ = gather(self.data, self.starts, gather(ids, starts, rows)[0])
        wrong = np.searchsorted(ends, np.flatnonzero(wanted != spelled), side="right") - 1
        same[rows[wrong]] = False
        return same


class Aligner:
    """Two tokenizers, applied to chunks of text that both treat independently."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters, names = byte_letters(), self.first.get_vocab(with_added_tokens=True)
        entries = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            entries[i] = token_bytes(token, letters)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of the sentencepiece model crosses a space between words")
        self.first_words = Vocabulary(entries)
        self.second_words = Vocabulary(
            [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        )
        self.pieces = len(pieces)

    def _tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both tokenizers all ids, each text's number of ids, and the first and last character of each token."""
        found = self.first.encode_batch(texts, add_special_tokens=False)
        sides = [([e.ids for e in found], [e.offsets for e in found])]
        found = self.second.encode([t[1:] for t in texts], return_type="offset_mapping", num_threads=1)
        sides.append(([f["ids"] for f in found], [f["offsets"] for f in found]))
        flat = itertools.chain.from_iterable
        return [
            (np.fromiter(flat(ids), np.int64), np.array([len(i) for i in ids]), np.fromiter(flat(flat(spans)), np.int64)) for ids, spans in sides
        ]

    def _ends(self, chunks: pa.Array) -> tuple[np.ndarray, ...]:
        """For both tokenizers all ids, where each chunk's start, and the byte of the joined chunks at which each token ends."""
        texts = chunks.to_pylist()
        parts = [self._tokens(texts[i : i + BLOCK]) for i in range(0, len(texts), BLOCK)]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        base = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        out = []
        for side, shift, words in ((0, 0, self.first_words), (1, 1, self.second_words)):
            ids, counts, spans = (np.concatenate([part[side][k] for part in parts]) if parts else np.zeros(0, np.int64) for k in range(3))
            starts = np.concatenate([[0], np.cumsum(counts)])
            spans += shift  # the model sets the chunk's first space itself, so its spans start after it
            first = starts[:-1][np.diff(starts) > 0]
            spans[2 * first] = 0
            spans += np.repeat(np.repeat(base[:-1], np.diff(starts)), 2)
            begin, end = byte_at[spans[::2]], byte_at[spans[1::2]]
            # A span that is longer or shorter than its token belongs to a character split among tokens.
            sizes = words.sizes[ids]
            split = end - begin != sizes
            so_far = np.concatenate([[0], np.cumsum(sizes)])
            by_bytes = so_far[1:] + np.repeat(byte_at[base[:-1]] - so_far[starts[:-1]], np.diff(starts))
            out += [ids, starts, np.where(split, by_bytes, end)]
        return tuple(out)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for each text."""
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        chunks, text_starts = cut_texts(pc.binary_join_element_wise(empty, filled, space))
        codes, distinct = chunks.indices.to_numpy(zero_copy_only=False), chunks.dictionary
        a, a_starts, a_ends, b, b_starts, b_ends = self._ends(distinct)
        sound = self.first_words.spells(distinct, a, a_starts) & self.second_words.spells(distinct, b, b_starts)
        of_a, of_b = (np.repeat(np.arange(len(distinct)), np.diff(starts)) for starts in (a_starts, b_starts))
        # Only sound chunks have token ends that mean something.
        use_a, use_b = np.flatnonzero(sound[of_a]), np.flatnonzero(sound[of_b])
        _, last_a, last_b = np.intersect1d(a_ends[use_a], b_ends[use_b], assume_unique=True, return_indices=True)
        last_a, last_b = use_a[last_a], use_b[last_b]
        sides = []
        for ids, used, last in ((a, use_a, last_a), (b, use_b, last_b)):
            starts = np.concatenate([[0], np.searchsorted(used, last) + 1])
            sides.append(_joined(pa.array(ids[used]).cast(pa.string()), starts, ","))
        link_starts = np.searchsorted(of_a[last_a], np.arange(len(distinct) + 1))
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), link_starts, ";")

        whole = pc.not_equal(filled, "").to_numpy(zero_copy_only=False)
        text_of = np.repeat(np.arange(len(whole)), np.diff(text_starts))
        whole &= np.bincount(text_of[~sound[codes]], minlength=len(whole)) == 0
        codes, text_of = codes[whole[text_of]], text_of[whole[text_of]]
        starts = np.searchsorted(text_of, np.arange(len(whole) + 1))
        links, ends = gather(a[last_a] * self.pieces + b[last_b], link_starts, codes)

        def total(counts: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(counts[codes])])[starts]), pa.int64())

        return [
            total(np.diff(a_starts)),
            total(np.diff(b_starts)),
            pa.array(np.diff(ends[starts]), pa.int64()),
            _joined(groups.take(pa.array(codes)), starts, ";"),
            pa.ListArray.from_arrays(ends[starts].astype(np.int32), pa.array(links, pa.int64())),
        ]


@functools.lru_cache(maxsize=1)
def load(definition: str, model: bytes) -> Aligner:
    """Both tokenizers, built once in each worker process."""
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, byte_level_file: str, sentencepiece_file: str) -> DataFrame:
    """``docs`` with its texts' tokens aligned; ``text`` is replaced by these columns.

    - ``n_a``, ``n_b``: tokens by the byte-level and by the sentencepiece tokenizer
    - ``groups``: the shortest runs of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``; ``n_groups`` counts them
    - ``links``: for each group the two tokens that end it, as ``a * pieces + b``, with the sentencepiece model's number of pieces

    Texts that are null, empty or changed by either tokenizer have no tokens:
    zeros, an empty string and an empty list. Columns of ``docs`` with these
    names are replaced.
    """
    with open(byte_level_file, encoding="utf-8") as first, open(sentencepiece_file, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    return replace_column(docs, "text", ALIGNED, lambda texts: load(*files.value).align(texts), SLICE_BYTES)


def pieces_in(sentencepiece_file: str) -> int:
    """The number of pieces of a sentencepiece model."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=sentencepiece_file).get_piece_size()


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, count``: how often each pair of tokens ends together in the whole corpus.

    Of two tokens that end together, the shorter is the end of the longer. So
    the vocabularies allow only about as many pairs as they have bytes in all,
    some 500,000 for usual ones, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            some = pc.value_counts(batch.column("links").flatten())
            both = np.concatenate([links, some.field("values").to_numpy(zero_copy_only=False)])
            counts = np.concatenate([counts, some.field("counts").to_numpy(zero_copy_only=False)])
            order = np.argsort(both, kind="stable")
            both, counts = both[order], counts[order]
            firsts = np.flatnonzero(np.concatenate([np.full(min(len(both), 1), True), both[1:] != both[:-1]]))
            links, counts = both[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts
        yield pa.record_batch({"link": links, "count": counts})

    partial = aligned.select("links").mapInArrow(run, "link long, count long")
    return partial.groupBy("link").agg(F.sum("count").alias("count"))


def with_link_strength(aligned: DataFrame, pieces: int, work: WorkFolder) -> DataFrame:
    """Adds how strong each text's links are, counted over all of ``aligned``; ``links`` is dropped.

    - ``n_links``: its links
    - ``n_best``: links whose pair is the most frequent one of its sentencepiece token, ties included
    - ``count_sum``: the pairs' counts, added up over the links

    ``aligned`` is written to ``work`` once and read for counting and for
    summing up. The counts are sent to the tasks; see ``count_links`` for their size.
    """
    aligned = work.save(aligned, "aligned")
    counted = count_links(aligned).toArrow()
    links, counts = counted["link"].to_numpy(), counted["count"].to_numpy()
    order = np.argsort(links)
    links, counts = links[order], counts[order]
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, links % pieces, counts)
    table = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == highest[links % pieces]))

    def make(rows: pa.Array) -> list[pa.Array]:
        links, counts, best = table.value
        starts = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
        at = np.searchsorted(links, rows.flatten().to_numpy(zero_copy_only=False))
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[starts]) for values in (best, counts)]
        return [pa.array(x, pa.int64()) for x in (np.diff(starts), *sums)]

    return replace_column(aligned, "links", STRENGTH, make)
