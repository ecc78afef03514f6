"""Benchmark items contained in documents, by MinHash containment search over size partitions.

An item is contained in a document when at least 0.75 of its distinct five-word
shingles occur there, however long the document. Items are partitioned by size
(powers of two). Within a partition each item is indexed by its ``k`` smallest
shingle hashes, with ``k`` just large enough for the largest item of the
partition that a contained item cannot miss all of them. Documents are probed
with all their shingles, so short items are found inside long texts, and each
candidate is confirmed on the full sets. An item with fewer than five words is
one shingle of its own width, and documents are probed with windows of that
width too. Only the items are sent to the tasks, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.words import shingle_sets, slices, split_words

WIDTH = 5  # words of a shingle
CONTAINED = 75  # per cent of an item's shingles
BLOCK_SHINGLES = 1_000_000  # item shingles held by a task at once (8 MB)
FILTER_BITS = 20


@dataclass
class Item:
    """A benchmark item: the width of its shingles in words, and their sorted hashes."""

    item_id: int
    width: int
    shingles: np.ndarray


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            widths = np.minimum(np.diff(split_words(part.column("text"))[1]), WIDTH)
            for width in np.unique(widths[widths > 0]):
                chosen = part.filter(pa.array(widths == width))
                values, starts = shingle_sets(chosen.column("text"), int(width))
                sets = [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.record_batch({"item_id": chosen.column("item_id"), "width": np.full(len(sets), width, np.int32), "shingles": pa.array(sets, pa.binary())})


def item_blocks(items: DataFrame) -> Iterator[list[Item]]:
    """The items with their shingles, in blocks of about ``BLOCK_SHINGLES``. Items without words are left out."""
    chosen = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    block, held = [], 0
    for row in chosen.mapInArrow(_item_sets, "item_id long, width int, shingles binary").toLocalIterator():
        item = Item(row.item_id, row.width, np.frombuffer(row.shingles, np.uint64))
        if block and held + len(item.shingles) > BLOCK_SHINGLES:
            yield block
            block, held = [], 0
        block.append(item)
        held += len(item.shingles)
    if block:
        yield block


def sketch_size(n_shingles: int) -> int:
    """Sketch length of an item's size partition: one more than its largest item may miss."""
    largest = (1 << n_shingles.bit_length()) - 1
    return min(n_shingles, largest * (100 - CONTAINED) // 100 + 1)


class _Index:
    """The sketches of items with shingles of one width, as sorted hashes with their items."""

    def __init__(self, items: list[Item]):
        self.items = items
        sketches = [item.shingles[: sketch_size(len(item.shingles))] for item in items]
        hashes = np.concatenate(sketches)
        owners = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        self.passing = np.zeros(1 << FILTER_BITS, bool)
        self.passing[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, Item, int]]:
        """``(text, item, shared shingles)`` for every contained item."""
        values, starts = shingle_sets(texts, self.items[0].width)
        at = np.flatnonzero(self.passing[values >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, values[at], side="left")
        high = np.searchsorted(self.hashes, values[at], side="right")
        texts_of = np.searchsorted(starts, at, side="right") - 1
        pairs = {(int(t), int(o)) for t, a, b in zip(texts_of, low, high, strict=True) if a < b for o in self.owners[a:b]}
        for text, number in sorted(pairs):
            item = self.items[number]
            own = values[starts[text] : starts[text + 1]]
            shared = int((own[np.minimum(np.searchsorted(own, item.shingles), len(own) - 1)] == item.shingles).sum())
            if 100 * shared >= CONTAINED * len(item.shingles):
                yield text, item, shared


def _indexes(items: list[Item]) -> list[_Index]:
    return [_Index([item for item in items if item.width == width]) for width in sorted({item.width for item in items})]


def _report(items: list[Item]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexes(items)
        for batch in batches:
            for part in slices(batch):
                found = [match for index in indexes for match in index.matches(part.column("text"))]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                        "item_id": pa.array([f[1].item_id for f in found], pa.int64()),
                        "item_shingles": pa.array([len(f[1].shingles) for f in found], pa.int64()),
                        "shared_shingles": pa.array([f[2] for f in found], pa.int64()),
                    }
                )

    return run


def _clean(items: list[Item]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexes(items)
        for batch in batches:
            for part in slices(batch):
                keep = np.ones(part.num_rows, bool)
                for index in indexes:
                    keep[[text for text, _, _ in index.matches(part.column("text"))]] = False
                yield part.filter(pa.array(keep))

    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, item_shingles, shared_shingles`` for every item of ``items(item_id, text)`` contained in a document.

    Words are lower-cased (A-Z). An item with fewer than five words is
    contained where its words follow one another anywhere in a document. Items
    or documents that are null or have no words match nothing. Repeated rows are
    reported as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, item_shingles long, shared_shingles long"
    found = spark.createDataFrame([], schema)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for block in item_blocks(items):
        found = found.union(texts.mapInArrow(_report(block), schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text contains none of the items (see ``benchmark_leaks``)."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    for block in item_blocks(items):
        docs = docs.mapInArrow(_clean(block), docs.schema)
    return docs
