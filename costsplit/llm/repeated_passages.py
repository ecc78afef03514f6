"""Removal of passages that already occur earlier in a corpus.

Every window of ``WINDOW`` consecutive words is hashed (Rabin-Karp). Each task
first settles the windows that its own documents share, so a passage found in a
large part of the corpus reaches the shuffle once per task rather than once per
document. The rest is dealt by the least hash of a few consecutive words inside
the window: equal windows meet, and neighbouring ones mostly travel together.
Repeated windows merge into maximal intervals of words, which are cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.words import mix, slices, window_hashes, word_hashes
from costsplit.llm.work import WorkFolder

WINDOW = 20
ANCHOR = 5  # words whose least hash inside a window decides where it is compared
SLICE_BYTES = 6 << 20
BUCKET_BYTES = 2 << 20  # text behind one group of window hashes
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

ENTRIES = "bucket long, settled boolean, doc_ids binary, hashes binary"


def _by_document(doc_ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, hashes = doc_ids[order], hashes[order]
    bounds = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]]) if len(doc_ids) else np.zeros(0, int)
    return doc_ids[bounds], [h.tobytes() for h in np.split(hashes, bounds[1:])] if len(bounds) else []


def _later(doc_ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of entries by hash and document, and which of them, so ordered, repeat a hash of a smaller document."""
    order = np.lexsort((doc_ids, hashes))
    doc_ids, hashes = doc_ids[order], hashes[order]
    start = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
    smallest = doc_ids[start][np.cumsum(start) - 1] if len(hashes) else doc_ids
    return order, doc_ids > smallest


def _anchors(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least hash of ``ANCHOR`` consecutive words in each window that starts at ``first``."""
    least = np.zeros(len(words), np.uint64)
    for k in range(ANCHOR):
        least[: len(words) - k] = mix(least[: len(words) - k] + words[k:])
    reach, wanted = 1, WINDOW - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least[: len(words) - step] = np.minimum(least[: len(words) - step], least[step:])
        reach += step
    return least[first]


def _gather(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words, starts = word_hashes(part.column("text"))
                hashes, text, within = window_hashes(words, starts, WINDOW)
                anchors = _anchors(words, starts[text] + within)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text].astype(np.int64)
                order, later = _later(ids, hashes)
                ids, hashes, anchors = ids[order], hashes[order], anchors[order]
                first = np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])][: len(ids)]
                for settled in (False, True):
                    rows = first & (later == settled)
                    own, values = ids[rows], hashes[rows]
                    dealt = (own.astype(np.uint64) if settled else mix(anchors[rows])) % np.uint64(buckets)
                    order = np.lexsort((own, dealt))  # runs of one document compress well
                    bounds = np.r_[0, np.flatnonzero(np.diff(dealt[order])) + 1] if len(order) else np.zeros(0, int)
                    groups = np.split(order, bounds[1:]) if len(bounds) else []
                    yield pa.record_batch(
                        {
                            "bucket": pa.array([int(dealt[g[0]]) for g in groups], pa.int64()),
                            "settled": pa.array([settled] * len(groups), pa.bool_()),
                            "doc_ids": pa.array([own[g].tobytes() for g in groups], pa.binary()),
                            "hashes": pa.array([values[g].tobytes() for g in groups], pa.binary()),
                        }
                    )

    return run


def _meet(table: pa.Table) -> pa.Table:
    """The windows of one bucket that start in an earlier document, by document."""
    found = []
    for settled in (False, True):
        rows = table.filter(pa.compute.equal(table["settled"], settled))
        ids = np.frombuffer(b"".join(rows["doc_ids"].to_pylist()), np.int64)
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        if not settled:
            order, later = _later(ids, hashes)
            ids, hashes = ids[order[later]], hashes[order[later]]
        found.append((ids, hashes))
    ids, hashes = _by_document(*(np.concatenate(x) for x in zip(*found, strict=True)))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "earlier": pa.array(hashes, pa.binary())})


def _cut_text(data: bytes, removed: np.ndarray) -> str:
    """The text without the marked words; the white space before a cut stays."""
    space = SPACE[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    keep = np.ones(len(data), bool)
    edges = np.flatnonzero(np.diff(np.r_[False, removed, False]))
    for start, stop in edges.reshape(-1, 2):
        keep[starts[start] : starts[stop] if stop < len(starts) else len(data)] = False
    return np.frombuffer(data, np.uint8)[keep].tobytes().decode(errors="replace")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            words, starts = word_hashes(part.column("text"))
            hashes, text, within = window_hashes(words, starts, WINDOW)
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            texts, removed_words, spans = [], [], []
            for i, earlier in enumerate(part.column("earlier").to_pylist()):
                own = hashes[bounds[i] : bounds[i + 1]]
                repeated = np.ones(len(own), bool)
                repeated[np.unique(own, return_index=True)[1]] = False
                if earlier:
                    repeated |= np.isin(own, np.frombuffer(b"".join(earlier), np.uint64))
                marks = np.zeros(starts[i + 1] - starts[i] + 1, np.int64)
                at = within[bounds[i] : bounds[i + 1]][repeated]
                np.add.at(marks, at, 1)
                np.add.at(marks, at + WINDOW, -1)
                covered = np.cumsum(marks)[:-1] > 0
                removed_words.append(int(covered.sum()))
                value = part.column("text")[i]
                texts.append(_cut_text(value.as_buffer().to_pybytes(), covered) if removed_words[-1] else value.as_py())
                edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
                spans.append([{"start": int(a), "stop": int(b)} for a, b in edges])
            made = {
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(np.diff(starts), pa.int64()),
                "n_removed": pa.array(removed_words, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
            }
            kept = {n: part.column(n) for n in part.schema.names if n != "earlier"}
            yield pa.record_batch(kept | made)


def remove_repeated_passages(docs: DataFrame, work: WorkFolder | None = None) -> DataFrame:
    """``docs`` with each passage of at least ``WINDOW`` words kept only where it starts first.

    The first place is the smallest ``doc_id``, then the earliest word. All
    columns stay; ``text`` loses the repeated words, and ``n_words``,
    ``n_removed`` and ``removed`` (word intervals ``start`` to before ``stop``
    in the given text) are added, replacing columns of those names. Windows are
    judged on the given texts, not on what is left. A null text stays null with
    no words; rows that repeat a ``doc_id`` count as one document. Rows without
    ``doc_id`` lose only what they repeat themselves.
    """
    spark = docs.sparkSession
    work = work or WorkFolder(spark, "repeated-passages")
    docs = docs.drop("n_words", "n_removed", "removed", "earlier").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)
    windows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(_gather(buckets), ENTRIES)
    earlier = work.save(windows.groupBy("bucket").applyInArrow(_meet, "doc_id long, earlier binary"), "earlier")
    earlier = earlier.groupBy("doc_id").agg(F.collect_list("earlier").alias("earlier"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    added = {"n_words": "long", "n_removed": "long", "removed": "array<struct<start:int,stop:int>>"}
    schema = ", ".join(f"`{n}` {t}" for n, t in (kinds | added).items())
    return docs.join(earlier, "doc_id", "left").select(*docs.columns, "earlier").mapInArrow(_cut, schema)
