"""Near-duplicate documents by an LSH forest with exact confirmation.

Documents are sets of five-word shingles. Equal sets are folded into one
representative first, so thousands of exact copies cost one comparison. Each
representative gets MinHash values, dealt to several trees; every tree is one
sorted order of MinHash strings. Neighbours in an order that share at least
``MIN_PREFIX`` leading values are candidates, nearest first: where the order is
sparse that takes in everything with the shortest accepted prefix, and where it
is dense the neighbours within reach share longer ones, so the depth adapts to
the region. Candidates whose signatures roughly agree join loose clusters,
which are then settled on the full shingle sets of the whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsplit.llm.components import connected_components
from costsplit.llm.words import shingle_sets, slices
from costsplit.llm.work import WorkFolder

TREES = 16
DEPTH = 6
MIN_PREFIX = 3
REACH = 512  # neighbours looked at to each side in one order; the clusters are settled exactly afterwards
LOOSE = 0.55  # agreement of signatures; links have 0.75, about 4.5 standard deviations above
FILTER_BITS = 1 << 26
BLOCK = 1024  # members compared at once; larger clusters are compared by pairs of blocks


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    draw = rng.integers(0, 1 << 32, (2, TREES * DEPTH), dtype=np.uint64).astype(np.uint32)
    return (draw[0] | np.uint32(1))[:, None], draw[1][:, None]


def _signature(shingles: np.ndarray, times: np.ndarray, plus: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, taken in pieces so that long texts stay small in memory."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(times), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(best, (low[None, i : i + 1024] * times + plus).min(axis=1), out=best)
    return best


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times, plus = _multipliers()
    for batch in batches:
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"))
            sets = [values[starts[i] : starts[i + 1]] for i in range(part.num_rows)]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(np.diff(starts), pa.int64()),
                    "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "signature": pa.array([_signature(s, times, plus).astype(">u4").tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )


def _bytes_matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per representative and tree: its sort key, and one byte of every MinHash value for a rough comparison."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = _bytes_matrix(batch.column("signature"), 4 * TREES * DEPTH)
        rough = pa.array([r.tobytes() for r in signatures[:, 3::4]], pa.binary())
        for tree in range(TREES):
            keys = signatures[:, 4 * DEPTH * tree : 4 * DEPTH * (tree + 1)]
            yield pa.record_batch(
                {
                    "tree": pa.array(np.full(batch.num_rows, tree), pa.int32()),
                    "key": pa.array([k.tobytes() for k in keys], pa.binary()),
                    "doc_id": batch.column("doc_id"),
                    "rough": rough,
                }
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose links between neighbours of a sorted order, without those that earlier links already imply."""
    held: pa.Table | None = None
    for batch in batches:
        carried = held.num_rows if held is not None else 0
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([held, table]) if held is not None else table).combine_chunks()
        if not table.num_rows:
            continue
        ids = table["doc_id"].to_numpy()
        rough = _bytes_matrix(table["rough"], TREES * DEPTH)
        prefix = _bytes_matrix(table["key"], 4 * DEPTH)[:, : 4 * MIN_PREFIX].copy().view(f"S{4 * MIN_PREFIX}").ravel()
        region = np.cumsum(np.r_[True, (prefix[1:] != prefix[:-1]) | (np.diff(table["tree"].to_numpy()) != 0)])
        joined = np.arange(len(ids))
        left, step = np.arange(len(ids) - 1), 0
        found: list[np.ndarray] = []
        while len(left) and step < REACH:
            step += 1
            left = left[left + step < len(ids)]
            left = left[region[left] == region[left + step]]
            i = left[(joined[left] != joined[left + step]) & (left + step >= carried)]
            if not len(i):
                continue
            i = i[(rough[i] == rough[i + step]).mean(axis=1) >= LOOSE]
            if len(i):
                found.append(np.stack([ids[i], ids[i + step]]))
                ends = np.stack([joined[i], joined[i + step]])
                np.minimum.at(joined, ends.max(axis=0), ends.min(axis=0))
                while (joined[joined] != joined).any():
                    joined = joined[joined]
        held = table.slice(max(0, table.num_rows - REACH))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """For every set the position of the first set reachable through links of 0.75 or more, by exact intersection sizes."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, value, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[value] > 1  # a shingle of one set adds to no intersection
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // n)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        i, j = np.searchsorted(value, [low, low + width])
        present = np.zeros((n, width), np.float32)
        present[owner[i:j], value[i:j] - low] = 1
        common += present @ present.T
    links = 100 * common.astype(np.int64)
    links = links >= 75 * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            edge = np.zeros(n, bool)
            edge[i] = True
            while edge.any():
                first[edge] = i
                edge = links[edge].any(axis=0) & (first < 0)
    return first


def _settle(table: pa.Table) -> pa.Table:
    """Exact links inside each cluster part of the table: every member beside the smallest member it reaches."""
    table = table.sort_by([("cluster", "ascending"), ("pair", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    ids = table["doc_id"].to_numpy()
    groups = np.stack([table["cluster"].to_numpy(), table["pair"].to_numpy()])
    bounds = np.r_[0, np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1, len(ids)]
    sets: list[np.ndarray] = []
    for batch in table.select(["text"]).to_batches():
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"))
            sets += [values[starts[i] : starts[i + 1]] for i in range(part.num_rows)]
    reached = np.empty(len(ids), np.int64)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        reached[start:stop] = ids[start + _linked(sets[start:stop])]
    return pa.table({"a": ids, "b": reached})


def _probably_in(members: DataFrame) -> Callable[[Column], Column]:
    """A test for ids: true for every ``doc_id`` of ``members`` and, while these are few, false for nearly all others.

    One bit per hash value, ``FILTER_BITS`` in all, so its size doesn't grow
    with the corpus.
    """

    def place(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)) + 1

    parts = members.select(place(F.col("doc_id")).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    filled = members.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        at = places.fill_null(1).to_numpy(zero_copy_only=False) - 1
        return pa.array((filled.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda doc_id: found(place(doc_id))


def near_duplicates(docs: DataFrame, work: WorkFolder | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least 0.75. ``component_id`` is the smallest ``doc_id`` reachable
    through links, and ``kept`` marks that document. A text with fewer than five
    words has its whole word sequence as one shingle. A null text, or one
    without words, is linked with nothing and kept. Rows that repeat a
    ``doc_id`` are all returned; rows without ``doc_id`` get no component of
    their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = work or WorkFolder(spark, "near-duplicates")
    described = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = work.save(described.mapInArrow(_describe, "doc_id long, n_shingles long, content binary, signature binary"), "sets")

    filled = sets.where("n_shingles > 0")
    copies = filled.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    distinct = copies.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "signature")
    forest = distinct.mapInArrow(_plant, "tree int, key binary, doc_id long, rough binary")
    ordered = forest.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    loose = connected_components(ordered.mapInArrow(_neighbours, "a long, b long"), work, "loose")

    loose = work.save(loose.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")
    work.drop("loose")
    blocks = loose.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = loose.join(blocks, "cluster").select("doc_id", "cluster", "blocks", own.alias("own"), other.alias("other"))
    pair = F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")
    members = members.where("blocks = 1 OR own <> other").select("doc_id", "cluster", "blocks", pair.alias("pair"))
    small = F.pmod(F.xxhash64("cluster"), F.lit(max(64, loose.count() // 256)))
    bins = F.when(F.col("blocks") > 1, F.xxhash64("cluster", "pair")).otherwise(small)
    # Few texts have near duplicates, and only those should travel to the join.
    settled = (
        described.where(_probably_in(loose)(F.col("doc_id")))
        .join(members, "doc_id")
        .select("doc_id", "text", "cluster", "pair", bins.alias("bin"))
        .groupBy("bin")
        .applyInArrow(_settle, "a long, b long")
    )
    final = connected_components(settled, work, "links")

    members_of = copies.select("content", "first_id").join(final.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first_id"))
    result = sets.select("doc_id", "n_shingles", "content").join(members_of, "content", "left")
    result = result.select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
