"""Text probabilities from a hierarchical Pitman-Yor model.

Every word is the context of the next one; the end of a text is that of the
next text's first word. The contexts' restaurants share a parent for all words.
Its own parent spells a new table's word letter by letter, from restaurants for
the last five letters that share parents for the last four, and so on down to
none. Seating is sampled, and table counts are averaged over samples.

Every table in a context is a customer of the parent.

Spark counts every word and every pair of neighbours, and seats them inside its
tasks. Only the model of spelling has a fixed largest size. Texts are split once
and kept in parts of many texts. A part sends each of its different pairs once,
packed, to the task that counts them, and gets back what the pair's restaurant
knows of it. So what travels grows with the texts, and not with the number of
tasks as well. The most frequent words have numbers that all tasks know; the
values of rarer ones are joined by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from costsplit.llm.words import hash_strings, mix, slices, split_words
from costsplit.llm.work import WorkFolder

SYMBOLS = 256  # word boundary, the most frequent characters, and one for all others
ORDER = 5
CELLS = 1_000_000  # letters in context kept per level (16 MB)
OTHERS = 1_114_112  # code points among which the last symbol is spread
BURN_IN, SAMPLES = 3, 5
LETTER_DISCOUNT, LETTER_STRENGTH = 0.5, 1.0
WORD_DISCOUNT, WORD_STRENGTH = 0.6, 10.0
NUMBERED = 500_000  # most frequent words, looked up inside tasks (20 MB)
HEAD = 200  # most frequent words, whose pairs have so many customers that they are seated apart, like those with a word without number
RANGE = 1 << 16  # numbers whose tables are added up together
BUCKET = 2 << 20  # tokens whose pairs are counted together, about (50 MB)
FREQUENT_PAIRS = 1_000_000  # pairs seen more than once that leave a task in one batch, at most (36 MB)
SWEEPS = 3  # over all pairs
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.5, 10.0
END = ""  # the token that ends a text; no word is empty


def sample_tables(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator, keys: np.ndarray | None = None) -> np.ndarray:
    """Tables taken by each dish's customers, seated one after the other.

    ``new_table`` is the mass of opening one. From ten customers on they are
    seated in groups that grow by a tenth, within which that mass hardly moves.
    With ``keys``, dishes with few customers get the same tables in any batch.
    """
    keys = rng.integers(0, 1 << 63, len(customers), np.uint64) if keys is None else keys
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        step = max(1, seated // 10)
        mass = new_table[active]
        chance = mass / (seated + (step - 1) / 2 - discount * tables[active] + mass)
        if step == 1:
            tables[active] += mix(keys[active] + np.uint64(seated)) * 2.0**-64 < chance
        else:
            tables[active] += rng.binomial(np.minimum(step, customers[active] - seated), np.clip(chance, 0, 1))
        seated += step
        active = active[customers[active] > seated]
    return tables


def average_tables(keys: np.ndarray, customers: np.ndarray, new_table: np.ndarray, discount: float) -> np.ndarray:
    """Mean tables of each dish over several samples."""
    rng = np.random.default_rng(len(customers) + int(customers.sum()))
    return np.mean([sample_tables(customers, new_table, discount, rng, mix(keys + np.uint64(i))) for i in range(SAMPLES)], axis=0)


@dataclass
class Restaurants:
    """One level of the hierarchy: its cells (contexts with a next symbol) and contexts, sorted, with log10 probabilities."""

    cells: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    openings: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


def fit_letters(counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Restaurants]:
    """Averaged predictive and new-table probabilities of every level, from letter counts by context length.

    ``counts[k]`` holds cells of ``k`` earlier symbols and the next one, with
    the letters that no longer context accounts for.
    """
    rng = np.random.default_rng(4)
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    cells: list[np.ndarray] = [none[0]] * (ORDER + 2)
    for k in range(ORDER, -1, -1):
        cells[k] = np.unique(np.concatenate([counts.get(k, none)[0], cells[k + 1] % SYMBOLS ** (k + 1)]))
    direct = [np.zeros(len(c), np.int64) for c in cells]
    for k, (keys, n) in counts.items():
        direct[k][np.searchsorted(cells[k], keys)] = n
    contexts = [np.unique(c // SYMBOLS) for c in cells[: ORDER + 1]]
    room = [np.searchsorted(x, c // SYMBOLS).astype(np.int32) for x, c in zip(contexts, cells, strict=False)]
    parent = [np.zeros(len(cells[0]), np.int32)]
    parent += [np.searchsorted(cells[k - 1], cells[k] % SYMBOLS**k).astype(np.int32) for k in range(1, ORDER + 1)]
    chances = [np.full(len(c), 1 / SYMBOLS) for c in cells[: ORDER + 1]]
    used = [np.bincount(r, minlength=1).astype(float) for r in room]
    levels = [Restaurants(c, np.zeros(len(c)), x, np.zeros(len(x))) for c, x in zip(cells, contexts, strict=False)]
    for sweep in range(BURN_IN + SAMPLES):
        customers, tables = list(direct), list(direct)
        for k in range(ORDER, -1, -1):
            above = chances[k - 1][parent[k]] if k else 1 / SYMBOLS
            mass = (LETTER_STRENGTH + LETTER_DISCOUNT * used[k][room[k]]) * above
            tables[k] = sample_tables(customers[k], mass, LETTER_DISCOUNT, rng)
            if k:  # each table is a customer of the parent, which forgets the oldest symbol
                customers[k - 1] = direct[k - 1] + np.bincount(parent[k], tables[k], len(cells[k - 1])).astype(np.int64)
        for k in range(ORDER + 1):
            used[k] = np.bincount(room[k], tables[k], max(1, len(contexts[k])))
            seated = LETTER_STRENGTH + np.bincount(room[k], customers[k], max(1, len(contexts[k])))
            opening = (LETTER_STRENGTH + LETTER_DISCOUNT * used[k]) / seated
            above = chances[k - 1][parent[k]] if k else 1 / SYMBOLS
            chances[k] = (customers[k] - LETTER_DISCOUNT * tables[k]) / seated[room[k]] + opening[room[k]] * above
            if sweep >= BURN_IN:
                levels[k].chances += chances[k] / SAMPLES
                levels[k].openings += opening[: len(contexts[k])] / SAMPLES
    for level in levels:
        level.chances, level.openings = np.log10(level.chances), np.log10(level.openings)
    return levels


@dataclass
class Spelling:
    """Code points with a symbol of their own, sorted, and, once fitted, the restaurants by context length."""

    letters: np.ndarray
    levels: list[Restaurants] | None = None

    def cells(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of every letter and word end, the word it belongs to, and whether its symbol stands for other characters."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.searchsorted(self.letters, codes)
        known = np.append(self.letters, 0)[place] == codes
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        starts = np.cumsum(lengths + 1) - lengths - 1
        within = np.arange(len(owner)) - starts[owner]
        symbols = np.zeros(len(owner), np.int64)
        symbols[within < lengths[owner]] = np.where(known, place + 1, SYMBOLS - 1)
        cells = symbols.copy()
        for back in range(1, ORDER + 1):
            cells[back:] += np.where(within[back:] >= back, symbols[:-back], 0) * SYMBOLS**back
        return cells, owner, symbols == SYMBOLS - 1

    def log10(self, words: pa.Array) -> np.ndarray:
        cells, owner, other = self.cells(words)
        return np.bincount(owner, self.letter_log10(cells) - other * np.log10(OTHERS), len(words))

    def letter_log10(self, cells: np.ndarray) -> np.ndarray:
        """Log10 probability of each cell's last symbol, from the longest context in which it was seen."""
        scores, open_cells = np.zeros(len(cells)), np.arange(len(cells))
        for k in range(ORDER, -1, -1):
            level, own = self.levels[k], cells[open_cells] % SYMBOLS ** (k + 1)
            if len(level.cells):
                place, seen = _find(level.cells, own)
                scores[open_cells[seen]] += level.chances[place[seen]]
                open_cells, own = open_cells[~seen], own[~seen]
                place, seen = _find(level.contexts, own // SYMBOLS)
                scores[open_cells[seen]] += level.openings[place[seen]]
        scores[open_cells] -= np.log10(SYMBOLS)
        return scores


@dataclass
class Frequent:
    """Sorted hashes of frequent words or pairs, and the values of each."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, frame: DataFrame, names: list[str]) -> Frequent:
        found = frame.select("hash", *names).toArrow()
        hashes = found["hash"].to_numpy()
        if not len(hashes):  # one that adds nothing, so that every search has a place to end
            return cls(np.zeros(1, np.int64), np.zeros((1, len(names))))
        order = np.argsort(hashes)
        return cls(hashes[order], np.column_stack([found[n].to_numpy() for n in names]).astype(np.float64)[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of each hash, zero where it is not among these, and whether it is."""
        place, seen = _find(self.hashes, hashes)
        return np.where(seen[:, None], self.values[place], 0), seen


def pair_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(contexts) + tokens).view(np.int64)


class Numbers:
    """The most frequent words' hashes, sorted: a word's number is its place among them."""

    def __init__(self, counted: Frequent):
        self.hashes = counted.hashes
        self.head = counted.values[:, 0] >= np.sort(counted.values[:, 0])[-HEAD:][0]

    def pairs(self, own: np.ndarray, tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A part's different pairs by bucket: their keys and buckets, one place where each occurs, and the pair of every token.

        ``own`` has the hashes of the part's words. A key is the joint number of
        two numbered words, or negative and a hash. Keys ascend in each bucket.
        """
        place, seen = _find(self.hashes, own.view(np.int64))
        numbers, contexts = np.where(seen, place, -1), np.roll(tokens, 1)  # a part ends as a text does
        first, second = numbers[contexts], numbers[tokens]
        keys = first * NUMBERED + second
        apart = np.flatnonzero((first < 0) | (second < 0) | (self.head[first] & self.head[second]))
        keys[apart] = pair_hashes(own[contexts[apart]], own[tokens[apart]]) | np.iinfo(np.int64).min
        keys, pair = np.unique(keys, return_inverse=True)
        bucket = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")  # linear for small types
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pair = rank[pair]
        return keys[order], bucket[order], _one_place(pair, len(keys)), pair


def _one_place(values: np.ndarray, size: int) -> np.ndarray:
    """Where each number below ``size`` occurs among ``values``, once."""
    places = np.zeros(size, np.int64)
    places[values] = np.arange(len(values))
    return places


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


PARTS = pa.schema(
    {
        "docs": pa.list_(pa.int64()),
        "training": pa.list_(pa.bool_()),
        "sizes": pa.list_(pa.int64()),  # tokens of each text
        "size": pa.int64(),
        "tokens": pa.binary(),  # places in words
        "words": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),  # in training texts
    }
)
DEALT = pa.schema(
    {"part": pa.int64(), "bucket": pa.int32(), "size": pa.int64(), "pairs": pa.binary(), "n": pa.binary(), "apart": pa.int64(), "hashes": pa.binary()}
)
COUNTED = pa.schema(
    {
        "bucket": pa.int32(),
        "distinct": pa.int64(),  # pairs of numbered words that training texts hold more than once
        "pairs": pa.binary(),
        "n": pa.binary(),
        "apart": pa.int64(),  # and such pairs that are seated apart
        "hashes": pa.binary(),
        "apart_n": pa.binary(),
        "parts": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "codes": pa.list_(pa.binary()),  # for each pair of each part: 0 if training lacks it, 1 if seen once, or its place among the others
    }
)
REPLIES = pa.schema({"part": pa.int64(), "bucket": pa.int32(), "size": pa.int64(), "values": pa.binary()})
VALUES = ["count", "chance", "opening"]  # of a word in training texts; log10 in the parent; of a new table in its restaurant
APART = ["bucket", "place", "context", "word", "n"]
WORDS = -1  # in place of a bucket: values of words


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into tokens, with many texts in a row."""
    for batch in batches:
        for part in slices(batch, limit=16 << 20):
            words, starts = split_words(part.column("text"), lower=True)
            end = len(words.dictionary)
            tokens = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.uint32), starts[1:], end)
            sizes = np.diff(starts) + 1
            learned = np.repeat(part.column("training").to_numpy(zero_copy_only=False), sizes)
            row = {
                "docs": part.column("doc_id"),
                "training": part.column("training"),
                "sizes": pa.array(sizes, pa.int64()),
                "words": pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([END])]),
                "counts": pa.array(np.bincount(tokens[learned], minlength=end + 1), pa.int64()),
            }
            row = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()}
            row |= {"size": pa.array([len(tokens)], pa.int64()), "tokens": pa.array([_pack(tokens)], pa.binary())}
            yield pa.record_batch([row[name] for name in PARTS.names], schema=PARTS)


def _deal(numbers: Broadcast[Numbers], buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack each part's different pairs, with their counts in training texts, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                own, tokens = hash_strings(row["words"].values), _unpack(row["tokens"].as_py(), row["size"].as_py(), np.uint32)
                keys, bucket, place, pair = numbers.value.pairs(own, tokens, buckets)
                learned = np.repeat(row["training"].values.to_numpy(zero_copy_only=False), row["sizes"].values.to_numpy())
                n = np.bincount(pair[learned], minlength=len(keys)).astype(np.uint32)
                bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(keys))
                dealt = []
                for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                    apart = place[i : i + np.searchsorted(keys[i:j], 0)]
                    hashes = np.stack([own[tokens[apart - 1]], own[tokens[apart]]])
                    dealt.append([row["part"].as_py(), bucket[i], j - i, _pack(np.diff(keys[i:j], prepend=0)), _pack(n[i:j]), len(apart), _pack(hashes)])
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*dealt, strict=True), DEALT, strict=True)], schema=DEALT)

    return run


def _count_pairs(parts: pa.Table) -> pa.Table:
    """One bucket: its pairs seen more than once in training texts, and which of them each part holds."""
    rows = parts.to_pylist()
    sizes = [r["size"] for r in rows]
    keys = np.concatenate([np.cumsum(_unpack(r["pairs"], r["size"], np.int64)) for r in rows])
    hashes = np.concatenate([_unpack(r["hashes"], 2 * r["apart"], np.uint64).reshape(2, -1) for r in rows], axis=1)
    apart = keys[keys < 0]
    keys, pair = np.unique(keys, return_inverse=True)
    n = np.bincount(pair, np.concatenate([_unpack(r["n"], r["size"], np.uint32) for r in rows])).astype(np.int64)
    several = n > 1
    codes = np.minimum(n, 1).astype(np.uint32)
    codes[several] = np.arange(2, several.sum() + 2)
    codes = np.split(codes[pair], np.cumsum(sizes)[:-1])
    first = int(np.searchsorted(keys, 0))
    hashes = hashes[:, _one_place(np.searchsorted(keys[:first], apart), first)[several[:first]]]
    numbered = several[first:]
    row = {
        "bucket": rows[0]["bucket"],
        "distinct": int(numbered.sum()),
        "pairs": _pack(np.diff(keys[first:][numbered], prepend=0)),
        "n": _pack(n[first:][numbered]),
        "apart": hashes.shape[1],
        "hashes": _pack(hashes),
        "apart_n": _pack(n[:first][several[:first]]),
        "parts": [r["part"] for r in rows],
        "sizes": sizes,
        "codes": [_pack(c) for c in codes],
    }
    return pa.Table.from_pylist([row], schema=COUNTED)


def _pairs_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are seated apart, one in a row, at first with a single table each."""
    for batch in batches:
        for row in batch.to_pylist():
            context, word = _unpack(row["hashes"], 2 * row["apart"], np.int64).reshape(2, -1)
            n = _unpack(row["apart_n"], row["apart"], np.int64)
            for i in range(0, len(n), FREQUENT_PAIRS):
                part = slice(i, i + FREQUENT_PAIRS)
                place = np.arange(len(n))[part]
                bucket = np.full(len(place), row["bucket"], np.int32)
                yield pa.record_batch(
                    {"bucket": bucket, "place": place, "context": context[part], "word": word[part], "n": n[part], "tables": np.ones(len(place))}
                )


@dataclass
class Contexts:
    """What seating needs to know of each numbered word: the mass of a new table in its restaurant, and its chance in the parent."""

    hashes: np.ndarray
    openings: np.ndarray
    chances: np.ndarray

    def seat(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Contexts, words, customers and tables of a bucket's pairs."""
        contexts, words = np.divmod(np.cumsum(_unpack(row["pairs"], row["distinct"], np.int64)), NUMBERED)
        n = _unpack(row["n"], row["distinct"], np.int64)
        mass, tables = self.openings[contexts] * self.chances[words], np.ones(len(n))
        open_ = np.flatnonzero(mass > 0)
        keys = pair_hashes(self.hashes[contexts[open_]].view(np.uint64), self.hashes[words[open_]].view(np.uint64)).view(np.uint64)
        tables[open_] = average_tables(keys, n[open_], mass[open_], CONTEXT_DISCOUNT)
        return contexts, words, n, tables


def _count_shared(known: Broadcast[Contexts]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Customers of numbered words' pairs who joined a table, by context and by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known.value.hashes)
        sums = np.zeros((2, size))
        for batch in batches:
            for row in batch.to_pylist():
                contexts, words, n, tables = known.value.seat(row)
                sums += np.bincount(contexts, n - tables, size), np.bincount(words, n - tables, size)
        for start in range(0, size, RANGE):
            yield pa.record_batch({"start": pa.array([start], pa.int64()), "sums": pa.array([_pack(sums[:, start : start + RANGE])], pa.binary())})

    return run


def _total_shared(numbers: Broadcast[Numbers]) -> Callable[[pa.Table], pa.Table]:
    def run(parts: pa.Table) -> pa.Table:
        start = parts["start"][0].as_py()
        hashes = numbers.value.hashes[start : start + RANGE]
        after, before = sum(_unpack(s.as_py(), 2 * len(hashes), np.float64) for s in parts["sums"]).reshape(2, -1)
        return pa.table({"hash": hashes, "after": after, "before": before})

    return run


def _sum_shared(pairs: DataFrame) -> DataFrame:
    """Customers who joined a table: ``after`` each context, and ``before`` as each word."""
    shared = F.sum(F.col("n") - F.col("tables"))
    after = pairs.groupBy(F.col("context").alias("hash")).agg(shared.alias("after"), F.lit(0.0).alias("before"))
    return after.union(pairs.groupBy("word").agg(F.lit(0.0), shared))


def _weigh(known: Broadcast[Contexts]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tell each part what its pairs' customers weigh against the mass of a new table."""

    def run(counted: pa.Table, apart: pa.Table) -> pa.Table:
        row = counted.to_pylist()[0]
        _, _, n, tables = known.value.seat(row)
        order = np.argsort(apart["place"].to_numpy())
        seated = apart["n"].to_numpy()[order] - CONTEXT_DISCOUNT * apart["tables"].to_numpy()[order]
        weights = np.concatenate([[0, 1 - CONTEXT_DISCOUNT], seated, n - CONTEXT_DISCOUNT * tables]).astype(np.float32)
        values = [_pack(weights[_unpack(c, size, np.uint32)]) for c, size in zip(row["codes"], row["sizes"], strict=True)]
        return pa.table([row["parts"], pa.array([row["bucket"]] * len(values), pa.int32()), row["sizes"], values], schema=REPLIES)

    return run


def _seat_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample the tables of each pair's word in its context's restaurant."""
    for batch in batches:
        customers, mass = batch.column("n").to_numpy(), batch.column("mass").to_numpy()
        keys = pair_hashes(*(batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))).view(np.uint64)
        tables = average_tables(keys, customers, mass, CONTEXT_DISCOUNT)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in APART), pa.array(tables)], [*APART, "tables"])


def _with_mass(pairs: DataFrame, rarer: DataFrame, known: Broadcast[Contexts]) -> DataFrame:
    """Pairs with ``mass``, that of opening a table for the word in the context's restaurant.

    Tasks know the numbered words. Only rarer ones are joined, so no key is hot.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, values in (("context", known.value.openings), ("word", known.value.chances)):
                place, seen = _find(known.value.hashes, batch.column(name).to_numpy())
                found.append(pa.array(values[place], mask=~seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "opening", "chance"])

    found = pairs.mapInArrow(look_up, StructType([*pairs.schema.fields]).add("opening", "double").add("chance", "double"))
    for key, value in (("context", "opening"), ("word", "chance")):
        rare = rarer.select(F.col("hash").alias("key"), (F.pow(F.lit(10.0), value) if value == "chance" else F.col(value)).alias("rare"))
        spread = F.xxhash64("context", "word")  # rows that need no other value are dealt evenly
        found = found.withColumn("key", F.when(F.col(value).isNull(), F.col(key)).otherwise(spread)).join(rare, "key", "left")
        found = found.withColumn(value, F.coalesce(value, "rare")).drop("key", "rare")
    return found.withColumn("mass", F.col("opening") * F.col("chance")).drop("opening", "chance")


def _totals(frame: DataFrame, sizes: int, function) -> tuple[np.ndarray, np.ndarray]:
    """Keys below ``sizes`` and their sums over what ``function(words, tables)`` counts in each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = function(batch.column("word"))
            yield pa.record_batch({"key": pa.array(keys, pa.int64()), "n": pa.array(counts, pa.int64())})

    found = frame.select("word").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = found.orderBy(F.desc("n"), "key").limit(sizes).toArrow()  # columns, not a Python object per row
    return found["key"].to_numpy(), found["n"].to_numpy()


def _characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.unique(codes, return_counts=True)


def letter_counts(words: DataFrame, spelling: Spelling) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Letter counts of the distinct words by context length.

    The longest contexts keep their ``CELLS`` most frequent cells. Where there
    are more, the other letters are counted under the next shorter context, so
    every letter counts once.
    """
    counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    longer = None
    for k in range(ORDER, -1, -1):
        size = SYMBOLS ** (k + 1)
        keys, n = _totals(words, CELLS, lambda batch, size=size: np.unique(spelling.cells(batch)[0] % size, return_counts=True))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        rest = n.copy()
        if longer:
            place, seen = _find(keys, longer[0] % size) if len(keys) else (np.zeros(0, int), np.zeros(0, bool))
            rest = n - np.bincount(place[seen], longer[1][seen], len(keys)).astype(np.int64)
        counts[k], longer = (keys, rest), (keys, n)
        if len(keys) < CELLS:
            break
    return counts


def _rare_words(numbers: Broadcast[Numbers]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each part's words without a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in zip(batch.column("part"), batch.column("words"), strict=True):
                own = np.unique(hash_strings(words.values).view(np.int64))
                own = own[~_find(numbers.value.hashes, own)[1]]
                yield pa.record_batch({"part": np.full(len(own), part.as_py()), "hash": own})

    return run


def _pack_words(words: pa.Table) -> pa.Table:
    """The values of a part's words without a number, in one row."""
    words = words.sort_by("hash")
    values = np.stack([words["hash"].to_numpy(), *(words[c].to_numpy().view(np.int64) for c in VALUES)])
    return pa.table([words["part"][:1], pa.array([WORDS], pa.int32()), [len(words)], [_pack(values)]], schema=REPLIES)


def _score_part(numbers: Broadcast[Numbers], common: Broadcast[Frequent], buckets: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add up the scores of a part's texts; ``size`` is what add-one counts are divided by."""

    def run(part: pa.Table, replies: pa.Table) -> pa.Table:
        row = {name: part[name][0] for name in part.column_names}
        own, tokens = hash_strings(row["words"].values), _unpack(row["tokens"].as_py(), row["size"].as_py(), np.uint32)
        values, _ = common.value.find(own.view(np.int64))
        weights = []
        for reply in replies.sort_by("bucket").to_pylist():
            if reply["bucket"] == WORDS:
                rare = _unpack(reply["values"], (1 + len(VALUES)) * reply["size"], np.int64).reshape(-1, reply["size"])
                place, seen = _find(rare[0], own.view(np.int64))
                values[seen] = rare[1:].view(np.float64).T[place[seen]]
            else:
                weights.append(_unpack(reply["values"], reply["size"], np.float32))
        count, chance, opening = values.T
        _, _, place, pair = numbers.value.pairs(own, tokens, buckets)
        weights = np.concatenate(weights).astype(np.float64)
        gains, seen = np.zeros(len(weights)), np.flatnonzero(weights)
        context, word = tokens[place[seen] - 1], tokens[place[seen]]
        gains[seen] = np.log10(1 + weights[seen] / (opening[context] * 10 ** chance[word]))
        score = chance + np.log10(opening / (CONTEXT_STRENGTH + count))  # every token is the context of one other
        sizes = row["sizes"].values.to_numpy()
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "doc_id": row["docs"].values,
                "n_tokens": sizes,
                "n_known": np.add.reduceat((count > 0).astype(np.int64)[tokens], starts),
                "base_score": np.add.reduceat(np.log10((count + 1) / size)[tokens], starts),
                "score": np.add.reduceat(score[tokens] + gains[pair], starts),
            }
        )

    return run


def score_texts(docs: DataFrame, training: Column, work: WorkFolder | None = None) -> DataFrame:
    """Every row's ``doc_id``, whole-text scores and counts under a model of the rows where ``training`` holds.

    Tokens are lower-cased (A-Z) words and one end. Returned are ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability with add-one unigrams) and ``score`` (the model's). A null
    text is empty. Rows that share a ``doc_id`` are scored one by one. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    work = work or WorkFolder(spark, "language-model")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    parts = texts.mapInArrow(_split, from_arrow_schema(PARTS)).withColumn("part", F.monotonically_increasing_id())
    parts = work.save(parts, "parts")
    counted = parts.select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("count"))))
    vocabulary = work.save(counted.toDF("word", "count").groupBy("word").agg(F.sum("count").alias("count")), "words")
    learned = vocabulary.where("count > 0")
    total, distinct, once = learned.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)).first()

    letters, _ = _totals(learned, SYMBOLS - 2, _characters)
    spelling = Spelling(np.sort(letters).astype(np.uint32))
    spelling.levels = fit_letters(letter_counts(learned, spelling))
    shared = spark.sparkContext.broadcast(spelling)  # at most CELLS entries per level

    def seat(tables: float):
        """Sample every word's tables, given how many there were in all; the sums are the next sweep's number."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                customers = np.round(batch.column("customers").to_numpy()).astype(np.int64)  # averages of samples
                spelled = batch.column("spelled").to_numpy()
                mass = (WORD_STRENGTH + WORD_DISCOUNT * tables) * 10.0**spelled
                sampled = average_tables(batch.column("hash").to_numpy().view(np.uint64), customers, mass, WORD_DISCOUNT)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sampled)], [*batch.schema.names, "tables"])

        return run

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            yield pa.record_batch({"hash": hash_strings(words).view(np.int64), "count": batch.column("count"), "spelled": shared.value.log10(words)})

    spelled = work.save(vocabulary.mapInArrow(spell, "hash long, count long, spelled double"), "spelled")
    work.drop("words")
    shared.destroy()
    top = Frequent.collect(spelled.where("count > 0").orderBy(F.desc("count"), "hash").limit(NUMBERED), ["count"])
    numbers = spark.sparkContext.broadcast(Numbers(top))
    fewest = top.values.min()
    last = int(top.hashes[top.values[:, 0] == fewest].max())
    numbered = (F.col("count") > 0) & ((F.col("count") > float(fewest)) | (F.col("count") == float(fewest)) & (F.col("hash") <= last))

    buckets = max(1, -(-total // BUCKET))
    dealt = parts.select("part", "training", "sizes", "size", "tokens", "words").mapInArrow(_deal(numbers, buckets), from_arrow_schema(DEALT))
    packed = work.save(dealt.groupBy("bucket").applyInArrow(_count_pairs, from_arrow_schema(COUNTED)), "packed")
    schema = "bucket int, place long, context long, word long, n long, tables double"
    apart = work.save(packed.select("bucket", "apart", "hashes", "apart_n").mapInArrow(_pairs_apart, schema), "apart")
    work.free_shuffles()
    # A word seen once has one customer and one table everywhere, and so has a pair seen once. Only the others are seated.
    repeated = spelled.where("count > 1")
    tables = float(distinct)
    known = spark.sparkContext.broadcast(Contexts(top.hashes, *np.zeros((2, len(top.hashes)))))  # at first a table for each pair
    for sweep in range(SWEEPS + 1):
        if sweep:
            apart = work.save(_with_mass(apart.drop("tables"), words.where(~numbered), known).mapInArrow(_seat_pairs, schema), "apart")
            work.drop("apart", keep_last=True)
        sums = packed.select("distinct", "pairs", "n").mapInArrow(_count_shared(known), "start long, sums binary")
        sums = sums.groupBy("start").applyInArrow(_total_shared(numbers), "hash long, after double, before double").union(_sum_shared(apart))
        sums = sums.groupBy("hash").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
        found = repeated.join(sums, "hash", "left")
        opened, served = (F.col("count") - F.coalesce(c, F.lit(0.0)) for c in ("after", "before"))
        found = found.select("hash", "count", "spelled", opened.alias("opened"), served.alias("customers"))
        fields = "hash long, count long, spelled double, opened double, customers double, tables double"
        seated = work.save(found.mapInArrow(seat(tables), fields), "seated")
        work.drop("seated", keep_last=True)
        customers, tables = (once + x for x in seated.agg(F.coalesce(F.sum("customers"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first())
        rest = (WORD_STRENGTH + WORD_DISCOUNT * tables) / (WORD_STRENGTH + customers)

        def values(seated: DataFrame, rest: float = rest, customers: float = customers) -> DataFrame:
            chance = (F.col("customers") - WORD_DISCOUNT * F.col("tables")) / (WORD_STRENGTH + customers) + rest * F.pow(F.lit(10.0), "spelled")
            # a very long unseen word would underflow as a plain probability
            chance = F.when(F.col("count") > 0, F.log10(chance)).otherwise(F.lit(float(np.log10(rest))) + F.col("spelled"))
            opening = CONTEXT_STRENGTH + CONTEXT_DISCOUNT * F.col("opened")
            return seated.select("hash", F.col("count").cast("double").alias("count"), chance.alias("chance"), opening.alias("opening"))

        known.destroy()
        words = values(seated)
        single = spelled.where("count < 2").withColumns({c: F.col("count").cast("double") for c in ("opened", "customers", "tables")})
        every = words.union(values(single))
        common = Frequent.collect(every.where(numbered), VALUES)
        known = spark.sparkContext.broadcast(Contexts(common.hashes, common.values[:, 2].copy(), 10 ** common.values[:, 1]))

    weighed = packed.groupBy("bucket").cogroup(apart.groupBy("bucket")).applyInArrow(_weigh(known), from_arrow_schema(REPLIES))
    weighed = work.save(weighed, "weighed")
    work.drop("packed")
    work.drop("apart")
    rare = parts.select("part", "words").mapInArrow(_rare_words(numbers), "part long, hash long").join(every, "hash")
    rare = work.save(rare.groupBy("part").applyInArrow(_pack_words, from_arrow_schema(REPLIES)), "rare")
    work.drop("seated")
    work.drop("spelled")
    work.free_shuffles()
    replies = weighed.union(rare)
    score = _score_part(numbers, spark.sparkContext.broadcast(common), buckets, total + distinct + 1)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = parts.drop("training", "counts").groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(score, schema)
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
