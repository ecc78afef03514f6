"""Cutting texts into chunks that tokenizers treat independently, and gathering rows of uneven length.

Corpora repeat their words, so a task tokenizes each distinct chunk once and
puts the texts together from the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from costsplit.llm.words import slices

SPACE = 0x20
# First bytes of the characters outside ASCII that count as white space; texts are not cut next to their neighbours in the code table either.
SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after another, and where each starts; row i is ``values[starts[i]:starts[i + 1]]``."""
    sizes = np.diff(starts)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    full = np.flatnonzero(sizes)
    at = np.ones(ends[-1], np.int32 if len(values) < 1 << 31 else np.int64)
    if len(full):  # steps of one, and a jump wherever a row begins
        begin = starts[:-1][rows[full]]
        at[ends[full]] = begin - np.concatenate([[0], begin[:-1] + sizes[full[:-1]] - 1])
        np.cumsum(at, out=at)
    return values[at], ends


def blocks(starts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``limit`` values; a longer row stands alone."""
    start = 0
    while start < len(starts) - 1:
        stop = max(int(np.searchsorted(starts, starts[start] + limit, side="right")) - 1, start + 1)
        yield start, stop
        start = stop


def replace_column(docs: DataFrame, column: str, schema: str, make: Callable[[pa.Array], list[pa.Array]], limit: int | None = None) -> DataFrame:
    """``docs`` with one column replaced by those of ``schema``, which ``make`` derives from it inside the tasks.

    Other columns with the new names are dropped. Texts meet ``make`` in slices of about ``limit`` bytes.
    """
    made = docs.sparkSession.createDataFrame([], schema).schema
    others = [c for c in docs.columns if c not in [*made.names, column]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit) if limit else [batch]:
                yield pa.record_batch([*[part.column(c) for c in others], *make(part.column(column))], [*others, *made.names])

    return docs.select(*others, column).mapInArrow(run, StructType([*docs.select(*others).schema, *made]))


def cut_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All chunks of the texts in order, and where each text's chunks start (one more entry than texts).

    A text is cut before each single space between visible characters. A chunk
    so begins with its space, unless it begins its text. A null text has no chunks.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    filled = pa.concat_arrays([filled])  # a slice keeps the offsets of the whole array
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    buffer = filled.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    spaces = offsets[0] + np.flatnonzero(data[offsets[0] : offsets[-1]] == SPACE)
    spaces = spaces[(spaces > 2) & (spaces + 1 < offsets[-1])]
    after, before = data[spaces + 1], data[spaces - 1]
    visible = (after > SPACE) & (before > SPACE) & ~np.isin(after, SPACE_LEADS)
    visible &= (before < 0x80) | ~((data[spaces - 2] == SPACE_LEADS[0]) | np.isin(data[spaces - 3], SPACE_LEADS))
    bounds = np.sort(np.concatenate([offsets, spaces[visible]]), kind="stable")
    bounds = bounds[np.concatenate([[True], bounds[1:] != bounds[:-1]])]
    cut = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), buffer])
    return cut.dictionary_encode(), np.searchsorted(bounds, offsets)
