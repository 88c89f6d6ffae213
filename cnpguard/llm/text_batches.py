"""Helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1_500_000


def text_slices(batch: pa.RecordBatch, text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(text):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start), text.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts in order: their row numbers, their codes, and the distinct words the codes name."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    rows = rows.filter(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    return rows, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def measure_texts(docs: DataFrame, text: str, fields: T.StructType,
                  measure: Callable[[pa.Array], dict[str, np.ndarray]], keep: list[str]) -> DataFrame:
    """Rows of ``docs`` with measured columns, without a shuffle.

    The result has a struct column ``document`` with the columns named in ``keep`` and
    one top-level column per field of ``fields``, so names in the input never clash with
    measured ones. ``measure`` gets a slice of texts and returns one array per field.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                         *[] if text in keep else [F.col(f"`{text}`").cast("string").alias("text")])
    schema = T.StructType([packed.schema["document"], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pc.struct_field(batch.column("document"), text) if text in keep else batch.column("text")
            for part, texts in text_slices(batch, own):
                columns = measure(texts)
                arrays = [part.column("document"), *[pa.array(columns[f.name]) for f in fields.fields]]
                yield pa.RecordBatch.from_arrays(arrays, names=["document", *fields.names])
            pa.default_memory_pool().release_unused()

    return packed.mapInArrow(run, schema)
