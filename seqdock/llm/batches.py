"""Columns computed from texts in Arrow batches of bounded size.

Spark hands each task its rows as Arrow batches. A batch of long documents can hold gigabytes
once intermediate arrays are built, so it is worked off in slices of about ``SLICE_BYTES`` of
text; a longer document is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, at most ``SLICE_BYTES`` of text (or one row) at a time."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(byte_lengths(batch.column(text)))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Length of each text in UTF-8 bytes, or of each list in elements; 0 for null."""
    lists = pa.types.is_list(texts.type) or pa.types.is_large_list(texts.type)
    lengths = pc.list_value_length(texts) if lists else pc.binary_length(texts)
    return lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts and ends in it. A null text
    is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * width().itemsize)
    bounds = bounds.astype(np.int64)
    low, high = int(bounds[0]), int(bounds[-1])
    held = np.frombuffer(data, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    return held, bounds[:-1] - low, bounds[1:] - low


def add_columns(
    docs: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with columns computed from its texts.

    ``compute`` takes an Arrow array of texts, then one array for each column in ``also``, and
    returns one array (Arrow, numpy or list) per field of ``schema``. ``keep`` names the input
    columns to carry along (default: all); one whose name a new column takes is replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    source = docs.select(*dict.fromkeys([*kept, text, *also]))
    out_schema = StructType([source.schema[c] for c in kept] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            new = [
                (a if isinstance(a, pa.Array) else pa.array(a)).cast(t)
                for a, t in zip(compute(*(part.column(c) for c in [text, *also])), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in kept] + new, names=kept + added.names
            )

    return source.mapInArrow(run, out_schema)


def by_position(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every column but the text named by its position, so that added columns
    can't clash with it."""
    return docs.toDF(*(c if c == text else f"_{i}" for i, c in enumerate(docs.columns)))
