"""Moving between Arrow batches and flat numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def slice_bounds(values: pa.Array, max_bytes: int = 1 << 19) -> list[slice]:
    """Cut a column of strings or bytes into runs of about ``max_bytes``, to bound the working memory of a task."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    firsts = run_starts((np.cumsum(lengths) - lengths) // max_bytes).tolist()
    return [slice(first, end) for first, end in zip(firsts, [*firsts[1:], len(values)])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for rows in slice_bounds(batch["text"], max_bytes):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between which each lies. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring offsets, holding the bytes of the items between them."""
    byte_offsets = (offsets * items.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of every run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *[
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ]
        )


def long_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` long" for name in names)


def map_to_longs(
    frame: DataFrame,
    rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    names: list[str],
) -> DataFrame:
    """``mapInArrow`` for a function that yields tuples of 64-bit integers."""

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of(batches)
        while chunk := list(islice(rows, 50_000)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T.copy()), names)

    return frame.mapInArrow(in_batches, long_schema(names))
