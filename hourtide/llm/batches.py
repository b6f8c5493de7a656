"""Helpers for Arrow batches inside tasks: slices of bounded size, and rows of varying length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive rows of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers in each row; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into rows at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and each one's offset in them. Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """UTF-8 ``data`` cut into strings at ``offsets``, without copying it."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_by_bytes(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut ``texts`` into slices of at most ``limit`` bytes. A longer text makes a slice by itself."""
    ends = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(start + 1, np.searchsorted(ends, ends[start] + limit, "right") - 1)
        yield texts.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Hand back what Arrow keeps for reuse. Workers outlive their tasks, and NumPy cannot draw on it."""
    pa.default_memory_pool().release_unused()


def map_byte_batches(
    text: Column, compute: Callable[[pa.Array], pa.Array], returns: str, limit: int
) -> Column:
    """``compute`` as an Arrow function of ``text`` that is handed at most ``limit`` bytes, or one text, at a time."""

    def run(texts: pa.Array) -> pa.Array:
        results = [compute(part) for part in split_by_bytes(texts, limit)]
        release_memory()
        return pa.concat_arrays(results)

    # Marking it keeps the optimiser from copying the call into filters on its result.
    return arrow_udf(run, returns).asNondeterministic()(text)
