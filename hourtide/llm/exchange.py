"""Shuffle large numbers of small keys as compressed columns instead of rows.

Counting or looking up n-grams with one row each would shuffle many times the size of the corpus. Instead, a stored
table is split into *parts*: logical partitions of bounded size. Each part deduplicates its keys, so frequent keys
cause no skew, and sends one row, a *cell*, to each *shard* of the key range. Shards are also parts. Their responses
preserve request order, so keys are never sent back. Stored parts are bucketed and never shuffled.

The shard count grows with the corpus while part size stays fixed, so cells would eventually shrink to single keys.
To prevent this, ``Routing`` adds an intermediate level of partial aggregation, as in a tree aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourtide.llm.batches import lengths_to_offsets, release_memory

Arrays = Sequence[np.ndarray]

KEYS_PER_SHARD = 1_500_000
# Below this many keys, the per-cell overhead costs more than shuffling the keys a second time.
MIN_KEYS_PER_CELL = 256
CELL_DDL = "part long, sender long, size long, data array<binary>"
CELL_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "data": pa.list_(pa.binary()),
    }
)


def squeeze(values: np.ndarray) -> bytes:
    """Compress a numeric array with byte shuffling and Zstandard, which works well for small or sorted values."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.dtype.char.encode() + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unsqueeze(data: bytes) -> np.ndarray:
    """Decompress the output of ``squeeze`` into a one-dimensional array."""
    dtype = np.dtype(chr(data[0]))
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def read_arrays(cells: pa.Table) -> list[np.ndarray]:
    """Decompress the arrays in the ``data`` column and concatenate each one across all ``cells``."""
    return [
        np.concatenate(list(map(unsqueeze, chunks)))
        for chunks in zip(*cells["data"].to_pylist(), strict=True)
    ]


def shard_slices(keys: np.ndarray, n_shards: int) -> list[tuple[int, slice]]:
    """Range-partition the sorted 64-bit hashes ``keys``, returning (shard ID, slice) for each non-empty shard."""
    if not len(keys):
        return []
    width = (2**64 - 1) // n_shards
    first, last = (min(int(key) // width, n_shards - 1) for key in (keys[0], keys[-1]))
    bounds = np.append(
        keys.searchsorted(
            np.arange(first, last + 1, dtype=np.uint64) * np.uint64(width)
        ),
        len(keys),
    )
    return [
        (first + i, slice(bounds[i], bounds[i + 1]))
        for i in np.flatnonzero(np.diff(bounds))
    ]


def sender_slices(inbox: pa.Table) -> list[tuple[int, slice]]:
    """Return the sender of each cell in ``inbox`` with its slice of the received values."""
    bounds = lengths_to_offsets(inbox["size"].to_numpy())
    return [
        (sender, slice(*bounds[i : i + 2]))
        for i, sender in enumerate(inbox["sender"].to_pylist())
    ]


def build_cells(
    part: pa.Table,
    slices: Iterable[tuple[int, slice]],
    get_payload: Callable[[slice], Arrays],
) -> pa.Table:
    """Build one cell from ``part`` to each receiver, calling ``get_payload`` on the receiver's slice."""
    rows = [
        {
            "part": receiver,
            "sender": part["part"][0].as_py(),
            "size": key_slice.stop - key_slice.start,
            "data": list(map(squeeze, get_payload(key_slice))),
        }
        for receiver, key_slice in slices
    ]
    return pa.Table.from_pylist(rows, CELL_SCHEMA)


def build_reply_cells(inbox: pa.Table, columns: Arrays) -> pa.Table:
    """Build the response cells for ``inbox``, with one row of ``columns`` per received value."""
    return build_cells(
        inbox,
        sender_slices(inbox),
        lambda key_slice: [column[key_slice] for column in columns],
    )


def build_storage_cell(part: pa.Table, columns: Arrays) -> pa.Table:
    """Pack ``columns`` into a single cell for storage, keyed by the ID of ``part``."""
    return build_cells(
        part, [(part["part"][0].as_py(), slice(0, len(columns[0])))], lambda _: columns
    )


def _compute_with_memory_release(
    func: Callable[..., pa.Table], *tables: pa.Table
) -> pa.Table:
    release_memory()
    return func(*tables)


def map_parts(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str = CELL_DDL,
) -> DataFrame:
    """Apply ``func`` to each part's rows, which may be stored data or incoming cells."""
    return df.groupBy("part").applyInArrow(
        lambda part: _compute_with_memory_release(func, part), schema
    )


def cogroup_parts(
    parts: DataFrame,
    cells: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str = CELL_DDL,
) -> DataFrame:
    """Apply ``func`` to each part's rows and its incoming ``cells``, which are sorted by sender."""
    # Cells often derive from the table they are sent to; fresh column IDs avoid self-join ambiguity.
    grouped_parts, grouped_cells = (
        df.toDF(*df.columns).groupBy("part") for df in (parts, cells)
    )
    return grouped_parts.cogroup(grouped_cells).applyInArrow(
        lambda part, inbox: _compute_with_memory_release(
            func, part, inbox.sort_by("sender")
        ),
        schema,
    )


class Outbox(NamedTuple):
    """A part's outgoing data: sorted ``keys`` and a ``content`` function returning the payload for a slice of them."""

    keys: np.ndarray
    content: Callable[[slice], Arrays]

    @classmethod
    def of_rows(cls, keys: np.ndarray, columns: Arrays) -> Outbox:
        """Create an outbox with one row of ``columns`` per key."""
        return cls(keys, lambda key_slice: [column[key_slice] for column in columns])


@dataclass(frozen=True)
class Routing:
    """Routes cells from parts to ``n_shards`` shards, either directly or, if ``n_lanes`` > 1, through relays.

    Parts are hashed into lanes, and each lane has one relay per coarse key range. A relay merges the cells from its
    lane and forwards them to the shards in its range. There are as many relays as shards, so a relay receives no
    more keys than a shard would, and fan-in and fan-out are bounded by roughly the square root of the shard count.
    """

    n_shards: int
    n_lanes: int = 1

    @classmethod
    def for_keys(
        cls, n_keys: int, keys_per_shard: int = KEYS_PER_SHARD, min_shards: int = 1
    ) -> Routing:
        """Create a routing with at most about ``keys_per_shard`` keys per shard, using relays to avoid tiny cells."""
        n_shards = max(min_shards, -(-n_keys // keys_per_shard))
        return cls(
            n_shards,
            (
                1
                if keys_per_shard >= MIN_KEYS_PER_CELL * n_shards
                else math.isqrt(n_shards)
            ),
        )

    def send(self, part: pa.Table, outbox: Outbox) -> pa.Table:
        """Split ``outbox`` into cells addressed from ``part`` to the first hop, either shards or relays."""
        lane = (
            xxhash.xxh3_64_intdigest(str(part["part"][0].as_py()).encode())
            % self.n_lanes
        )
        ranges = shard_slices(outbox.keys, -(-self.n_shards // self.n_lanes))
        return build_cells(
            part,
            [
                (range_id * self.n_lanes + lane, key_slice)
                for range_id, key_slice in ranges
            ],
            outbox.content,
        )

    def forward(
        self, cells: DataFrame, merge: Callable[[pa.Table], Outbox]
    ) -> DataFrame:
        """Route ``cells`` to the shards. Each relay, if any, applies ``merge`` to the cells it receives."""

        def relay(inbox: pa.Table) -> pa.Table:
            outbox = merge(inbox)
            return build_cells(
                inbox, shard_slices(outbox.keys, self.n_shards), outbox.content
            )

        return cells if self.n_lanes == 1 else map_parts(cells, relay)

    def backward(
        self,
        requests: DataFrame,
        responses: DataFrame,
        scatter: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Route ``responses`` to the original senders. Each relay applies ``scatter`` to its requests and responses."""
        return (
            responses
            if self.n_lanes == 1
            else cogroup_parts(requests, responses, scatter)
        )


def _relay_responses(asked: pa.Table, inbox: pa.Table) -> pa.Table:
    return build_reply_cells(asked, expand_responses(read_arrays(asked)[0], inbox))


def count_key_frequencies(
    parts: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray], routing: Routing
) -> DataFrame:
    """Count keys across all parts, returning cells with the global count of each part's distinct keys."""

    def send_local_counts(part: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(part), return_counts=True)
        return routing.send(
            part, Outbox.of_rows(keys, [keys, counts.astype(np.uint32)])
        )

    def sum_by_key(inbox: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        received_keys, counts = read_arrays(inbox)
        keys, inverse = np.unique(received_keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64), inverse

    def merge_counts(inbox: pa.Table) -> Outbox:
        keys, totals, _ = sum_by_key(inbox)
        return Outbox.of_rows(keys, [keys, totals])

    def build_responses(inbox: pa.Table) -> pa.Table:
        _, totals, inverse = sum_by_key(inbox)
        return build_reply_cells(inbox, [totals[inverse]])

    requests = map_parts(parts, send_local_counts)
    return routing.backward(
        requests,
        map_parts(routing.forward(requests, merge_counts), build_responses),
        _relay_responses,
    )


def lookup_keys(
    parts: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    shards: DataFrame,
    read_entries: Callable[[pa.Table], Arrays],
    routing: Routing,
) -> DataFrame:
    """Look up each part's distinct keys in ``shards``, returning cells of values with zeros for missing keys.

    ``read_entries`` must return a shard's sorted keys followed by its value columns, even if the shard is empty.
    """

    def build_requests(keys: np.ndarray) -> Outbox:
        keys = distinct(keys)
        return Outbox.of_rows(keys, [keys])

    def build_responses(shard: pa.Table, inbox: pa.Table) -> pa.Table:
        if not len(inbox):
            return CELL_SCHEMA.empty_table()
        (requested_keys,), (keys, *columns) = read_arrays(inbox), read_entries(shard)
        positions = keys.searchsorted(requested_keys)
        positions[np.pad(keys, (0, 1))[positions] != requested_keys] = len(keys)
        return build_reply_cells(
            inbox, [np.pad(column, (0, 1))[positions] for column in columns]
        )

    requests = map_parts(
        parts, lambda part: routing.send(part, build_requests(extract_keys(part)))
    )
    shard_requests = routing.forward(
        requests, lambda inbox: build_requests(*read_arrays(inbox))
    )
    return routing.backward(
        requests,
        cogroup_parts(shards, shard_requests, build_responses),
        _relay_responses,
    )


def expand_responses(keys: np.ndarray, inbox: pa.Table) -> list[np.ndarray]:
    """Expand the per-distinct-key responses of ``count_key_frequencies`` or ``lookup_keys`` to align with ``keys``."""
    inverse = np.unique(keys, return_inverse=True)[1]
    return [column[inverse] for column in read_arrays(inbox)]


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``keys``. Sorting is many times faster than the hash table used by ``np.unique``."""
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
