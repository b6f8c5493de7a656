"""Bin packing of document pieces into training sequences, with a certificate bounding the optimality gap.

Pieces are hash-partitioned into partitions of bounded size and packed by best-fit decreasing. Dual feasible functions
(Fekete and Schepers, 2001) give each partition a lower bound on its number of sequences. A partition that meets
its bound is provably optimal and is not repacked. The underfilled sequences of the other partitions are reshuffled
and repacked for as long as that reduces the sequence count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hourtide.llm.expressions import unique_column_name
from hourtide.llm.scratch import ScratchDir

PIECES_PER_PARTITION = 50_000
STAIRCASE_STEPS = range(1, 21)

PLACEMENT_SCHEMA = """
    item long, length long, sequence_id long, offset long, filled long, part long, n_sequences long, lower_bound long
"""


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's sequence (the index of that sequence's first item) and offset. Ties keep input order."""
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    free_spaces: list[int] = []
    sequences_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(free_spaces, length)
        if best_fit == len(free_spaces):
            free_space, sequence = capacity, index
        else:
            free_space = free_spaces[best_fit]
            sequence = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                del free_spaces[best_fit]
        assignments[index], offsets[index] = sequence, capacity - free_space
        if not sequences_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        sequences_by_free_space[free_space - length].append(sequence)
    return assignments, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function maps lengths so that any set that fitted in a sequence still fits, which makes the
    mapped total a valid bound. Each function tried here drops lengths below a threshold, counts those that leave
    less free space than the threshold as full, and keeps the rest or rounds them down with a step function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_full = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    weightings = [(sizes, capacity)]
    for n_steps in STAIRCASE_STEPS:
        step, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        weightings.append(
            (
                np.where(remainder == 0, sizes * n_steps, step * capacity),
                capacity * n_steps,
            )
        )
    best_bound = 0
    for weights, scaled_capacity in weightings:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * weights)])
        range_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int((n_full + (range_sums + scaled_capacity - 1) // scaled_capacity).max()),
        )
    return best_bound


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition. Existing placements are kept unless the new packing uses fewer sequences."""
    items = items.sort_by("item")
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    assignments, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = item_ids[assignments]
    if "sequence_id" in items.column_names and len(
        items["sequence_id"].unique()
    ) <= len(np.unique(assignments)):
        sequence_ids = items["sequence_id"].to_numpy()
        offsets = items["offset"].to_numpy()
    unique_sequence_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "filled": np.bincount(inverse, lengths).astype(np.int64)[inverse],
            "part": items["part"],
            "n_sequences": np.full(len(item_ids), len(unique_sequence_ids)),
            "lower_bound": np.full(len(item_ids), lower_bound(lengths, capacity)),
        }
    )


def _partition_and_pack(
    items: DataFrame,
    partition_hash: Column,
    n_items: int,
    capacity: int,
    items_per_partition: int,
) -> DataFrame:
    n_partitions = max(1, -(-n_items // items_per_partition))
    partitioned = items.withColumn(
        "part", pmod(partition_hash, lit(n_partitions))
    ).repartition(n_partitions, "part")
    return partitioned.groupBy("part").applyInArrow(
        lambda part: _pack_partition(part, capacity), PLACEMENT_SCHEMA
    )


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter("item = sequence_id").count()


@dataclass(frozen=True)
class PackingResult:
    """The pieces with their placements, plus ``n_sequences`` and ``lower_bound`` per ``exchange`` and ``part``."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with the concatenated ``ids`` of its pieces and their start ``offsets``."""
        grouped = self.pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
        sorted_pieces = grouped.agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("held")
        )
        return sorted_pieces.select(
            "sequence_id",
            flatten("held.ids").alias("ids"),
            col("held.offset").alias("offsets"),
        )


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign each row of ``pieces`` a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Packing uses only lengths, and rows are partitioned by position, so duplicate rows and hot keys cause no skew.
    Each row is placed individually, with equal lengths in input order. Rows whose length is null, below 1 or above
    ``capacity`` are kept with a null placement. Empty input produces empty output.
    """
    scratch = ScratchDir(pieces.sparkSession, "packing")
    item_col = unique_column_name(pieces, "item")
    pieces = scratch.store(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, monotonically_increasing_id()
        )
    )
    items = pieces.select(col(item_col).alias("item"), col("length").cast("long"))
    items = items.filter(col("length").between(1, capacity))
    passes = [
        scratch.store(
            _partition_and_pack(
                items, xxhash64("item"), items.count(), capacity, pieces_per_partition
            )
        )
    ]

    needs_repacking = (col("n_sequences") > col("lower_bound")) & (
        col("filled") < capacity
    )
    for exchange in range(max_exchanges):
        candidates = passes[-1].filter(needs_repacking)
        n_items, n_partitions = candidates.agg(
            count("*"), count_distinct("part")
        ).first()
        if n_partitions < 2:
            break
        sequence_hash = xxhash64("sequence_id", lit(exchange))
        passes.append(
            scratch.store(
                _partition_and_pack(
                    candidates, sequence_hash, n_items, capacity, pieces_per_partition
                )
            )
        )
        if _count_sequences(passes[-1]) == _count_sequences(candidates):
            break

    placements = reduce(
        DataFrame.union,
        [pass_df.filter(~needs_repacking) for pass_df in passes[:-1]],
        passes[-1],
    )
    placements = placements.select(col("item").alias(item_col), "sequence_id", "offset")
    certificates = [
        pass_df.select(
            lit(exchange).alias("exchange"), "part", "n_sequences", "lower_bound"
        ).distinct()
        for exchange, pass_df in enumerate(passes)
    ]
    placed_pieces = pieces.join(placements.hint("shuffle_hash"), item_col, "left").drop(
        item_col
    )
    return PackingResult(placed_pieces, reduce(DataFrame.union, certificates))
