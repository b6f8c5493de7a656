"""Test that sequence packing is valid and efficient, and that its lower bounds hold."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat

from hourtide.llm import queries
from hourtide.llm.packing import best_fit_decreasing, lower_bound, pack
from tests.llm.support import collect_multiset, with_conflicting_columns


def brute_force_min_sequences(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, rest = lengths[0], lengths[1:]
    candidates = {
        tuple(sorted((*bin_loads[:i], load + first, *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        brute_force_min_sequences(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=7), st.integers(30, 41))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= brute_force_min_sequences(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([90] * 4 + [11] * 3), 100) == 5


def test_best_fit_assigns_piece_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([12, 9, 9, 2]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


def test_exchanges_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(200, 620, 1500).tolist()
    pieces_df = spark.createDataFrame(
        [(length,) for length in lengths], "length long"
    ).coalesce(2)
    baseline, with_exchanges = (
        pack(pieces_df, 1000, pieces_per_partition=100, max_exchanges=n) for n in (0, 3)
    )
    packed_rows = with_exchanges.pieces.collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert validate_and_count_sequences(
        packed_rows, 1000
    ) < validate_and_count_sequences(baseline.pieces.collect(), 1000)
    certificates = with_exchanges.certificates.collect()
    assert all(row.n_sequences >= row.lower_bound for row in certificates) and any(
        row.exchange for row in certificates
    )


def test_pack_handles_edge_cases_and_assembles_sequences(spark):
    pieces_df = spark.createDataFrame(
        [(n,) for n in (2, 2, 3, 1, 4, None, 0, 5)], "length int"
    ).coalesce(1)
    pieces_df = pieces_df.withColumn("ids", array_repeat("length", "length"))
    packing = pack(with_conflicting_columns(pieces_df, "item", "part", "offset"), 4)
    assert collect_multiset(
        packing.pieces.filter("sequence_id IS NULL"), "length"
    ) == Counter([(None,), (0,), (5,)])
    assert collect_multiset(packing.pieces, "item", "part") == {("extra", "extra"): 8}
    expected = [((2, 2, 2, 2), (0, 2)), ((3, 3, 3, 1), (0, 3)), ((4, 4, 4, 4), (0,))]
    assert collect_multiset(packing.sequences(), "ids", "offsets") == Counter(expected)
    assert pack(pieces_df.limit(0), 4).pieces.collect() == []


def test_query_uses_at_most_one_extra_sequence_on_sample_data(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        validate_and_count_sequences(rows, 4096)
        < sum(row.length for row in rows) / 4096 + 2
    )
