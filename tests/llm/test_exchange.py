"""Test cross-partition key counts and lookups, with direct and relayed routing, against an in-memory reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourtide.llm import exchange
from hourtide.llm.exchange import Outbox, Routing

N_PARTITIONS = 100
# The minimum and maximum hash values when interpreted as uint64.
KEYS_IN_ALL_PARTITIONS = [0, -1]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63, 3_000)
    return [
        (part, key)
        for part in range(N_PARTITIONS)
        for key in [*KEYS_IN_ALL_PARTITIONS, *rng.choice(keys, 200).tolist()]
    ]


@pytest.fixture(scope="module")
def parts(spark, rows):
    return spark.createDataFrame(rows, "part long, key long")


@pytest.mark.parametrize("routing", [Routing(1), Routing(7), Routing(50, 7)])
def test_key_frequencies_are_independent_of_routing(parts, rows, routing):
    def get_keys(partition):
        return partition["key"].to_numpy().view(np.uint64)

    def with_counts(partition, inbox):
        return partition.append_column(
            "n", exchange.expand_responses(get_keys(partition), inbox)
        )

    responses = exchange.count_key_frequencies(parts, get_keys, routing)
    actual = exchange.cogroup_parts(
        parts, responses, with_counts, "part long, key long, n long"
    )
    expected = Counter(key for _, key in rows)
    assert sorted(map(tuple, actual.collect())) == sorted(
        (part, key, expected[key]) for part, key in rows
    )


def test_relays_bound_fan_out_and_fan_in_with_hot_keys(parts):
    routing = Routing(100, 10)

    def build_outbox(keys):
        keys = exchange.distinct(keys.view(np.uint64))
        return Outbox.of_rows(keys, [keys])

    def max_cell_count(cells, group_col):
        return cells.groupBy(group_col).count().agg(F.max("count")).first()[0]

    sent = exchange.map_parts(
        parts,
        lambda partition: routing.send(
            partition, build_outbox(partition["key"].to_numpy())
        ),
    )
    forwarded = routing.forward(
        sent, lambda inbox: build_outbox(*exchange.read_arrays(inbox))
    )
    assert (
        max_cell_count(sent, "sender")
        == max_cell_count(forwarded, "sender")
        == max_cell_count(forwarded, "part")
        == 10
    )


@pytest.mark.parametrize("n_keys", [0, 10**6, 10**9, 10**11, 2 * 10**13])
def test_routing_meets_min_cell_size_at_any_corpus_size(n_keys):
    routing = Routing.for_keys(n_keys)
    n_receivers = max(routing.n_lanes, -(-routing.n_shards // routing.n_lanes))
    assert exchange.KEYS_PER_SHARD // n_receivers >= exchange.MIN_KEYS_PER_CELL
    assert routing.n_shards * exchange.KEYS_PER_SHARD >= n_keys


def test_shard_slices_cover_each_key_once_and_handle_empty_input():
    keys = np.array([0, 2**63 + 5, 2**64 - 1], np.uint64)
    assert exchange.shard_slices(keys, 10) == [
        (0, slice(0, 1)),
        (5, slice(1, 2)),
        (9, slice(2, 3)),
    ]
    assert exchange.shard_slices(keys[2:], 10**9) == [(10**9 - 1, slice(0, 1))]
    assert exchange.shard_slices(keys[:0], 10) == []
