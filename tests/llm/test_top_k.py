"""Test pruned top-k search against brute-force scoring of all pairs."""

from collections import Counter

import duckdb
import numpy as np
from pyspark.sql.functions import lit

from hourtide.llm import queries
from hourtide.llm.top_k import best_candidates, quantise, top_k
from tests.llm.support import collect_multiset, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidate_rows
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        )


def test_pruning_is_exact_with_ties_and_large_scores():
    rng = np.random.default_rng(0)
    for max_abs_value in (1, 100, 2**27):
        candidates = rng.integers(-max_abs_value, max_abs_value + 1, (70, 200)).repeat(
            2, axis=1
        )
        for query in candidates.T[:40]:
            top_indices, scores = best_candidates(
                query, candidates, (candidates**2).sum(axis=0), np.arange(400), 5
            )
            expected = np.argsort(-(query @ candidates), kind="stable")[:5]
            assert (
                top_indices.tolist() == expected.tolist()
                and scores.tolist() == (query @ candidates)[expected].tolist()
            )


def test_top_k_handles_multiple_blocks_and_edge_cases(spark):
    valid_rows = [
        *enumerate(np.random.default_rng(1).integers(-2, 3, (90, 40)).tolist()),
        (100, []),
        (110, [5, -5]),
    ]
    invalid_rows = [
        (None, [9] * 40),
        (120, None),
        (130, [9, None]),
        (140, [2**40] * 40),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows + valid_rows[:20], SCHEMA),
        "score",
        "query_block",
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        4,
        queries_per_block=6,
        candidates_per_block=30,
    )
    expected = brute_force_top_k(
        [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 4
    )
    assert collect_multiset(
        result_df, "query_id", "rank", "vec_id", "score"
    ) == Counter(expected)


def test_top_k_handles_fewer_than_k_candidates(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], SCHEMA).coalesce(1)
    assert collect_multiset(top_k(vectors_df, vectors_df, 5), "*") == Counter(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == top_k(vectors_df.limit(0), vectors_df, 5).collect()
        == []
    )


def test_quantise_rounds_components_down(spark):
    vector = lit([0.999, -0.001, None, float("nan"), float("-inf"), 1e30])
    assert spark.range(1).select(quantise(vector, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    sql_result = duckdb.read_parquet(f"{sample_dir}/embeddings.parquet").query(
        "embeddings", queries.NEAREST_VECTORS_SQL
    )
    expected = Counter(
        tuple(row.values()) for row in sql_result.to_arrow_table().to_pylist()
    )
    assert (
        expected
        and collect_multiset(
            queries.nearest_vectors(spark, sample_dir), *sql_result.columns
        )
        == expected
    )
