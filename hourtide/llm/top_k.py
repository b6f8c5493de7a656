"""Exact top-k search by inner product, with branch and bound over columns (de Vries et al., 2002).

Queries and candidates are partitioned into blocks of bounded size, and each pair of a query block and a candidate
block is searched in one call, with the candidates in columnar layout. Scores are accumulated a few dimensions at a
time, in descending order of the query's component magnitudes. After each step, candidates whose upper bound can no
longer reach the top k are pruned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
)

from hourtide.llm.expressions import indices, sum_array

DIMENSIONS_PER_STEP = 16
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096

# Inner products fit in 64 bits when both squared L2 norms are below this limit.
MAX_L1_NORM = 2.0**62
ROUNDING_SAFETY_FACTOR = 1 + 1e-9


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def best_candidates(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` candidates in ``active``, breaking ties by earlier position.

    ``columns`` has one row per dimension, and ``sq_norms`` holds each candidate's squared L2 norm. By Cauchy-Schwarz,
    the remaining dimensions add at most the product of the query's and the candidate's norms over those dimensions.
    """
    remaining = np.argsort(-np.abs(query))[: np.count_nonzero(query)]
    scores = np.zeros(len(active), np.int64)
    sq_norms = sq_norms[active]
    while len(remaining):
        step_dims = remaining[:DIMENSIONS_PER_STEP]
        remaining = remaining[DIMENSIONS_PER_STEP:]
        values = columns[step_dims].take(active, axis=1)
        scores += np.einsum("d,dc->c", query[step_dims], values)
        sq_norms -= np.einsum("dc,dc->c", values, values)
        if len(active) > k:
            current_top = np.argpartition(scores, -k)[-k:]
            threshold = (
                scores[current_top]
                + query[remaining] @ columns[np.ix_(remaining, active[current_top])]
            ).min()
            residual_bound = (
                np.sqrt(sq_norms * float(query[remaining] @ query[remaining]))
                * ROUNDING_SAFETY_FACTOR
            )
            keep_mask = scores + residual_bound.astype(np.int64) >= threshold
            active = active[keep_mask]
            scores = scores[keep_mask]
            sq_norms = sq_norms[keep_mask]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return active[top_indices], scores[top_indices]


def _to_columnar(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per dimension, zero-padding shorter vectors."""
    columns = np.zeros((n_dimensions, len(vectors)), np.int64)
    columns.T[np.arange(n_dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return columns


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        vector_arrays = [
            table["vector"].combine_chunks() for table in (queries, candidates)
        ]
        n_dimensions = max(
            vectors.value_lengths().to_numpy().max() for vectors in vector_arrays
        )
        query_columns, columns = (
            _to_columnar(vectors, n_dimensions) for vectors in vector_arrays
        )
        ids = candidates["vec_id"].to_numpy()
        sq_norms = np.einsum("dc,dc->c", columns, columns)
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), query_columns.T, strict=True
        ):
            top_indices, scores = best_candidates(
                query, columns, sq_norms, np.flatnonzero(ids != query_id), k
            )
            results.append(
                np.stack(
                    [np.full(len(top_indices), query_id), ids[top_indices], scores]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid vectors with their block id in ``block_col``, and the number of blocks."""
    sq_norm = sum_array(transform("vector", lambda x: F.pow(x, 2)), 0.0)
    typed_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & (sq_norm < MAX_L1_NORM))
    n_blocks = max(1, -(-vectors.count() // block_size))
    return (
        valid_df.distinct().withColumn(
            block_col, pmod(F.hash("vec_id", "vector"), lit(n_blocks))
        ),
        n_blocks,
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` candidates per query with the highest inner products, as ``query_id, rank, vec_id, score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Rows are deduplicated, queries with the same id share a ranking, and shorter
    vectors are zero-padded. A row is dropped if its id, its vector or a component is null, or if its scores could
    overflow 64 bits. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", queries_per_block)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    queries = queries.withColumn(
        "candidate_block", explode(indices(lit(n_candidate_blocks)))
    )
    candidates = candidates.withColumn(
        "query_block", explode(indices(lit(n_query_blocks)))
    )

    # This stage is CPU-bound, so set the partition count explicitly to stop AQE from coalescing by data size.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["query_block", "candidate_block"]
    query_groups, candidate_groups = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (queries, candidates)
    )
    block_results = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
