"""Distributed connected components using hooking and pointer jumping.

Both sides of every join are materialized, so adaptive query execution can split partitions skewed by a high-degree root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from hourtide.llm.scratch import ScratchDir
from hourtide.operators.joins import with_merge_hint


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the root of each node in ``node_col``. A node missing from ``roots`` is its own root."""
    joined_df = df.join(
        with_merge_hint(roots.toDF("_node", "_root")),
        col(node_col) == col("_node"),
        "left",
    )
    return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def find_roots(forest: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Resolve materialized, acyclic ``node, parent`` rows to ``node, root``. Each iteration halves all path lengths."""
    while True:
        ancestors = scratch.store(
            with_root(forest.toDF("node", "parent"), forest, "parent", "root")
        )
        forest = ancestors.select("node", "root")
        if not ancestors.filter("root != parent").count():
            return forest


def merge_components(
    roots: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Merge the components connected by the materialized ``edges`` (``left``, ``right``) and return the updated roots.

    Each iteration hooks every root onto its smallest adjacent root, if that root is smaller than itself.
    """
    while True:
        root_edges = with_root(
            with_root(edges, roots, "left", "left"), roots, "right", "right"
        )
        ordered_endpoints = greatest("left", "right").alias("left"), least(
            "left", "right"
        ).alias("right")
        edges = scratch.store(
            root_edges.select(*ordered_endpoints).filter("left != right")
        )
        if not edges.count():
            return roots
        merged_roots = find_roots(
            scratch.store(edges.groupBy("left").agg(F.min("right").alias("right"))),
            scratch,
        )
        roots = scratch.store(
            with_root(roots, merged_roots, "root", "root").union(merged_roots)
        )
