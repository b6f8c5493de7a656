"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hourtide.llm import queries
from hourtide.llm.components import merge_components
from hourtide.llm.jaccard import (
    JaccardJoin,
    difference_lower_bounds,
    compute_signatures,
)
from hourtide.llm.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    split_lowercase_words,
    make_document_rows,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_clusters(rows, shingle_size=5, threshold_percent=75):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in (split_lowercase_words(text) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids = [doc_id for doc_id, _ in rows]
    label_id_pairs = sorted(
        (pair for pair in zip(labels, doc_ids, strict=True) if pair[1] is not None),
        reverse=True,
    )
    return Counter(
        zip(
            doc_ids,
            map(len, shingle_sets),
            map(dict(label_id_pairs).get, labels),
            strict=True,
        )
    )


def make_near_duplicates(seed, n_words, n_variants):
    """Generate texts near the similarity threshold by deleting, appending or inserting words in earlier variants."""
    rng = random.Random(seed)
    variants = [make_random_text(seed, n_words).split()]
    while len(variants) < n_variants:
        words = list(rng.choice(variants))
        k = rng.randrange(1, 2 + len(words) // 3)
        edits = [
            words[k:],
            words + make_random_text(rng.random(), k).split(),
            words[:k] + ["x"] + words[k:],
        ]
        variants.append(rng.choice(edits))
    return [" ".join(words) for words in variants]


def test_sets_share_a_signature_with_valid_difference_lower_bound():
    rng = np.random.default_rng(0)
    for n_differences in list(range(34)) * 10:
        shingles = rng.integers(0, 2**64, 70, np.uint64)
        split = rng.integers(n_differences + 1)
        a, b = (
            compute_signatures(np.sort(subset), 17)
            for subset in (shingles[split:], shingles[: 70 - n_differences + split])
        )
        order = rng.permutation(len(a))
        assert difference_lower_bounds(order)[(a == b)[order]][0] <= n_differences


@pytest.mark.parametrize(
    ("n_words", "percent", "keys_per_shard"),
    [(5, 75, 20_000), (5, 75, 4_000), (1, 45, 20_000)],
)
def test_components_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, n_words, percent, keys_per_shard
):
    near_duplicates = [
        text
        for size in (7, 12, 30, 66, 125, 260)
        for text in make_near_duplicates(size, size, 40)
    ]
    shared_prefix_texts = [
        f"{make_random_text(1, 60)} {make_random_text(seed, seed % 25)}"
        for seed in range(500, 560)
    ]
    sequential_texts = [
        " ".join(f"n{i}" for i in range(length)) for length in (64, 84, 111)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        *near_duplicates,
        *shared_prefix_texts,
        *sequential_texts,
        *make_near_duplicates(2, 20_000, 3),
    ]
    random.Random(0).shuffle(texts)
    rows = make_document_rows(texts)
    join = JaccardJoin(
        n_words, percent, block_bytes=40_000, keys_per_shard=keys_per_shard
    )
    actual = join.components(
        with_conflicting_columns(documents(spark, rows), "document", "size")
    )
    assert collect_multiset(actual, "*") == brute_force_clusters(rows, n_words, percent)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_random_text(1, 100)
    rows = [
        (None, text),
        (7, text),
        *[(3, f"{text} more")] * 2,
        (3, "other"),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    deduplicated = JaccardJoin().drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "document")
    )
    assert collect_multiset(deduplicated, "doc_id", "text", "document") == Counter(
        (*row, "extra") for row in rows[3:]
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_long_chain_merges_into_one_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = spark.createDataFrame(
        list(zip(nodes, nodes[1:], strict=False)), "left long, right long"
    )
    with ScratchDir(spark, "test") as scratch:
        roots = merge_components(edges.limit(0).toDF("node", "root"), edges, scratch)
        assert collect_multiset(roots, "node", "root") == Counter(
            (node, 0) for node in range(1, 40)
        )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert collect_multiset(
        queries.near_duplicate_components(spark, sample_dir), "*"
    ) == brute_force_clusters(rows)
