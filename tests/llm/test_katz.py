"""Test the sharded Katz backoff model against a recursive in-memory reference implementation."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from hourtide.llm import queries
from hourtide.llm.katz import good_turing_discounts, score_texts, train_katz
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


def ngrams(text, n):
    tokens = [*[" start"] * (n - 1), *split_lowercase_words(text), " end"]
    return [
        (tuple(tokens[i : i + n - 1]), tokens[i + n - 1])
        for i in range(len(tokens) - n + 1)
    ]


def build_reference_model(texts, order):
    """Return a function that computes the Katz backoff probability of a token given its context."""
    context_counts = defaultdict(Counter)
    count_of_counts = defaultdict(Counter)
    for context, token in (
        gram for text in texts for n in range(1, order + 1) for gram in ngrams(text, n)
    ):
        context_counts[context][token] += 1
    for context, counts in context_counts.items():
        count_of_counts[len(context)].update(counts.values())
    discounts = {
        length: good_turing_discounts(counts)
        for length, counts in count_of_counts.items()
    }

    @cache
    def get_probs_and_backoff_weight(context):
        discounted = {
            token: count * discounts[len(context)][min(count, 6)]
            for token, count in context_counts[context].items()
        }
        total = context_counts[context].total() + (
            discounted == context_counts[context]
        )
        lower_order_mass = (
            sum(probability(context[1:], token) for token in discounted)
            if context
            else 0
        )
        return {token: count / total for token, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(context, token):
        seen_probs, backoff_weight = get_probs_and_backoff_weight(context)
        return seen_probs.get(token) or backoff_weight * (
            probability(context[1:], token) if context else 1
        )

    return probability


def test_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        count_of_counts[count] * count * (1 - discounts[count])
        for count in count_of_counts
    ) == pytest.approx(count_of_counts[1])
    assert good_turing_discounts({}).tolist() == [1] * 7


@pytest.mark.parametrize(
    ("keys_per_shard", "is_relayed"), [(5000, False), (2000, True)]
)
def test_sharded_trigram_scores_match_reference_with_edge_cases(
    spark, keys_per_shard, is_relayed
):
    train_rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            make_random_text(0, 20_000),
            *(make_random_text(seed, 60) for seed in range(1, 30)),
        ]
    )
    texts = [
        *(text for _, text in train_rows),
        make_random_text(99, 300),
        "never seen w1 w1 unheard",
    ]
    model = train_katz(
        documents(spark, train_rows),
        order=3,
        block_bytes=3000,
        keys_per_shard=keys_per_shard,
    )
    assert (model.routing.n_lanes > 1) == is_relayed
    scored = score_texts(
        with_conflicting_columns(
            documents(spark, list(enumerate(texts))), "score", "part", "rows"
        ),
        model,
        2000,
    )

    probability = build_reference_model([text for _, text in train_rows], 3)
    expected = [
        sum(log10(probability(*gram)) for gram in ngrams(text, 3)) for text in texts
    ]
    rows = sorted(scored.collect())
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert {(row.part, row.rows) for row in rows} == {("extra", "extra")}

    vocabulary = {token for _, text in train_rows for _, token in ngrams(text, 1)} | {
        " unknown"
    }
    for context in [
        (),
        ("w1",),
        ("w1", "w2"),
        (" start", " start"),
        ("never", "w1"),
        ("never", "seen"),
    ]:
        assert sum(
            probability(context, token) for token in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_handles_empty_input(spark):
    empty_model = train_katz(documents(spark, []), order=1)
    assert collect_multiset(
        score_texts(documents(spark, [(None, "a b")] * 2), empty_model), "*"
    ) == {(None, 3, 0, 0.0, 0.0): 2}
    assert score_texts(documents(spark, []), empty_model).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    unigram_counts = Counter(
        token for text in train_texts.values() for _, token in ngrams(text, 1)
    )
    probability = build_reference_model(train_texts.values(), 2)
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    rows = queries.language_model_scores(spark, sample_dir).collect()
    for row in rows:
        bigrams = ngrams(texts[row.doc_id], 2)
        token_counts = [unigram_counts[token] for _, token in bigrams]
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert row.score == pytest.approx(
            sum(log10(probability(*gram)) for gram in bigrams)
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
