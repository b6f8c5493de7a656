"""Test the language classifier's gradients, held-out accuracy and edge-case handling."""

import random

import numpy as np
import pytest

from hourtide.llm import queries
from hourtide.llm.language import (
    ByteNetwork,
    split_into_windows,
    identify_language,
    filter_by_language_score,
    train_language_classifier,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)

# Two synthetic languages with the same letters, so only letter order distinguishes them.
SYLLABLES = {"forward": ["kat", "rin", "som"], "backward": ["tak", "nir", "mos"]}


def make_language_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_language_text(language, 5 + 3 * seed, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return spark.createDataFrame(
        [*rows, (None, "null"), ("123", "digits"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def network(labelled):
    return train_language_classifier(labelled, per_language=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained(list("abc"), rng)
    network = ByteNetwork(
        initial_network.languages,
        [weight.astype(float) for weight in initial_network.weights],
    )
    windows, _, _ = split_into_windows(
        rng.integers(0, 200, 700).astype(np.uint8), np.array([0, 700])
    )
    labels = np.arange(3)
    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=weight.shape) * (gradient != 0)
        loss_before = -np.log(network.probabilities(windows).diagonal()).mean()
        weight += step
        loss_after = -np.log(network.probabilities(windows).diagonal()).mean()
        assert (
            loss_after - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)
            and loss_after != loss_before
        )


def test_handles_edge_cases_and_classifies_full_text(spark, network):
    mixed_text = f"{make_language_text('forward', 5000)} {make_language_text('backward', 50_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        *[(None, make_language_text("forward", 30, 77))] * 2,
        (5, mixed_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang")
    predictions = identify_language(docs, network)
    expected = {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
        (None, "forward"): 2,
        (5, "backward"): 1,
    }
    assert collect_multiset(predictions, "doc_id", "lang_pred") == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1
        for row in predictions.collect()
    )
    assert collect_multiset(
        filter_by_language_score(docs, network), "doc_id", "score"
    ) == {(None, "extra"): 2, (5, "extra"): 1}
    assert "Exchange" not in get_physical_plan(predictions)


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, network):
    retrained = train_language_classifier(
        labelled.union(labelled).repartition(3), per_language=200
    )
    assert retrained.languages == ["backward", "forward"] and all(
        map(np.array_equal, retrained.weights, network.weights)
    )


def test_handles_empty_input(spark, labelled, network):
    empty_model = train_language_classifier(labelled.limit(0))
    docs = documents(spark, [(1, "abc"), (2, "1")])
    assert collect_multiset(
        identify_language(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert collect_multiset(filter_by_language_score(docs, empty_model), "doc_id") == {
        (1,): 1
    }
    assert identify_language(documents(spark, []), network).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
