"""Test quality statistics against a pure-Python reference, and learned rules against the ground truth."""

import re
from collections import Counter

import numpy as np

from hourtide.llm import queries
from hourtide.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from hourtide.llm.quality import apply_quality_rules, learn_quality_rules
from hourtide.llm.tables import read_table
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_document_rows,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeats = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeats > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    repetitive_text = (
        f"{make_random_text(1, 9)} {make_random_text(2, 42)} {make_random_text(1, 9)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\nx #<a>|&",
        repetitive_text,
        repetitive_text[3:],
        make_random_text(3, 60_000, 4),
    ]
    rows = make_document_rows([*texts, make_random_text(4, 20)])
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept", "words"),
        DecisionList(),
    )
    assert collect_multiset(result_df, *BASE_COLUMNS) == Counter(
        compute_base_statistics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed OR words != 'extra'").collect() == []
    assert "Exchange" not in support.get_physical_plan(result_df)
    support.assert_no_python_udfs(result_df)


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))
    train_labels, test_labels = (
        (features["a"] > 0.8) | (features["b"] > 0.6) & (features["c"] <= 0.3)
        for features in (train, test)
    )
    rules = learn_decision_list(train, train_labels ^ (rng.random(4000) < 0.05)).rules
    assert (
        np.any([rule.matches(test) for rule in rules], axis=0) == test_labels
    ).mean() > 0.98 and len(rules) <= 4
    assert learn_decision_list(train, rng.random(4000) < 0.1) == DecisionList()


def test_rejected_by_reports_first_matching_rule(spark):
    high_word_count = Threshold("n_words", ">", 25)
    mostly_uppercase = Threshold("capital_share", ">", 0.5)
    rows = [
        (1, make_random_text(1, 30).replace("w", "WWWWW")),
        (2, make_random_text(1, 30)),
        (3, make_random_text(1, 25)),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows),
        DecisionList(
            (Rule((high_word_count, mostly_uppercase)), Rule((high_word_count,)))
        ),
    )
    expected = [
        (1, "n_words > 25 AND capital_share > 0.5", False),
        (2, "n_words > 25", False),
        (3, None, True),
    ]
    assert collect_multiset(result_df, "doc_id", "rejected_by", "kept") == Counter(
        expected
    )


def test_learns_no_rules_from_empty_input_or_unusable_labels(spark):
    labels_df = spark.createDataFrame(
        [(0, None), (None, 0), (1, 1), (1, 1)], "doc_id long, quality int"
    )
    assert (
        learn_quality_rules(
            with_conflicting_columns(
                documents(spark, make_document_rows(EDGE_CASE_TEXTS)), "quality"
            ),
            labels_df,
        )
        == DecisionList()
    )
    assert (
        apply_quality_rules(
            documents(spark, []), learn_quality_rules(documents(spark, []), labels_df)
        ).collect()
        == []
    )


def test_held_out_accuracy(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.001", "sf0.01")
    docs_df, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_rows = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), rules
    ).collect()
    assert (
        np.mean([(row.rejected_by is None) == row.quality for row in held_out_rows])
        >= 0.97
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = Counter(
        compute_base_statistics(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
    )
    assert (
        collect_multiset(queries.quality_verdicts(spark, sample_dir), *BASE_COLUMNS)
        == expected
    )
