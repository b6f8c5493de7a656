"""Quality filtering: text statistics, two fixed thresholds, and a decision list learned from labelled documents.

Statistics and rules are row-level Spark expressions, so evaluating a corpus needs no shuffle and no Python UDFs.
Each rejected document records the rule that rejected it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourtide.llm.decision_list import DecisionList, learn_decision_list
from hourtide.llm.expressions import (
    WORD,
    indices,
    let,
    sum_array,
    text_or_empty,
    with_struct_fields,
)

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Regex character classes to count, without the enclosing brackets.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
    "n_marks": ".,;:!?",
}


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_ngrams, i - 1).window) | (
                entry.window == get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return sum_array(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
            )
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", *[words[start + i] for i in range(REPEAT_WINDOW)])

    return let(
        transform(indices(size(words) - REPEAT_WINDOW + 1), ngram_at),
        count_repeated_words,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``. All counts are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` and the keys of ``CHARACTER_CLASSES``.
    """
    text = text_or_empty()

    def compute_statistics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_words_in_repeats),
            **{
                name: _count_characters(parts.unusual, char_class)
                for name, char_class in CHARACTER_CLASSES.items()
            },
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    text_parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Most characters belong to no class, so strip them once instead of rescanning them for each class.
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    return with_struct_fields(docs, let(text_parts, compute_statistics))


def features() -> dict[str, Column]:
    """Return the feature expressions available to rules, derived from the ``with_statistics`` columns."""

    def ratio(numerator_col: str, denominator_col: str) -> Column:
        return col(numerator_col) / greatest(col(denominator_col), lit(1))

    return {
        "n_words": col("n_words"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mark_share": ratio("n_marks", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that identify documents with ``quality`` 0 in ``labels``, using at most ``max_examples`` examples.

    Examples are sampled by a hash of ``doc_id``. Null ids and labels are ignored, a document with multiple labels
    takes the lowest, and duplicate rows count once. No rules are learned unless both classes are present.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(doc_labels.orderBy(*sample_order).limit(max_examples)), "doc_id"
    )
    feature_vector = array(
        *[feature.cast("double") for feature in features().values()]
    ).alias("values")
    examples = (
        with_statistics(labelled).select("doc_id", "quality", feature_vector).distinct()
    )
    rows = examples.orderBy(*sample_order, "values").take(max_examples)
    feature_matrix = np.array([row["values"] for row in rows]).reshape(
        -1, len(features())
    )
    is_low_quality = np.array([row.quality == 0 for row in rows], bool)
    return learn_decision_list(
        dict(zip(features(), feature_matrix.T, strict=True)), is_low_quality
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics columns, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or more
    than ``MAX_REPEAT_PERCENT`` percent of its words in repeated n-grams. It is kept if it passes both and no rule
    matches. Texts of any length are processed in full. Returns one row per input row, including duplicates.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    checks = {"base_failed": base_failed, "rejected_by": rules.first_match(features())}
    evaluated = with_statistics(docs).withColumns(checks)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
