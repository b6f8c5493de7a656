"""Test winnowing-based line deduplication against a brute-force reference implementation."""

import random
from collections import Counter

from hourtide.llm import queries
from hourtide.llm.line_dedup import (
    dedup_lines,
    compute_fingerprints,
    remove_duplicate_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_multiset,
    documents,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LONG_LINE = make_random_text(0, 60)


def find_repeated_lines(texts, min_lines, min_chars):
    """Return the required and allowed removals as sets of ``(doc_id, line number)``.

    A window qualifies once it reaches ``min_lines`` or ``min_chars``. The lines of any qualifying window seen
    earlier may be removed; they must be removed if it is the shortest one starting at its position.
    """
    seen = set()
    required_removals = set()
    allowed_removals = set()
    for doc_id, text in sorted(texts.items()):
        lines = [
            (number, line.strip(" \t\v\f\r"))
            for number, line in enumerate(text.split("\n"))
        ]
        lines = [(number, line) for number, line in lines if line]
        for start in range(len(lines)):
            windows = [
                lines[start:end]
                for end in range(start + 1, min(start + 2 * min_lines, len(lines)) + 1)
            ]
            windows = [
                window
                for window in windows
                if len(window) >= min_lines
                or sum(len(line) for _, line in window) >= min_chars
            ]
            for window in windows:
                content = tuple(line for _, line in window)
                positions = {(doc_id, number) for number, _ in window}
                if content in seen:
                    allowed_removals |= positions
                    required_removals |= positions if window is windows[0] else set()
                seen.add(content)
    return required_removals, allowed_removals


def assert_removes_duplicate_lines(result_df, texts, min_lines, min_chars):
    rows = result_df.collect()
    required_removals, allowed_removals = find_repeated_lines(
        texts, min_lines, min_chars
    )
    assert (
        required_removals
        and required_removals
        <= {(row.doc_id, number) for row in rows for number in row.removed_lines}
        <= allowed_removals
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        lines = texts[row.doc_id].split("\n")
        assert row.text == "\n".join(
            line for number, line in enumerate(lines) if number not in row.removed_lines
        )


def test_removes_all_duplicate_windows_with_few_distinct_lines(spark, no_broadcasts):
    rng = random.Random(0)
    lines = [*"abcdefg", "", " a ", "longer", "the longest"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(25)))
        for doc_id in range(150)
    }
    assert_removes_duplicate_lines(
        dedup_lines(documents(spark, list(texts.items())), 4, 12), texts, 4, 12
    )


def test_dedup_lines_handles_edge_cases(spark):
    long_text = "\n".join(map(str, range(20_000)))
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, f"Hi.\n{LONG_LINE}\nBye.", f"Hi.\n{LONG_LINE}\nBye.")] * 2,
        (21, f"Mine.\nHi.\n\n  {LONG_LINE}\r\nBye.\nMine too.", "Mine.\n\nMine too."),
        (21, "Hi.\nBye.", "Hi.\nBye."),
        (None, LONG_LINE, ""),
        (22, "x\n" * 5000, "x\n"),
        (23, long_text, long_text),
        (24, f"new\n{long_text}", "new"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "document",
        "places",
        "removed_lines",
    )
    result_df = dedup_lines(docs_df)
    assert collect_multiset(result_df, "doc_id", "text", "places") == Counter(
        (doc_id, expected_text, "extra") for doc_id, _, expected_text in cases
    )
    assert_no_python_udfs(result_df)


def test_winnowing_keeps_a_fraction_of_the_lines(spark):
    fingerprints_df = compute_fingerprints(
        documents(spark, [(1, "\n".join(map(str, range(2000))))]), 7, 1000
    )
    assert 2000 / 7 <= fingerprints_df.count() < 0.3 * 2000
    assert_no_python_udfs(fingerprints_df)


def test_drops_fully_duplicated_documents_and_keeps_already_empty_ones(spark):
    docs_df = documents(spark, [(2, LONG_LINE), (1, LONG_LINE), (3, ""), (4, None)])
    assert collect_multiset(remove_duplicate_lines(docs_df), "*") == Counter(
        [(1, LONG_LINE), (3, ""), (4, None)]
    )
    assert remove_duplicate_lines(docs_df.limit(0)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert_removes_duplicate_lines(
        queries.deduplicated_lines(spark, sample_dir), texts, 3, 30
    )
