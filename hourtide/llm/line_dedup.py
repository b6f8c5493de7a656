"""Corpus-wide deduplication of runs of lines using winnowing (Schleimer et al., 2003).

A window starts at every line and is the shortest run eligible for removal. Its minimum-hash line is its fingerprint,
so identical windows always share one. Each occurrence of a fingerprint is joined only to the first occurrence,
avoiding an all-pairs join, and the match is extended in both directions. Adjacent fingerprints are at most one
window apart, so extending by one window is enough to merge their matches into runs of any length.

A short line may first occur in a different context from the one it is later duplicated in. Windows that do not match
at its first occurrence are matched against each other in a second pass, so no duplicate window is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_position,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    nvl,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourtide.llm.expressions import (
    WORD,
    document_key,
    indices,
    let,
    quoted,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from hourtide.llm.scratch import ScratchDir
from hourtide.operators.joins import join_lookup
from hourtide.session import checkpoint

MIN_LINES = 3
MIN_CHARS = 30
WHITESPACE_CHARS = " \t\v\f\r"


def _content_lines(lines: Column) -> Column:
    """Return the ``number``, ``hash`` and ``length`` of each non-blank line after trimming whitespace."""
    trimmed = transform(
        lines,
        lambda line: regexp_extract(
            line, f"(?s)[^{WHITESPACE_CHARS}](.*[^{WHITESPACE_CHARS}])?", 0
        ),
    )

    def describe_line(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("length"),
        )

    return F.filter(transform(trimmed, describe_line), lambda line: line.length > 0)


def _windows(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return the ``end`` and fingerprint index (``pick``) of the window starting at each line; null if incomplete."""

    def window_at(_: Column, start: Column) -> Column:
        n_chars, candidates, window = lit(0), [], F
        for offset in range(min_lines):
            line = get(lines, start + offset)
            n_chars += line.length
            candidates.append(
                struct(line.hash.alias("hash"), (start + offset).alias("at"))
            )
            is_complete = n_chars >= (min_chars if offset < min_lines - 1 else 0)
            min_hash_pos = array_min(array(*candidates)).at
            window = window.when(
                is_complete,
                struct(min_hash_pos.alias("pick"), (start + offset).alias("end")),
            )
        return window

    return transform(lines, window_at)


def compute_fingerprints(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per fingerprint, with its ``document``, non-blank line index (``at``) and line hash (``key``).

    ``around`` holds the hashes of the lines within ``min_lines - 1`` positions. ``windows`` holds the number of
    lines ``before`` and ``after`` the fingerprint in each window that selected it.
    """
    radius = min_lines - 1

    def select_fingerprints(lines: Column, windows: Column) -> Column:
        def build_fingerprint(line: Column, pos: Column) -> Column:
            def get_window_extent(n_before: int) -> Column:
                window = get(windows, pos - n_before)
                extent = struct(
                    lit(n_before).alias("before"), (window.end - pos).alias("after")
                )
                return when(window.pick == pos, extent)

            context = array(
                *[
                    get(lines, pos + offset).hash
                    for offset in range(-radius, radius + 1)
                ]
            )
            extents = array_compact(array(*map(get_window_extent, range(min_lines))))
            return struct(
                pos.alias("at"),
                line.hash.alias("key"),
                context.alias("around"),
                extents.alias("windows"),
            )

        return F.filter(
            transform(lines, build_fingerprint), lambda line: size(line.windows) > 0
        )

    def winnow(lines: Column) -> Column:
        return let(
            _windows(lines, min_lines, min_chars),
            lambda windows: select_fingerprints(lines, windows),
        )

    content_lines = _content_lines(split(text_or_empty(), "\n"))
    return docs.select(
        document_key().alias("document"), inline(let(content_lines, winnow))
    )


def _match_first_occurrence(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Match later occurrences of a key to the first: one row per window, with match lengths ``back`` and ``on``."""
    occurrence = struct("document", "at", "around")
    first_occurrences = (
        fingerprints.groupBy("key")
        .agg(F.min(occurrence).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    later_occurrences = join_lookup(
        fingerprints, first_occurrences.drop("n"), ["key"], "inner"
    ).filter(occurrence != col("first"))

    def count_matching_lines(direction: int) -> Column:
        positions = [radius + direction * offset for offset in range(1, radius + 1)]
        matches = [
            nvl(col("around")[i] == col("first.around")[i], lit(False))
            for i in positions
        ]
        return (array_position(array(*matches, lit(False)), False) - 1).cast("int")

    match_lengths = count_matching_lines(-1).alias("back"), count_matching_lines(
        1
    ).alias("on")
    windows = later_occurrences.select(
        "document", "at", "around", *match_lengths, inline("windows")
    )
    return windows.withColumn(
        "is_repeat", (col("back") >= col("before")) & (col("on") >= col("after"))
    )


def _find_duplicate_positions(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each ``document`` with lines to remove, and their indices (``places``) among its non-blank lines."""
    radius = min_lines - 1
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        first_pass = scratch.store(
            _match_first_occurrence(
                scratch.store(compute_fingerprints(docs, min_lines, min_chars)), radius
            )
        )
        window_hashes = F.slice(
            "around", radius + 1 - col("before"), col("before") + col("after") + 1
        )
        unmatched = first_pass.filter("NOT is_repeat").withColumns(
            {
                "key": xxhash64(window_hashes),
                "windows": array(struct("before", "after")),
            }
        )
        second_pass = _match_first_occurrence(
            unmatched.select("document", "at", "key", "around", "windows"), radius
        )
        run_positions = sequence(col("at") - col("back"), col("at") + col("on"))
        duplicates = (
            first_pass.union(second_pass)
            .filter("is_repeat")
            .select("document", explode(run_positions).alias("place"))
        )
        return checkpoint(
            duplicates.groupBy("document").agg(collect_set("place").alias("places"))
        )


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    report_col: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and record their zero-based line numbers in ``report_col``.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so short lines that repeat by chance
    are kept. Every such window seen earlier, in the same document or one with a smaller ``doc_id``, is removed
    along with the adjacent lines that its match extends over. The first occurrence of each line is always kept.

    Lines are trimmed and compared by 64-bit hash; blank lines are skipped and preserved. Null and empty texts are
    unchanged, and long texts are processed in full. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    document_col = unique_column_name(docs, "document")
    positions_col = unique_column_name(docs, "places")
    duplicates = _find_duplicate_positions(docs, min_lines, min_chars).toDF(
        document_col, positions_col
    )

    def drop_lines(lines: Column, removed_numbers: Column) -> Column:
        remaining_lines = transform(
            array_except(indices(size(lines)), removed_numbers),
            lambda number: lines[number],
        )
        return struct(
            array_join(remaining_lines, "\n").alias("text"),
            removed_numbers.alias(report_col),
        )

    def deduplicate(lines: Column) -> Column:
        removed_numbers = let(
            _content_lines(lines),
            lambda content: transform(positions_col, lambda pos: content[pos].number),
        )
        return let(
            sort_array(removed_numbers), lambda numbers: drop_lines(lines, numbers)
        )

    # Use a shuffle hash join to avoid sorting the texts.
    joined = docs.join(
        duplicates.hint("shuffle_hash"), document_key() == col(document_col), "left"
    )
    unchanged = struct("text", array().cast("array<int>").alias(report_col))
    result = when(col(positions_col).isNull(), unchanged).otherwise(
        let(split("text", "\n"), deduplicate)
    )
    return with_struct_fields(joined, result).drop(document_col, positions_col)


def remove_duplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply ``dedup_lines`` without the report column, dropping documents that lost lines and have no words left."""
    report_col = unique_column_name(docs, "removed_lines")
    deduplicated = dedup_lines(docs, min_lines, min_chars, report_col)
    return deduplicated.filter(
        (size(report_col) == 0) | col("text").rlike(WORD)
    ).select(*map(quoted, docs.columns))
