"""Secret detection and redaction using regex patterns and a randomness model.

Two character-level Markov chains are trained on labelled strings: one on random keys, the other on ordinary words
and identifiers. Any long run of key characters that is far more likely under the first is reported, which catches
key formats that no pattern covers. Counting and scanning use Spark expressions; scanning requires no shuffle.
"""

from __future__ import annotations

import codecs
import json
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    element_at,
    encode,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    least,
    length,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hourtide.llm.expressions import (
    let,
    running,
    sum_array,
    text_or_empty,
    with_struct_fields,
)

# Credential assignments, cloud access key ids and long hexadecimal strings.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
N_KEY_CHARACTERS = 66
WORD_PAIR = rf"(?<!{KEY_CHARACTER})[a-z]{{1,40}} [a-z]{{1,40}}(?!{KEY_CHARACTER})"
N_CODES = 128  # States are ASCII codes; 0 is the start state.
SMOOTHING = 0.5
MIN_RANDOM_LENGTH = 20
MIN_LOG_RATIO = 12.0


def _transitions(string: Column) -> Column:
    """Encode each character transition as ``previous_code * N_CODES + code``."""

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: coalesce(get(codes, i - 1), lit(0)) * N_CODES + code
        )

    return let(
        transform(
            split(string, ""), lambda char: least(F.ascii(char), lit(N_CODES - 1))
        ),
        encode_bigrams,
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, random versus ordinary, for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, string: Column) -> Column:
        """Return the log-likelihood ratio of ``string`` under the random versus the ordinary chain, in nats."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return sum_array(
            transform(_transitions(string), lambda transition: lookup[transition]), 0.0
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all ``samples``, which have a ``string`` column and an ``is_random`` label.

    Rows with a null are ignored. With no samples the chains are identical, so the model detects nothing. At most
    ``2 * N_CODES ** 2`` counts are collected to the driver.
    """
    labelled = (
        samples.select("string", col("is_random").cast("int"))
        .dropna()
        .filter("string != ''")
    )
    counts_df = (
        labelled.select("is_random", explode(_transitions(col("string"))))
        .groupBy("is_random", "col")
        .count()
    )
    counts = np.zeros((2, N_CODES, N_CODES))
    for is_random, transition, count in counts_df.collect():
        counts[is_random].flat[transition] = count
    ordinary, random = np.log(
        (counts + SMOOTHING)
        / (counts.sum(axis=2, keepdims=True) + SMOOTHING * N_KEY_CHARACTERS)
    )
    return RandomnessModel(tuple((random - ordinary).ravel().round(4).tolist()))


def samples_from_corpus(
    docs: DataFrame, max_documents: int = 500, max_phrases: int = 10_000
) -> DataFrame:
    """Generate labelled samples from at most ``max_phrases`` word pairs in an unlabelled corpus.

    Ordinary samples are the pairs formatted in common identifier styles. Random samples are their digests in common
    key encodings. The pairs are sampled by hash from at most ``max_documents`` texts.
    """
    sampled_hashes = (
        docs.select(xxhash64("text").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select("text").join(
        broadcast(sampled_hashes), xxhash64("text") == col("draw"), "left_semi"
    )
    pairs = regexp_extract_all(lower("text"), lit(WORD_PAIR), 0)
    phrases = (
        texts.select(explode(pairs).alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"), "phrase")
    )

    snake_case = translate("phrase", " ", "_")
    digest = sha1("phrase")
    identifiers = [
        translate("phrase", " ", ""),
        translate("phrase", " ", "-"),
        translate("phrase", " ", "/"),
        translate(initcap("phrase"), " ", ""),
        upper(snake_case),
        concat_ws(
            "_",
            snake_case,
            (crc32(col("phrase").cast("binary")) % 10_000).cast("string"),
        ),
    ]
    base64 = translate(F.base64(unhex(sha2("phrase", 384))), "=", "")
    random_keys = [
        digest,
        upper(digest),
        base64,
        translate(reverse(base64), "+/", "-_"),
    ]
    samples = [
        struct(string.alias("string"), lit(is_random).alias("is_random"))
        for is_random, strings in [(False, identifiers), (True, random_keys)]
        for string in strings
    ]
    return phrases.limit(max_phrases).select(inline(array(*samples)))


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )
            return when(
                match.isNotNull() & (predicate(match) if predicate else lit(True)),
                struct(*fields),
            )

        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = array_compact(
            zip_with(matches, running(lengths, operator.add), to_span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _find_secret_spans(
    model: RandomnessModel, min_length: int, min_ratio: float
) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, PATTERNS["assign"], 2)) >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return model.log_likelihood_ratio(match) > min_ratio

    def with_kind_name(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    text = text_or_empty()
    spans = concat(
        _match_spans(text, "assign", PATTERNS["assign"], has_long_value),
        _match_spans(text, "access", PATTERNS["access"]),
        _match_spans(text, "hex", PATTERNS["hex"]),
        _match_spans(text, RANDOM, f"{KEY_CHARACTER}{{{min_length},}}", looks_random),
    )
    return transform(sort_array(spans), with_kind_name)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_RANDOM_LENGTH,
    min_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each match in ``text``.

    Reports matches of ``PATTERNS`` and, with kind ``random``, each run of at least ``min_length`` key characters
    whose log-likelihood ratio exceeds ``min_ratio``. Spans of different kinds may overlap; they are sorted by start,
    then in ``KINDS`` order. Null and empty texts have no spans, and long texts are not truncated. Every input row,
    including duplicates, produces one output row.
    """
    return with_struct_fields(
        docs, struct(_find_secret_spans(model, min_length, min_ratio).alias("secrets"))
    )


def redact(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_RANDOM_LENGTH,
    min_ratio: float = MIN_LOG_RATIO,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` finds in ``text`` with ``mask``, merging overlaps. Nulls are preserved."""

    def mask_spans(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = lit(codecs.BOM_UTF32_BE)
            return decode(
                concat(
                    byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def prefix_and_mask(span: Column, i: Column) -> Column:
            prev_end = nvl(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), lit(mask)),
            )

        return concat_ws(
            "",
            transform(spans, prefix_and_mask),
            slice_text(element_at(max_ends, -1), length("text")),
        )

    def redact_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be located without scanning the text before it.
        encoded = encode("text", "UTF-32")
        running_max_ends = running(spans.end, greatest)
        masked = let(
            encoded,
            lambda utf32: let(
                running_max_ends, lambda max_ends: mask_spans(spans, utf32, max_ends)
            ),
        )
        return when(size(spans) > 0, masked).otherwise(col("text"))

    return docs.withColumn(
        "text", let(_find_secret_spans(model, min_length, min_ratio), redact_text)
    )
