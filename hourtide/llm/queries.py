"""Predefined queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2, size, transform, xxhash64

from hourtide.llm import secrets
from hourtide.llm.expressions import text_or_empty
from hourtide.llm.jaccard import JaccardJoin
from hourtide.llm.katz import score_texts, train_katz
from hourtide.llm.language import identify_language, train_language_classifier
from hourtide.llm.line_dedup import dedup_lines
from hourtide.llm.packing import pack
from hourtide.llm.pieces import PieceModel, encode_pieces
from hourtide.llm.quality import apply_quality_rules, learn_quality_rules
from hourtide.llm.tables import in_fold, read_table, tokenizer_file
from hourtide.llm.tokens import count_tokens, token_pieces
from hourtide.llm.top_k import quantise, top_k

SEQUENCE_LENGTH = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document pieces into training sequences and return each piece's placement."""
    vocab_path = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    pieces = token_pieces(
        _texts(spark, data_dir),
        vocab_path,
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
        with_ids=False,
    )
    return pack(pieces, SEQUENCE_LENGTH).pieces


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(
        _texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_stride == 0), vectors, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id)::INTEGER AS rank
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base limits and the rules learned from ``labels``."""
    docs = _texts(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    docs = _texts(spark, data_dir)
    return secrets.scan_secrets(
        docs, secrets.train_randomness_model(secrets.samples_from_corpus(docs))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    model = PieceModel(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_pieces(
        _texts(spark, data_dir).withColumn("text_hash", xxhash64(text_or_empty())),
        model,
    )
    round_trip = xxhash64(model.decoded(col("ids"))) == col("text_hash")
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model trained with a 10% holdout."""
    docs = _texts(spark, data_dir).withColumn("held_out", in_fold(0, 10))
    model = train_katz(docs.filter("NOT held_out"), order)
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return dedup_lines(_texts(spark, data_dir)).withColumn(
        "n_removed", size("removed_lines").cast("long")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a classifier trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    classifier = train_language_classifier(docs.filter("NOT held_out"))
    return identify_language(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return JaccardJoin().components(_texts(spark, data_dir))
