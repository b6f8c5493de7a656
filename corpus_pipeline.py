"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Texts are never truncated, nulls in other columns are passed through, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hourtide.llm import secrets
from hourtide.llm.jaccard import JaccardJoin
from hourtide.llm.language import filter_by_language_score, train_language_classifier
from hourtide.llm.line_dedup import remove_duplicate_lines
from hourtide.llm.packing import pack
from hourtide.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, SEQUENCE_LENGTH
from hourtide.llm.scratch import ScratchDir
from hourtide.llm.tables import read_table, tokenizer_file
from hourtide.llm.tokens import token_pieces
from hourtide.session import build_session
from hourtide.sources.files import HadoopFolder


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts that are null, have no letters or match no known language."""
    return filter_by_language_score(docs, train_language_classifier(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return _with_char_count(remove_duplicate_lines(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin().drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _with_char_count(
        secrets.redact(
            docs, secrets.train_randomness_model(secrets.samples_from_corpus(docs))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a training sequence."""
    vocabulary = tokenizer_file(PACKING_VOCABULARY)
    pieces = token_pieces(
        docs.select("doc_id", "text"), vocabulary, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack(pieces, SEQUENCE_LENGTH).pieces


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchDir(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a ``spark-submit`` job and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args(argv)
    spark = build_session()
    if HadoopFolder(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
