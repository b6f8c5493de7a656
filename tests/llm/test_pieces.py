"""Test that lattice encoding matches SentencePiece's token IDs and round-trips through decoding."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hourtide.llm import queries
from hourtide.llm.exchange import KEYS_PER_SHARD
from hourtide.llm.pieces import MAX_WORD_LENGTH, SPACE_MARK, PieceModel, encode_pieces
from hourtide.llm.tables import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_document_rows,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize(
    "keys_per_shard", [KEYS_PER_SHARD, 2000], ids=["direct", "relayed"]
)
def test_encoding_handles_edge_cases_and_tied_merges(spark, model, keys_per_shard):
    rng = random.Random(0)
    alphabets = ["ab ", "el", " \n\r;", "=-*# ", "theinrs  ", "оетн ", "éç中😀1 "]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    repeated_chars = [
        char * n
        for char in "a .-"
        for n in (2, 3, 17, 33, MAX_WORD_LENGTH - 1, MAX_WORD_LENGTH, 5000)
    ]
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *repeated_chars,
            f"a{SPACE_MARK}b",
            make_random_text(1, 30_000),
        ]
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "part", "word")
    encoded_df = encode_pieces(
        docs_df, model, block_bytes=5000, keys_per_shard=keys_per_shard
    )
    expected = Counter(
        (
            doc_id,
            tuple(model.library.encode(text or "")),
            (text or "").replace(SPACE_MARK, " "),
            "extra",
        )
        for doc_id, text in rows
    )
    assert (
        collect_multiset(
            encoded_df, "doc_id", "ids", model.decoded(col("ids")).alias("text"), "part"
        )
        == expected
    )


def test_decoding_skips_special_and_invalid_token_ids(spark, model):
    ids = [
        1,
        *model.library.encode("an end"),
        None,
        -1,
        99_999,
        model.byte_ids[0xC3],
        2,
    ]
    df = spark.createDataFrame([(ids,), ([],), (None,)], "ids array<int>").coalesce(1)
    assert collect_multiset(df, model.decoded(col("ids")).alias("text")) == Counter(
        [("an end�",), ("",), (None,)]
    )


def test_encoding_handles_empty_input_and_null_text(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []
    assert collect_multiset(
        encode_pieces(documents(spark, [(1, None)]), model), "*"
    ) == {(1, ()): 1}


def test_query_matches_reference_on_sample_data(spark, sample_dir, model):
    rows = read_sample_rows(sample_dir)
    expected = Counter(
        (row["doc_id"], tuple(model.library.encode(row["text"])), True) for row in rows
    )
    assert (
        collect_multiset(
            queries.piece_encodings(spark, sample_dir), "doc_id", "ids", "round_trip"
        )
        == expected
    )
