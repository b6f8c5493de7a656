"""Test token counts and pieces against the reference tokenizers, which encode each text without splitting it."""

import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourtide.llm import queries, tokens
from hourtide.llm.batches import split_by_bytes
from hourtide.llm.pieces import SPACE_MARK
from hourtide.llm.tables import tokenizer_file
from hourtide.llm.tokens import Encoder, count_tokens, token_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_document_rows,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
ROWS = make_document_rows(
    [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        make_random_text(1, 30_000),
        make_random_text(2, 40),
    ]
)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 40_000)
    fragments = [
        *"   \n\tab'1.é中Σ",
        "'s",
        " ",
        " ",
        "　",
        "́",
        "\x1c",
        "᠎",
        "<|endoftext|>",
    ]
    fragments += [*"\r;。", SPACE_MARK]
    rng = random.Random(0)
    encoder = Encoder(tokenizer_file(name))
    encode = load_reference_encoder(name)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        ids, offsets = encoder.ids(pa.array(texts))
        assert [
            ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
        ] == list(map(encode, texts))


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("separator", [" ", "\t", "\n", "。\n"])
def test_long_text_is_tokenized_in_short_segments(name, separator, monkeypatch):
    text = make_random_text(3, 5_000).replace(" ", separator)
    encoder = Encoder(tokenizer_file(name))
    captured_segments = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda texts: captured_segments.extend(texts) or original_encode(texts),
    )
    assert encoder.lengths(pa.array([None, text, ""])).tolist() == [
        0,
        len(load_reference_encoder(name)(text)),
        0,
    ]
    assert max(map(len, captured_segments)) < 200


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aaaa", None, "éé", "a" * 20, "b", "c"])
    assert [batch.to_pylist() for batch in split_by_bytes(texts, 8)] == [
        ["aaaa", None, "éé"],
        ["a" * 20],
        ["b", "c"],
    ]


def test_count_tokens_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "n_tokens", "ids")
    encode = load_reference_encoder(VOCABULARIES[0])
    counts_df = count_tokens(docs_df, tokenizer_file(VOCABULARIES[0]), batch_bytes=50)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")), "extra")
        for doc_id, text in ROWS
    )
    assert (
        collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens", "ids") == expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_pieces_handles_edge_cases(spark):
    rows = [*ROWS, (90, "a " * 63), (91, "a " * 64)]
    encode = load_reference_encoder(VOCABULARIES[1])
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text or ""), 1]
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = tuple(ids[start : start + 64])
            expected[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                piece_tokens,
            ] += 1
    docs_df = with_conflicting_columns(documents(spark, rows), "Piece", "length")
    pieces_df = token_pieces(docs_df, tokenizer_file(VOCABULARIES[1]), 1, 64)
    assert (
        collect_multiset(
            pieces_df, "doc_id", "piece", "start", "length", "ids_crc32", "ids"
        )
        == expected
    )


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(VOCABULARIES[0])).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    encode = load_reference_encoder(VOCABULARIES[0])
    expected_counts = {
        row["doc_id"]: len(encode(row["text"])) for row in read_sample_rows(sample_dir)
    }
    actual = collect_multiset(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, n, n > 512) for doc_id, n in expected_counts.items()
    )
