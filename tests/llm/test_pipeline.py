"""Test that each pipeline stage applies its filters and edits, and leaves clean documents unchanged."""

import random
from collections import Counter

from tokenizers import Tokenizer

import pytest

import corpus_pipeline
from hourtide.llm.tables import SCHEMAS, tokenizer_file
from tests.llm.support import collect_multiset, with_conflicting_columns


def line(seed, n_words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ta", "ro", "mi", "sen", "lu"], k=4))
        for _ in range(n_words)
    )


def test_stages_handle_injected_defects_and_edge_cases(spark, tmp_path):
    clean_texts = {1: line(1), 2: line(2), 3: line(3, 30_000), None: line(4)}
    # The password is made up for the test.
    texts_to_modify = {
        10: f"{line(10)}\n{line(1)}",
        11: f"{line(11)} password=made-up-99 ta",
    }
    texts_to_drop = {20: None, 21: "", 22: "123 456", 23: line(2), 24: f"{line(2)} ta"}
    rows = [
        *clean_texts.items(),
        *texts_to_modify.items(),
        *texts_to_drop.items(),
        (1, line(1)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, row[0] and "xx", None, None) for row in rows], SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(
        docs_df.coalesce(2), "score", "document", "removed_lines", "secrets", "length"
    )

    schema, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs_df.collect()

    assert Counter(row.doc_id for row in rows_by_stage["language_id"]) == Counter(
        [1, 1, 2, 3, None, 10, 11, 23, 24]
    )
    assert Counter(row.doc_id for row in rows_by_stage["line_dedup"]) == Counter(
        [1, 1, 2, 3, None, 10, 11, 24]
    )
    expected_texts = {**clean_texts, 10: line(10), 11: f"{line(11)} [REDACTED] ta"}
    assert Counter(
        (row.doc_id, row.text) for row in rows_by_stage["secret_scan"]
    ) == Counter(expected_texts.items())
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in rows_by_stage["secret_scan"]
    )
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in expected_texts.items():
        pieces = sorted(
            (row.piece, row.ids)
            for row in rows_by_stage["packing"]
            if row.doc_id == doc_id
        )
        assert [token for _, ids in pieces for token in ids] == [
            *tokenizer.encode(text).ids,
            1,
        ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not collect_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
    )


def test_cli_writes_output_and_fails_fast_if_output_dir_exists(
    spark, tmp_path, monkeypatch
):
    run_calls = []
    output_dir = str(tmp_path / "packed")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "run",
        lambda _, data_dir: run_calls.append(data_dir) or spark.range(3),
    )
    corpus_pipeline.main(["corpus", output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["corpus", output_dir])
    assert run_calls == ["corpus"] and spark.read.parquet(output_dir).count() == 3
