"""Test secret pattern spans against Python's ``re`` module, and the Markov chains on unseen strings."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from hourtide.llm import queries
from hourtide.llm.secrets import (
    train_randomness_model,
    redact,
    samples_from_corpus,
    scan_secrets,
)
from hourtide.llm.tables import read_table
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_document_rows,
    read_sample_rows,
    with_conflicting_columns,
)

# All credentials in this file are made up for the tests.
HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
UNKNOWN_FORMAT_SECRET = "x7Qp2LmZ9vKd4RtY8bNw3HcJ6sFg"
TEXTS = [
    f'😀é token = "{HEX_TOKEN}" and {AWS_ACCESS_KEY}.',
    "PassWord:'hunter22' api_key=short APIKEY\" :  a.b-c=d",
    "token=token: abcdefgh",
    f"{HEX_TOKEN[:23]} {HEX_TOKEN[:24]}G{HEX_TOKEN} {AWS_ACCESS_KEY[:19]} X{AWS_ACCESS_KEY}{AWS_ACCESS_KEY}",
    "ſecret=abcdefgh toKen=abcdefgh secret\t=abcdefgh",
    f"é {HEX_TOKEN} " * 3000,
]


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    pattern_specs = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in pattern_specs
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        samples_from_corpus(read_table(spark, sample_dir, "documents"))
    )


def test_pattern_spans_match_reference_on_edge_cases(spark, model):
    rows = make_document_rows([*EDGE_CASE_TEXTS, *TEXTS])
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets", "start"), model
    )
    pattern_spans_df = scanned_df.selectExpr(
        "doc_id", "filter(secrets, span -> span.kind != 'random')", "start"
    )
    assert collect_multiset(pattern_spans_df, "*") == Counter(
        (doc_id, find_pattern_spans(text), "extra") for doc_id, text in rows
    )
    assert "Exchange" not in support.get_physical_plan(scanned_df)
    support.assert_no_python_udfs(scanned_df)


def test_markov_chains_distinguish_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.hexdigits.upper(),
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        "internationalization",
        "read_the_other_stations",
        "THE_SHORTEST_DESTINATION",
        "/var/lib/station-counts",
    ]
    scanned_df = scan_secrets(
        documents(spark, list(enumerate(keys + identifiers))), model
    )
    flagged = {
        row.text
        for row in scanned_df.filter("array_contains(secrets.kind, 'random')").collect()
    }
    assert len(flagged & set(keys)) >= 0.98 * len(keys) and not flagged & set(
        identifiers
    )


def test_redaction_masks_overlapping_spans_once(spark, model):
    expected_by_input = {
        TEXTS[0]: '😀é #" and #.',
        f"{UNKNOWN_FORMAT_SECRET}﻿中 {HEX_TOKEN}": "#﻿中 #",
        TEXTS[-1]: "é # " * 3000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact(
        with_conflicting_columns(
            documents(spark, list(enumerate(expected_by_input))), "secrets"
        ),
        model,
        mask="#",
    )
    assert collect_multiset(redacted_df, "*") == Counter(
        (doc_id, text, "extra")
        for doc_id, text in enumerate(expected_by_input.values())
    )


def test_empty_corpus_yields_zero_log_ratios(spark):
    empty_model = train_randomness_model(samples_from_corpus(documents(spark, [])))
    assert (
        not any(empty_model.log_ratios)
        and scan_secrets(documents(spark, []), empty_model).collect() == []
    )


def test_query_matches_reference_and_flags_no_clean_documents_on_sample_data(
    spark, sample_dir
):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for document in read_sample_rows(sample_dir):
        row, spans = rows_by_doc_id[document["doc_id"]], find_pattern_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter(
            assign=row.n_assign, access=row.n_access, hex=row.n_hex
        ) == Counter(span[0] for span in spans)
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
