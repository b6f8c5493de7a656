"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "  Two  spaces,\ta tab\r\nand a break \n\n",
    "ÉCOLE École école ΟΔΟΣ é x",
    "no break     wide　 \u0085 end",
    "中文 没有空格的句子 😀😀 \x00 ﻿mark",
    "it's <|endoftext|>  <|endoftext|>x <s> 12345 ",
    "1234 !!!",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def make_random_text(seed, n_words, vocab_size=5000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_document_rows(texts):
    """Build ``(doc_id, text)`` rows, followed by a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "another text of the same id"),
        (None, "a text of no id"),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def read_sample_rows(sample_dir, table="documents"):
    return pq.read_table(Path(sample_dir) / f"{table}.parquet").to_pylist()


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those that an operator uses."""
    return df.withColumns({name: lit("extra") for name in names})


def collect_multiset(df, *columns):
    """Collect the selected columns into a multiset of rows, converting arrays to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(df).replace("applySchemaToPythonRDD", ""),
    )
