"""A corpus tokenized once and stored in blocks, for operators that make multiple passes over it.

A block holds consecutive documents up to a size limit, dictionary-encoded as a vocabulary and a sequence of
word IDs. This takes about a third of the raw text's size. Each block is one partition in ``exchange``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, size
from pyspark.sql.types import ArrayType, StructType

from hourtide.functions.numbers import total
from hourtide.llm.batches import (
    split_by_bytes,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    to_string_array,
    utf8_bytes,
)
from hourtide.llm.exchange import read_arrays, squeeze
from hourtide.llm.scratch import ScratchDir

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

BLOCK_BYTES = 16 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    return (left ^ (left >> np.uint64(32))) * GOLDEN_RATIO + right


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning the words and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Block:
    """A block of dictionary-encoded documents.

    ``rows`` holds the non-text columns. The words of document ``i`` are
    ``vocabulary[words[offsets[i]:offsets[i + 1]]]``.
    """

    rows: pa.StructArray
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Block:
        """Deserialize a block from one partition of a ``Corpus``."""
        vocab_bytes, lengths, word_ids, offsets = read_arrays(table)
        return cls(
            table["rows"][0].values,
            to_string_array(vocab_bytes, lengths_to_offsets(lengths)),
            word_ids,
            offsets,
        )

    def word_hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence, in order."""
        return hash_words(self.vocabulary)[self.words]

    def with_columns(
        self, new_columns: Mapping[str, pa.Array | np.ndarray]
    ) -> pa.Table:
        """Return one row per document, with its non-text columns and ``new_columns``."""
        return pa.table(
            {
                **dict(zip(self.rows.type.names, self.rows.flatten(), strict=True)),
                **new_columns,
            }
        )


def _serialize_block(
    rows: pa.StructArray, words: pa.Array, offsets: np.ndarray
) -> pa.RecordBatch:
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    # Give frequent words small IDs, whose high bytes compress to almost nothing.
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    vocab_bytes, vocab_offsets = utf8_bytes(encoded.dictionary.take(frequency_order))
    arrays = [
        vocab_bytes,
        np.diff(vocab_offsets).astype(np.uint32),
        frequency_order.argsort().astype(np.int32)[word_ids],
        offsets,
    ]
    data = pa.array([list(map(squeeze, arrays))], pa.list_(pa.binary()))
    return pa.record_batch(
        {
            "size": [len(word_ids)],
            "data": data,
            "rows": to_list_array(rows, [0, len(rows)]),
        }
    )


@dataclass(frozen=True)
class Corpus:
    """The materialized blocks of a corpus, with its document and word counts."""

    blocks: DataFrame
    n_documents: int
    n_words: int

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        tokenize: Splitter,
        scratch: ScratchDir,
        block_bytes: int = BLOCK_BYTES,
    ) -> Corpus:
        """Tokenize ``text`` without a shuffle and store the blocks. An oversized text gets its own block."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"]
                rows = batch.drop_columns("text").to_struct_array()
                for chunk in split_by_bytes(texts, block_bytes):
                    yield _serialize_block(
                        rows.slice(chunk.offset - texts.offset, len(chunk)),
                        *tokenize(chunk),
                    )
                    release_memory()

        schema = StructType.fromDDL("size long, data array<binary>").add(
            "rows", ArrayType(docs.drop("text").schema)
        )
        indexed_df = docs.mapInArrow(build_blocks, schema).withColumn(
            "part", monotonically_increasing_id()
        )
        blocks_df = scratch.store_by(indexed_df, "part")
        return cls(
            blocks_df, *blocks_df.agg(total(size("rows")), total("size")).first()
        )

    def schema_with(self, new_columns_ddl: str) -> StructType:
        """Return the output schema of ``Block.with_columns``, given the new columns as a DDL string."""
        return StructType(
            [
                *self.blocks.schema["rows"].dataType.elementType,
                *StructType.fromDDL(new_columns_ddl),
            ]
        )
