"""Token counts and token ids from a pretrained vocabulary, using batch encoding in Arrow UDFs.

Texts are batched by byte size and split at boundaries that no token can span. This keeps tokenizer inputs
short and lets repeated segments, which include most words, be encoded only once.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourtide.llm.batches import (
    split_by_bytes,
    to_list_array,
    lengths_to_offsets,
    map_byte_batches,
    row_sums,
    to_string_array,
    utf8_bytes,
)
from hourtide.llm.expressions import text_or_empty, explode_structs
from hourtide.llm.pieces import SENTINEL_CHAR, SPACE_MARK, with_leading_space

BATCH_BYTES = 8 << 20
BYTES_PER_CALL = 32 << 10
REMEMBERED_BYTES = 48 << 20

SEPARATORS = b" \t\n"
# Three-byte UTF-8 code points that some tokenizers treat as whitespace. The two-byte ones all start with 0xC2.
WIDE_BLANKS = (
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    ord(SPACE_MARK),
    0x3000,
)
# Test string for detecting whether a vocabulary's tokens or normaliser cross the separator after a word.
PROBE = "It's one of the  best,\n in a way: 12 345 . Café  <|endoftext|> ΟΔΟΣ 中文 x "


def safe_boundaries(data: np.ndarray, separators: bytes = SEPARATORS) -> np.ndarray:
    """Return the UTF-8 byte offsets of ``separators`` that follow a character known not to be whitespace."""
    positions = np.flatnonzero((data[3:] <= 0x20) & (data[2:-1] > 0x20)) + 3
    is_safe = np.isin(np.arange(256), list(separators))[data[positions]]
    after_multibyte = np.flatnonzero(data[positions - 1] >= 0x80)
    prev_bytes = data[positions[after_multibyte, None] - (3, 2, 1)]
    is_whitespace = np.isin(
        prev_bytes.view("S3")[:, 0],
        [chr(code_point).encode() for code_point in WIDE_BLANKS],
    )
    is_safe[after_multibyte[is_whitespace | (prev_bytes[:, 1] == 0xC2)]] = False
    return positions[is_safe]


class Encoder:
    """An encoder for a ``.json`` (tokenizers) or ``.model`` (SentencePiece) vocabulary. Adds no special tokens.

    It holds the file's content, so executors do not need the file. Texts are split only at those ``SEPARATORS``
    where splitting leaves the token ids unchanged; if there are none, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._content)
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separators(self) -> bytes:
        return bytes(filter(self._splits_cleanly, SEPARATORS))

    def _splits_cleanly(self, separator: int) -> bool:
        probe = PROBE + PROBE.replace(" ", chr(separator))
        segments, _ = self._split(pa.array([probe]), bytes([separator]))
        return self._encode([probe]) == [
            list(chain(*self._encode_segments(segments.to_pylist())))
        ]

    def _split(self, texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` and return the flattened segments with each text's offset into them."""
        data, offsets = utf8_bytes(
            with_leading_space(texts) if separators and not self._is_json else texts
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[safe_boundaries(data, separators)] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(data, boundaries), boundaries.searchsorted(offsets)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self._is_json:
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(texts, num_threads=1)

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        if self._is_json:
            return self._encode(segments)
        # Prepend a sentinel that never merges, to absorb the space that SentencePiece adds before each segment.
        prefix_ids, *encoded = self._encode(
            [SENTINEL_CHAR + segment for segment in ["", *segments]]
        )
        return [ids[len(prefix_ids) :] for ids in encoded]

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        """Return each segment's token ids, encoding cache misses and caching them if the size limit allows."""
        indices = (
            pc.fill_null(pc.index_in(distinct_segments, self._known), -1)
            .to_numpy()
            .copy()
        )
        is_miss = indices < 0
        misses = distinct_segments.filter(is_miss)
        indices[is_miss] = len(self._known) + np.arange(len(misses))
        batches = (
            batch.to_numpy(zero_copy_only=False).tolist()
            for batch in split_by_bytes(misses, BYTES_PER_CALL)
        )
        encode = self._encode_segments if self._separators else self._encode
        encoded = [pa.array(encode(texts), self._known_ids.type) for texts in batches]
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if ids.nbytes + self._known.nbytes + misses.nbytes <= REMEMBERED_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(indices)

    def _segments(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids per distinct segment, each segment's dictionary index, and each text's segment offset."""
        segments, offsets = self._split(texts, self._separators)
        dict_encoded = segments.dictionary_encode()
        return (
            self._ids_of(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, segment_indices, offsets = self._segments(texts)
        return row_sums(ids.value_lengths().to_numpy()[segment_indices], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids, segment_indices, offsets = self._segments(texts)
        ordered_ids = ids.take(segment_indices)
        return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[offsets]


def count_tokens(
    docs: DataFrame, vocab_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, using the vocabulary at ``vocab_path``.

    Requires no shuffle, and only lengths are returned from Python. Both counts are 0 for null and empty texts, and
    long texts are not truncated. Every input row, including duplicates, produces one output row.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocab_path))
    n_tokens = map_byte_batches(
        col("text"),
        lambda batch: pa.array(encoder.value.lengths(batch)),
        "long",
        batch_bytes,
    )
    return docs.withColumns(
        {"n_bytes": octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int, capacity: int, with_ids: bool
) -> pa.ListArray:
    """Append ``eos_id`` to each text's ids and return a struct per piece of at most ``capacity`` tokens."""
    ids = np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False)
    offsets = offsets + np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // capacity)
    piece_offsets = lengths_to_offsets(n_pieces)
    piece_index = np.arange(piece_offsets[-1]) - np.repeat(piece_offsets[:-1], n_pieces)
    boundaries = np.append(
        np.repeat(offsets[:-1], n_pieces) + piece_index * capacity, len(ids)
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": piece_index * capacity,
        "length": np.diff(boundaries),
        "ids_crc32": np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(boundaries)],
            np.int64,
        ),
    }
    if with_ids:
        fields["ids"] = to_list_array(ids, boundaries)
    return to_list_array(pa.record_batch(fields).to_struct_array(), piece_offsets)


def token_pieces(
    docs: DataFrame, vocab_path: str, eos_id: int, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per piece of at most ``capacity`` tokens.

    Adds ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. A null or empty text produces one piece
    containing only ``eos_id``. Duplicate rows each produce their own pieces.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocab_path))
    fields = "piece: int, start: long, length: long, ids_crc32: long" + (
        ", ids: array<int>" if with_ids else ""
    )

    def to_pieces(texts: pa.Array) -> pa.Array:
        return _split_into_pieces(*encoder.value.ids(texts), eos_id, capacity, with_ids)

    return explode_structs(
        docs,
        map_byte_batches(
            col("text"), to_pieces, f"array<struct<{fields}>>", BATCH_BYTES
        ),
    ).drop("text")
