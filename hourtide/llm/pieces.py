"""SentencePiece encoding with a relational lattice, and decoding.

Texts are split into words at boundaries that no piece can span. For each distinct word in the corpus, Spark explodes
the substrings up to the maximum piece length, joins them to the piece table, groups these edges by word and runs
the Viterbi recurrence as a fold. The ids are then routed back to the document blocks that contain the word.

A byte-pair (BPE) model has no piece probabilities to sum: it applies its best-ranked merge first, leftmost on ties.
A path is therefore scored by the list of all merges that build its pieces, best first, and lists are compared
lexicographically. Greedy merging yields the greatest such list, so the best path matches the model's own encoding.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from hourtide.llm import exchange
from hourtide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_string_array,
    utf8_bytes,
)
from hourtide.llm.blocks import BLOCK_BYTES, Block, Corpus, hash_words
from hourtide.llm.exchange import (
    KEYS_PER_SHARD,
    Outbox,
    Routing,
    read_arrays,
    cogroup_parts,
    map_parts,
)
from hourtide.llm.expressions import let
from hourtide.llm.scratch import ScratchDir

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SENTINEL_CHAR = "\U0010ffff"

# The Viterbi fold is quadratic in word length. Longer words are rare and fall back to the SentencePiece library.
MAX_WORD_LENGTH = 256


def _merge_scores(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the score of each merge that builds ``piece`` from its characters, or None if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    scores = []
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[1:], boundaries[2:], strict=False)
        candidates = [
            (ranks[piece[start:end]], boundary)
            for start, boundary, end in spans
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        rank, boundary = min(candidates)
        boundaries.remove(boundary)
        scores.append(-rank * MAX_WORD_LENGTH - boundary)
    return scores


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, path: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=path)
        all_ids = list(range(len(library)))
        self.pieces = [
            piece.replace(SPACE_MARK, " ") for piece in library.id_to_piece(all_ids)
        ]
        self.byte_ids = library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self.scores = library.get_score(all_ids)
        special_ids = {
            library.unk_id(),
            *self.byte_ids,
            *filter(library.is_control, all_ids),
        }
        self.ids = {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if id_ not in special_ids
        }

        probe = "A  \N{LATIN SMALL LIGATURE FI}\n"
        preserves_text = library.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if (
            not preserves_text
            or len(set(self.byte_ids)) < 256
            or not all(score.is_integer() for score in self.scores)
        ):
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback and without normalisation"
            )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each multi-character ``piece`` with its ``id`` and ``merges``. Size is bounded by the vocabulary."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(self.scores), reverse=True))
        }
        ranks = {
            piece: rank_by_score[self.scores[id_]] for piece, id_ in self.ids.items()
        }
        rows = [
            {"piece": piece, "id": id_, "merges": _merge_scores(piece, ranks)}
            for piece, id_ in self.ids.items()
        ]
        schema = pa.schema(
            {"piece": pa.string(), "id": pa.int32(), "merges": pa.list_(pa.int32())}
        )
        return spark.createDataFrame(
            pa.Table.from_pylist([row for row in rows if row["merges"]], schema)
        )

    def separable(self) -> np.ndarray:
        """Return a mask of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            separable[pair] = False
        return separable

    def decoded(self, ids: Column) -> Column:
        """Decode an array of ids to text. A null array decodes to null.

        Null, special and out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD. A literal
        ``SPACE_MARK`` in the original text decodes to a space, matching the SentencePiece library.
        """
        bytes_by_id = {id_: piece.encode() for piece, id_ in self.ids.items()}
        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids)}
        lookup_json = json.dumps(
            [
                base64.b64encode(bytes_by_id.get(id_, b"")).decode()
                for id_ in range(len(self.pieces))
            ]
        )
        lookup = from_json(lit(lookup_json), "array<binary>").cast("array<string>")
        joined = make_valid_utf8(
            array_join(transform(ids, lambda id_: get(lookup, id_)), "")
        )
        return let(
            joined,
            lambda text: substr(text, when(text.startswith(" "), 2).otherwise(1)),
        )


def build_lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct row of ``words`` with ``edges``, the multi-character pieces found in its ``word``."""
    length = F.length("word")
    start = col("start")
    max_piece_length = max(map(len, model.ids))
    substrings = (
        words.withColumn(
            "start", explode(sequence(lit(0), greatest(length - 2, lit(0))))
        )
        .withColumn(
            "end",
            explode(
                sequence(
                    least(start + 2, length), least(start + max_piece_length, length)
                )
            ),
        )
        .withColumn("piece", substring("word", start + 1, col("end") - start))
    )
    pieces = broadcast(model.table(words.sparkSession))
    is_edge = col("id").isNotNull()
    # Keep each word's first substring even if it is unmatched, so that words without edges are not dropped.
    edges = substrings.join(pieces, "piece", "left").filter(is_edge | (col("end") <= 2))
    edge = when(is_edge, struct("start", "end", "id", "merges"))
    return edges.groupBy(*words.columns).agg(collect_list(edge).alias("edges"))


def best_path(word: Column, edges: Column) -> Column:
    """Return the ids on the best path through a word's lattice. Single characters are encoded as -1 - code point."""

    def build_candidate(merges: Column, start: Column, id_: Column) -> Column:
        return struct(merges.alias("merges"), start.alias("start"), id_.alias("id"))

    def viterbi_step(best: Column, end: Column) -> Column:
        def score_edge(edge: Column) -> Column:
            shifted_scores = transform(edge.merges, lambda score: score - edge.start)
            return build_candidate(
                sort_array(concat(best[edge.start].merges, shifted_scores), asc=False),
                edge.start,
                edge.id,
            )

        def extend_path(candidate: Column) -> Column:
            path = concat(best[candidate.start].path, array(candidate.id))
            return struct(candidate.merges.alias("merges"), path.alias("path"))

        char_candidate = build_candidate(
            best[end - 1].merges, end - 1, -1 - F.ascii(substring(word, end, 1))
        )
        edge_candidates = transform(
            F.filter(edges, lambda edge: edge.end == end), score_edge
        )
        return concat(
            best,
            transform(
                array(greatest(char_candidate, array_max(edge_candidates))), extend_path
            ),
        )

    empty_array = array().cast("array<int>")
    initial_state = array(
        struct(empty_array.alias("merges"), empty_array.alias("path"))
    )
    return aggregate(
        sequence(lit(1), F.length(word)),
        initial_state,
        viterbi_step,
        lambda best: element_at(best, -1).path,
    )


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text, as SentencePiece does."""
    return pc.if_else(
        pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
    )


def _split(texts: pa.Array, separable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    data, offsets = utf8_bytes(
        pc.replace_substring(with_leading_space(texts), SPACE_MARK, " ")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), boundaries.searchsorted(offsets)


def _encode_with_sentencepiece(
    words: list[str], library: SentencePieceProcessor
) -> pa.ListArray:
    """Encode words as they appear mid-text. A sentinel prefix that never merges absorbs the added leading space."""
    n_prefix_ids = len(library.encode(SENTINEL_CHAR))
    return pa.array(
        [library.encode(SENTINEL_CHAR + word)[n_prefix_ids:] for word in words],
        pa.list_(pa.int32()),
    )


def _resolve_character_ids(
    paths: pa.ListArray, library: SentencePieceProcessor
) -> pa.ListArray:
    """Replace each single-character placeholder in ``paths`` with its piece id or its byte fallback ids."""
    codes, inverse = np.unique(paths.flatten().to_numpy(), return_inverse=True)
    char_codes = codes[codes < 0]
    ids = codes[codes >= 0]
    encodings = [
        _encode_with_sentencepiece([chr(-1 - code) for code in char_codes], library),
        to_list_array(ids, np.arange(len(ids) + 1)),
    ]
    resolved = pa.concat_arrays(encodings).take(inverse)
    return to_list_array(
        resolved.values,
        resolved.offsets.to_numpy()[
            lengths_to_offsets(paths.value_lengths().to_numpy())
        ],
    )


def _requested_words(inbox: pa.Table) -> pa.Array:
    word_bytes, lengths = read_arrays(inbox)
    return to_string_array(word_bytes, lengths_to_offsets(lengths)).cast(pa.string())


def _relayed_words(inbox: pa.Table) -> pa.Array:
    """Return the distinct words that a relay requests, sorted so the result is independent of arrival order."""
    return _requested_words(inbox).unique().sort()


def _build_requests(vocabulary: pa.Array) -> Outbox:
    hashes = hash_words(vocabulary)
    order = hashes.argsort(kind="stable")

    def serialize_words(key_slice: slice) -> exchange.Arrays:
        word_bytes, offsets = utf8_bytes(vocabulary.take(order[key_slice]))
        return word_bytes, np.diff(offsets).astype(np.uint32)

    return Outbox(hashes[order], serialize_words)


def _build_responses(inbox: pa.Table, encodings: pa.ListArray) -> pa.Table:
    def serialize_encodings(sender_slice: slice) -> exchange.Arrays:
        return (
            encodings[sender_slice].flatten().to_numpy(),
            encodings[sender_slice].value_lengths().to_numpy(),
        )

    return exchange.build_cells(
        inbox, exchange.sender_slices(inbox), serialize_encodings
    )


def _read_response_ids(
    vocabulary: pa.Array, word_indices: np.ndarray, inbox: pa.Table
) -> pa.ListArray:
    """Read the ids of the ``vocabulary`` words at ``word_indices`` from the responses to ``_build_requests``."""
    ids, lengths = read_arrays(inbox) or np.empty((2, 0), np.int32)
    response_positions = hash_words(vocabulary).argsort(kind="stable").argsort()
    return to_list_array(ids, lengths_to_offsets(lengths)).take(
        response_positions[word_indices]
    )


def _distinct_words(inbox: pa.Table) -> pa.Table:
    words = _requested_words(inbox).unique()
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH))
    return pa.table({"part": pa.repeat(inbox["part"][0], len(words)), "word": words})


def _respond_with_ids(
    solved: pa.Table, inbox: pa.Table, library: SentencePieceProcessor
) -> pa.Table:
    requested = _requested_words(inbox)
    long_words = requested.filter(
        pc.greater(pc.utf8_length(requested), MAX_WORD_LENGTH)
    ).unique()
    vocabulary = pa.concat_arrays([solved["word"].combine_chunks(), long_words])
    ids = [
        _resolve_character_ids(solved["path"].combine_chunks(), library),
        _encode_with_sentencepiece(long_words.to_pylist(), library),
    ]
    return _build_responses(
        inbox, pa.concat_arrays(ids).take(pc.index_in(requested, vocabulary))
    )


def _relay_responses(asked: pa.Table, inbox: pa.Table) -> pa.Table:
    vocabulary = _relayed_words(asked)
    return _build_responses(
        asked,
        _read_response_ids(
            vocabulary,
            pc.index_in(_requested_words(asked), vocabulary).to_numpy(),
            inbox,
        ),
    )


def _assemble_document_ids(part: pa.Table, inbox: pa.Table) -> pa.Table:
    block = Block.read(part)
    encodings = _read_response_ids(block.vocabulary, block.words, inbox)
    return block.with_columns(
        {
            "ids": to_list_array(
                encodings.values, encodings.offsets.to_numpy()[block.offsets]
            )
        }
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    block_bytes: int = BLOCK_BYTES,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Replace each ``text`` with its full list of token ``ids``, matching the SentencePiece library's output.

    Null and empty texts have no ids. Texts and words may be any length. Returns one row per input row, including
    duplicates. ``block_bytes`` and ``keys_per_shard`` bound per-task memory and do not affect the result.
    """
    scratch = ScratchDir(docs.sparkSession, "pieces")
    split = partial(_split, separable=model.separable())
    corpus = Corpus.store(docs.drop("ids"), split, scratch, block_bytes)
    routing = Routing.for_keys(
        corpus.n_words,
        keys_per_shard,
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_requests = map_parts(
        corpus.blocks,
        lambda part: routing.send(part, _build_requests(Block.read(part).vocabulary)),
    )
    shard_requests = routing.forward(
        block_requests, lambda inbox: _build_requests(_relayed_words(inbox))
    ).repartition(routing.n_shards, "part")
    # Partition words by shard so that their edges are grouped locally, without a shuffle.
    words = map_parts(
        shard_requests, _distinct_words, "part long, word string"
    ).repartition(routing.n_shards, "part")
    best_paths = build_lattice(words, model).select(
        "part", "word", best_path(col("word"), col("edges")).alias("path")
    )
    responses = routing.backward(
        block_requests,
        cogroup_parts(
            best_paths,
            shard_requests,
            partial(_respond_with_ids, library=model.library),
        ),
        _relay_responses,
    )
    return cogroup_parts(
        corpus.blocks,
        responses,
        _assemble_document_ids,
        corpus.schema_with("ids array<int>"),
    )
