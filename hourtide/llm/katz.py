"""Score texts with an n-gram language model using Good-Turing discounting and backoff (Katz, 1987).

All n-grams in the training texts are counted, with no count cutoff. For each order, the model has a counts table and
a contexts table, both hash-partitioned. A seen n-gram's probability is its discounted count over its context's total.
The leftover probability mass goes to unseen n-grams in proportion to the next lower order, with a backoff weight that
normalizes each context's probabilities to exactly 1. The leftover unigram mass is the out-of-vocabulary probability.

An n-gram is identified by the 64-bit hashes of its *context* (all but the last word) and its *suffix* (all but
the first word).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hourtide.llm import exchange
from hourtide.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Corpus,
    combine_hashes,
    lower_case_words,
)
from hourtide.llm.exchange import (
    KEYS_PER_SHARD,
    Outbox,
    Routing,
    expand_responses,
    read_arrays,
    cogroup_parts,
    map_parts,
    build_storage_cell,
)
from hourtide.llm.scratch import ScratchDir
from hourtide.session import checkpoint

# Sentinel hashes for the start-of-text and end-of-text tokens.
START = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0xB7E151628AED2A6A)

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
BASE_SMOOTHING = 0.1

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return discount factors for counts 0 to ``MAX_DISCOUNTED_COUNT`` + 1. The last also covers all higher counts.

    A count is not discounted if the data is too sparse or irregular to give an estimate between 0 and 1.
    """
    n = np.array(
        [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        factors = ((counts + 1) * n[2:] / (counts * n[1:-1]) - correction) / (
            1 - correction
        )
    return np.pad(
        np.where((factors > 0) & (factors < 1), factors, 1.0), 1, constant_values=1.0
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _token_offsets(block: Block) -> np.ndarray:
    return block.offsets + np.arange(len(block.offsets))


def _ngrams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and suffix hashes of the n-gram ending at each token, for each order starting from 1."""
    suffixes = np.insert(block.word_hashes(), block.offsets[1:], END)
    contexts = np.zeros_like(suffixes)
    while True:
        yield contexts, suffixes
        suffixes = combine_hashes(contexts, suffixes)
        contexts = np.roll(suffixes, 1)
        contexts[_token_offsets(block)[:-1]] = START


def _ngrams_of_order(part: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    return next(islice(_ngrams(Block.read(part)), order - 1, None))


def _aggregate_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum counts by n-gram, returning the sorted distinct keys and the columns to shuffle or store."""
    keys = combine_hashes(contexts, suffixes)
    sort_indices = keys.argsort()
    keys = keys[sort_indices]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    # View hashes as raw bytes so those of frequent words compress as repeated sequences.
    hashes = [
        column[sort_indices[starts], None].view(np.uint8)
        for column in (contexts, suffixes)
    ]
    return keys[starts], [
        *hashes,
        np.add.reduceat(counts[sort_indices], starts, dtype=np.int64),
    ]


def _read_counts(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    contexts, suffixes, counts = read_arrays(cells) or np.empty((3, 0), np.int64)
    return contexts.view(np.uint64), suffixes.view(np.uint64), counts


def _count_entries(shard: pa.Table) -> exchange.Arrays:
    contexts, suffixes, counts = _read_counts(shard)
    return combine_hashes(contexts, suffixes), counts


def _context_entries(shard: pa.Table) -> exchange.Arrays:
    return read_arrays(shard) or [
        np.empty(0, np.uint64),
        np.empty(0, np.int64),
        np.empty(0),
    ]


def _probability_entries(shard: pa.Table) -> exchange.Arrays:
    return read_arrays(shard) or [np.empty(0, np.uint64), np.empty(0)]


def _count_ngrams(corpus: Corpus, order: int, routing: Routing) -> DataFrame:
    """Count all n-grams of the given order and return the sharded counts."""

    def send_local_counts(part: pa.Table) -> pa.Table:
        contexts, suffixes = _ngrams_of_order(part, order)
        return routing.send(
            part,
            Outbox.of_rows(
                *_aggregate_counts(contexts, suffixes, np.ones(len(suffixes), np.uint8))
            ),
        )

    def merge_counts(inbox: pa.Table) -> Outbox:
        return Outbox.of_rows(*_aggregate_counts(*_read_counts(inbox)))

    partial_counts = routing.forward(
        map_parts(corpus.blocks, send_local_counts), merge_counts
    )
    return map_parts(
        partial_counts,
        lambda inbox: build_storage_cell(
            inbox, _aggregate_counts(*_read_counts(inbox))[1]
        ),
    )


def _counts_of_counts(counts: DataFrame) -> dict[int, int]:
    """Return the number of n-grams with each count needed for discounting. The last bucket holds all higher counts."""

    def build_histogram(shard: pa.Table) -> pa.Table:
        n = np.bincount(np.minimum(_read_counts(shard)[2], MAX_DISCOUNTED_COUNT + 2))
        return pa.table({"times": np.arange(len(n)), "n": n})

    return dict(
        map_parts(counts, build_histogram, "times long, n long")
        .groupBy("times")
        .sum("n")
        .collect()
    )


def _compute_backoff_weights(
    counts: DataFrame,
    discounts: np.ndarray,
    lower_order_probs: DataFrame | None,
    routing: Routing,
) -> DataFrame:
    """Compute a sharded table of each context's total count and backoff weight, given ``lower_order_probs``."""

    def sum_by_context(contexts: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
        keys, inverse = np.unique(contexts, return_inverse=True)
        return [
            keys,
            *(np.bincount(inverse, column).astype(column.dtype) for column in columns),
        ]

    def build_partial_sums(*columns: np.ndarray) -> Outbox:
        sums = sum_by_context(*columns)
        return Outbox.of_rows(sums[0], sums)

    def send_partial_sums(shard: pa.Table, inbox: pa.Table | None = None) -> pa.Table:
        contexts, suffixes, raw_counts = _read_counts(shard)
        lower_order_mass = (
            np.zeros(len(raw_counts))
            if inbox is None
            else expand_responses(suffixes, inbox)[0]
        )
        return routing.send(
            shard,
            build_partial_sums(
                contexts,
                raw_counts,
                raw_counts - _apply_discounts(raw_counts, discounts),
                lower_order_mass,
            ),
        )

    def compute_weights(inbox: pa.Table) -> pa.Table:
        contexts, totals, leftover, lower_order_mass = sum_by_context(
            *read_arrays(inbox)
        )
        # A context with no discounted counts would give unseen n-grams zero probability, so reserve a pseudocount.
        totals = totals + (leftover == 0)
        leftover = leftover + (leftover == 0)
        return build_storage_cell(
            inbox,
            [
                contexts,
                totals,
                leftover
                / totals
                / np.maximum(1 - lower_order_mass, np.finfo(float).eps),
            ],
        )

    def extract_suffixes(shard: pa.Table) -> np.ndarray:
        return _read_counts(shard)[1]

    if lower_order_probs is None:
        partial_sums = map_parts(counts, send_partial_sums)
    else:
        partial_sums = cogroup_parts(
            counts,
            exchange.lookup_keys(
                counts,
                extract_suffixes,
                lower_order_probs,
                _probability_entries,
                routing,
            ),
            send_partial_sums,
        )
    return map_parts(
        routing.forward(
            partial_sums, lambda inbox: build_partial_sums(*read_arrays(inbox))
        ),
        compute_weights,
    )


@dataclass(frozen=True)
class NgramLevel:
    """The stored ``counts`` and ``contexts`` tables and the ``discounts`` for one n-gram order of a model."""

    counts: DataFrame
    contexts: DataFrame
    discounts: np.ndarray
    n_ngrams: int

    def probabilities(self, routing: Routing) -> DataFrame:
        """Compute a sharded table of seen n-gram probabilities, which the next higher order backs off to."""
        discounts = self.discounts

        def compute_probabilities(shard: pa.Table, inbox: pa.Table) -> pa.Table:
            contexts, suffixes, counts = _read_counts(shard)
            totals, _ = expand_responses(contexts, inbox)
            return build_storage_cell(
                shard,
                [
                    combine_hashes(contexts, suffixes),
                    _apply_discounts(counts, discounts) / totals,
                ],
            )

        def extract_contexts(shard: pa.Table) -> np.ndarray:
            return _read_counts(shard)[0]

        totals = exchange.lookup_keys(
            self.counts, extract_contexts, self.contexts, _context_entries, routing
        )
        return cogroup_parts(self.counts, totals, compute_probabilities)

    def answers(
        self, blocks: DataFrame, order: int, routing: Routing
    ) -> Iterator[DataFrame]:
        """Yield lookup response cells for the n-grams in ``blocks``, then for their contexts, tagged by ``topic``."""
        lookups = {
            "counts": (
                lambda part: combine_hashes(*_ngrams_of_order(part, order)),
                self.counts,
                _count_entries,
            ),
            "contexts": (
                lambda part: _ngrams_of_order(part, order)[0],
                self.contexts,
                _context_entries,
            ),
        }
        for topic, lookup_args in lookups.items():
            yield exchange.lookup_keys(blocks, *lookup_args, routing).withColumn(
                "topic", lit(f"{topic} {order}")
            )


@dataclass(frozen=True)
class KatzModel:
    """A backoff model trained on ``n_tokens`` tokens: one ``NgramLevel`` per order from 1, sharded by ``routing``."""

    levels: tuple[NgramLevel, ...]
    routing: Routing
    n_tokens: int


def train_katz(
    docs: DataFrame,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> KatzModel:
    """Train a model on each row's full ``text``. Its tables grow with the corpus and remain in the shared directory.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. A null or empty text yields
    only the end token, and duplicate rows are each counted. Empty input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    model_dir = ScratchDir(docs.sparkSession, "katz-model")
    levels = []
    with ScratchDir(docs.sparkSession, "katz-training") as scratch:
        corpus = Corpus.store(
            docs.select("doc_id", "text"), lower_case_words, scratch, block_bytes
        )
        n_tokens = corpus.n_words + corpus.n_documents
        routing = Routing.for_keys(n_tokens, keys_per_shard)
        for n in range(1, order + 1):
            counts = model_dir.store_by(_count_ngrams(corpus, n, routing), "part")
            counts_of_counts = _counts_of_counts(counts)
            discounts = good_turing_discounts(counts_of_counts)
            lower_order_probs = (
                scratch.store_by(levels[-1].probabilities(routing), "part")
                if levels
                else None
            )
            contexts = model_dir.store_by(
                _compute_backoff_weights(counts, discounts, lower_order_probs, routing),
                "part",
            )
            levels.append(
                NgramLevel(counts, contexts, discounts, sum(counts_of_counts.values()))
            )
    return KatzModel(tuple(levels), routing, n_tokens)


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row's full ``text``, replacing it with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the text's log10 probability under ``model``, treating all out-of-vocabulary words as one token.
    ``base_score`` is the log10 probability under a unigram baseline with additive smoothing of ``BASE_SMOOTHING``.
    Null and empty texts are scored on their end token, and every input row, including duplicates, produces one
    output row. Both scores are 0 if the model's vocabulary is empty.
    """
    discounts_by_order = [level.discounts for level in model.levels]
    base_total = model.n_tokens + BASE_SMOOTHING * (model.levels[0].n_ngrams + 1)

    def score_block(part: pa.Table, inbox: pa.Table) -> pa.Table:
        def read_responses(topic: str, keys: np.ndarray) -> list[np.ndarray]:
            return expand_responses(keys, inbox.filter(pc.equal(inbox["topic"], topic)))

        block, probabilities = Block.read(part), 1.0
        offsets = _token_offsets(block)
        scores = {"n_tokens": np.diff(offsets)}
        for order, (discounts, (contexts, suffixes)) in enumerate(
            zip(discounts_by_order, _ngrams(block), strict=False), 1
        ):
            (counts,) = read_responses(
                f"counts {order}", combine_hashes(contexts, suffixes)
            )
            totals, backoff_weights = read_responses(f"contexts {order}", contexts)
            probabilities = probabilities * np.where(totals > 0, backoff_weights, 1)
            np.divide(
                _apply_discounts(counts, discounts),
                totals,
                out=probabilities,
                where=counts > 0,
            )
            if order == 1:
                scores["n_known"] = np.add.reduceat(counts > 0, offsets[:-1])
                scores["base_score"] = np.add.reduceat(
                    np.log10((counts + BASE_SMOOTHING) / base_total), offsets[:-1]
                )
        return block.with_columns(
            {**scores, "score": np.add.reduceat(np.log10(probabilities), offsets[:-1])}
        )

    with ScratchDir(docs.sparkSession, "katz-scoring") as scratch:
        unscored = docs.drop("n_tokens", "n_known", "base_score", "score")
        corpus = Corpus.store(unscored, lower_case_words, scratch, block_bytes)
        # Requests are much larger than responses, so keep only one table's requests on disk at a time.
        responses = [
            scratch.store(cells)
            for order, level in enumerate(model.levels, 1)
            for cells in level.answers(corpus.blocks, order, model.routing)
        ]
        return checkpoint(
            cogroup_parts(
                corpus.blocks,
                reduce(DataFrame.union, responses),
                score_block,
                corpus.schema_with(SCORE_SCHEMA),
            )
        )
