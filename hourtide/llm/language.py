"""Language identification with a small byte-level convolutional network (based on Kim, 2014).

The network embeds bytes, applies filters of several widths over a fixed-length window, max-pools each filter, and
predicts the language with a softmax layer. Spark collects a bounded, balanced training sample. Inference then runs
on every window of every text, inside the tasks that read the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from hourtide.llm.batches import lengths_to_offsets, map_byte_batches, utf8_bytes
from hourtide.llm.expressions import with_struct_fields

UNDETERMINED = "und"
LETTER = r"\p{L}"

WINDOW_BYTES = 256
PADDING = 0xFF  # This byte never occurs in valid UTF-8.
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

BATCH_BYTES = 4 << 20
WINDOWS_PER_STEP = 32
LEARNING_RATE = 0.01
EXAMPLES_PER_LOT = 5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _mask_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, np.uint8(PADDING)
    )


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the texts at ``offsets`` in ``data`` and return the windows, their text indices and their byte counts.

    Consecutive windows overlap just enough for the widest filter to start at every byte.
    """
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - lengths_to_offsets(n_windows)[text_idx])
        * WINDOW_BYTES
    )
    span = WINDOW_BYTES + MAX_FILTER_WIDTH - 1
    remaining = offsets[text_idx + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, span)), span)[starts]
    return (
        _mask_windows(windows, remaining),
        text_idx,
        np.minimum(remaining, WINDOW_BYTES),
    )


def _filter_masks() -> np.ndarray:
    """Return each filter's weight mask. Filters are zero-padded to equal width so one matmul applies them all."""
    return np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN language classifier. ``weights`` holds the embeddings, filters, output weights and biases."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        """Create a network with randomly initialised weights."""
        masks = _filter_masks()
        weights = [
            rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
            rng.normal(0, masks.sum(axis=0) ** -0.5, masks.shape) * masks,
            rng.normal(0, 0.1, (masks.shape[1], len(languages))),
            np.zeros(len(languages)),
        ]
        return cls(languages, [param.astype(np.float32) for param in weights])

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, indexed by position and window."""
        embeddings, filters, _, _ = self.weights
        patches = embeddings.take(
            sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0), axis=0
        ).reshape(-1, len(filters))
        shape = (WINDOW_BYTES, len(windows), -1)
        return patches.reshape(shape), (patches @ filters).reshape(shape)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        _, _, output_weights, biases = self.weights
        pooled = np.empty((len(windows), len(output_weights)), output_weights.dtype)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            batch = slice(start, start + WINDOWS_PER_STEP)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return _softmax(pooled @ output_weights + biases)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
        embeddings, filters, output_weights, biases = self.weights
        patches, activations = self._convolve(windows)
        max_pos = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        row = np.arange(len(windows))[:, None]
        grad_logits = (
            _softmax(pooled @ output_weights + biases)
            - (labels[:, None] == np.arange(len(biases)))
        ) / len(labels)
        grad_pooled = grad_logits @ output_weights.T
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_pos, row], grad_pooled)
            * _filter_masks()
        )
        grad_embeddings = np.zeros_like(embeddings)
        patch_bytes = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
            row, max_pos
        ]
        np.add.at(
            grad_embeddings,
            patch_bytes.ravel(),
            (grad_pooled[:, :, None] * filters.T).reshape(-1, EMBEDDING_SIZE),
        )
        return [
            grad_embeddings,
            grad_filters,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam and learning rate decay, randomly truncating windows to generalise to short texts."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(labels), size=WINDOWS_PER_STEP)
            lengths = WINDOW_BYTES * 2.0 ** rng.uniform(-4, 1, WINDOWS_PER_STEP)
            gradients = self.gradients(
                _mask_windows(windows[batch], lengths), labels[batch]
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / n_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, a byte-weighted average over its windows."""
        data, offsets = utf8_bytes(texts)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, text_idx, n_bytes = split_into_windows(data, offsets)
            np.add.at(
                scores[:, 1:],
                text_idx,
                self.probabilities(windows)
                * (n_bytes / np.diff(offsets)[text_idx])[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def train_language_classifier(
    docs: DataFrame,
    per_language: int = 1_000,
    max_examples: int = 200_000,
    n_epochs: int = 12,
    seed: int = 0,
) -> ByteNetwork:
    """Train on ``text`` and ``lang``, using up to ``per_language`` documents per language, ``max_examples`` in total.

    Each document contributes one window. Both are sampled by a hash of the text, so the result is independent of
    row order and partitioning, and duplicates count once. Rows with a null language or no letters are ignored;
    if no rows remain, the returned network has no languages.
    """
    sample_hash = xxhash64("text", lit(seed))
    text_bytes = col("text").cast("binary")
    start = pmod(
        sample_hash, greatest(length(text_bytes) - WINDOW_BYTES + 1, lit(1))
    ).cast("int")
    # Salt each language into many buckets so that a dominant language does not skew a single task.
    n_buckets = max(1, per_language // EXAMPLES_PER_LOT)
    bucket_window = Window.partitionBy("lang", pmod("draw", lit(n_buckets))).orderBy(
        "draw"
    )
    examples = (
        docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        .select(
            "lang",
            sample_hash.alias("draw"),
            substring(text_bytes, start + 1, WINDOW_BYTES).alias("window"),
        )
        .distinct()
        .withColumn("turn", row_number().over(bucket_window))
        .filter(col("turn") <= per_language // n_buckets)
        .orderBy("turn", "draw", "lang")
        .take(max_examples)
    )
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    network = ByteNetwork.untrained(languages.tolist(), rng)
    if examples:
        texts = [example.window for example in examples]
        windows, _, _ = split_into_windows(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([len(text) for text in texts]),
        )
        network.train(
            windows,
            labels,
            n_epochs * max(len(texts), 2 * per_language) // WINDOWS_PER_STEP,
            rng,
        )
    return network


def _predict_language(network: ByteNetwork) -> Column:
    text_with_letters = when(col("text").rlike(LETTER), col("text"))
    return map_byte_batches(
        text_with_letters,
        network.predict,
        "struct<lang_pred: string, score: double>",
        BATCH_BYTES,
    )


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the network has no languages.
    Ties resolve to the language that sorts first. Returns one row per input row, including duplicates, without a shuffle.
    """
    return with_struct_fields(docs, _predict_language(network))


def filter_by_language_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``min_score`` for some language.

    If the network has no languages it cannot score texts, so every text that contains a letter is kept.
    """
    if not network.languages:
        return docs.filter(col("text").rlike(LETTER))
    return docs.filter(_predict_language(network).score >= min_score)
