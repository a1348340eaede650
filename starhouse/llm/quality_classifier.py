"""A byte-level convolutional network that predicts the probability that a document is high quality.

Text is split into overlapping chunks so that every filter-width byte window falls entirely within a chunk. Each
chunk passes through a convolution, global max pooling and a hidden layer. The length-weighted mean of the chunk
features is then mapped to one probability per document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.sampling import bounded_sample
from starhouse.llm.tasks import ColumnBatch, apply_batch_udf, with_batch_udf_columns
from starhouse.llm.training import Adam, Weights

DEFAULT_QUALITY_THRESHOLD = 0.3

STRIDE, FILTER_WIDTH = 96, 6
CHUNK_BYTES = STRIDE + FILTER_WIDTH - 1
EMBEDDING, FILTERS, HIDDEN = 8, 32, 32
PADDING_BYTE = (
    b"\xff"  # never occurs in UTF-8, so it can mark the start and end of a text
)
CHUNK_BATCH_SIZE = 48

DOCUMENTS_PER_STEP, CHUNKS_PER_STEP = 32, 4
LEARNING_RATE = 0.01


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into one or more padded rows of ``CHUNK_BYTES`` bytes, starting ``STRIDE`` bytes apart."""
    num_chunks = len(text) // STRIDE + 1
    padded = (PADDING_BYTE + text).ljust(
        num_chunks * STRIDE + FILTER_WIDTH - 1, PADDING_BYTE
    )
    return np.ndarray((num_chunks, CHUNK_BYTES), np.uint8, padded, strides=(STRIDE, 1))


def _chunk_weights(chunks: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    """Return each chunk's weight within its text as a column vector, given the number of chunks per text."""
    lengths = 1 + np.count_nonzero(chunks != PADDING_BYTE[0], axis=1)
    total_lengths = np.add.reduceat(lengths, np.cumsum(chunk_counts) - chunk_counts)
    return (lengths / np.repeat(total_lengths, chunk_counts)).astype(np.float32)[
        :, None
    ]


class QualityNetwork:
    """Byte-level CNN quality classifier. Predicts 0.5 for every text until fitted."""

    SHAPES = {
        "embedding": (256, EMBEDDING),
        "filters": (FILTER_WIDTH, EMBEDDING, FILTERS),
        "hidden": (FILTERS, HIDDEN),
        "hidden_bias": (HIDDEN,),
        "output": (HIDDEN,),
        "output_bias": (1,),
    }

    def __init__(self, seed: int = 0):
        self._generator = np.random.default_rng(seed)
        self.weights = Weights(self.SHAPES)
        self.weights.randomise(
            self._generator, embedding=0.5, filters=0.15, hidden=FILTERS**-0.5
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (position, chunk, filter)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ].swapaxes(0, 1)
        activations = windows.reshape(-1, FILTER_WIDTH * EMBEDDING) @ self.weights[
            "filters"
        ].reshape(-1, FILTERS)
        return activations.reshape(STRIDE, len(chunks), FILTERS)

    def _combine(
        self, pooled: np.ndarray, chunk_weights: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the per-chunk features, per-text features and per-text probabilities."""
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        features = np.add.reduceat(
            hidden * chunk_weights, np.cumsum(chunk_counts) - chunk_counts
        )
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        return hidden, features, 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunked_texts = [split_into_chunks(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunked_texts])
        batches = np.array_split(chunks, -(-len(chunks) // CHUNK_BATCH_SIZE))
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._combine(
            pooled, _chunk_weights(chunks, chunk_counts), chunk_counts
        )[-1]

    def gradients(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss. ``chunk_counts`` holds the number of chunks per text."""
        weights = self.weights
        gradients = self.weights.zeros_like()
        activations = self._responses(chunks)
        chunk_weights = _chunk_weights(chunks, chunk_counts)
        pooled = activations.max(axis=0)
        hidden, features, probabilities = self._combine(
            pooled, chunk_weights, chunk_counts
        )

        grad_logits = (probabilities - labels) / len(labels)
        gradients["output"], gradients["output_bias"] = (
            grad_logits @ features,
            grad_logits.sum(),
        )
        grad_hidden = (
            np.outer(np.repeat(grad_logits, chunk_counts), weights["output"])
            * chunk_weights
            * (hidden > 0)
        )
        gradients["hidden"], gradients["hidden_bias"] = (
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
        )
        grad_pooled = grad_hidden @ weights["hidden"].T

        # Max pooling propagates gradients only to the bytes in each filter's argmax window.
        max_positions = (activations == pooled).argmax(axis=0)
        chunk_indices = np.arange(len(chunks))[:, None]
        for offset in range(FILTER_WIDTH):
            flat_indices = chunks[chunk_indices, max_positions + offset].astype(
                np.int64
            ) * FILTERS + np.arange(FILTERS)
            grad_by_byte = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), 256 * FILTERS
            ).reshape(256, FILTERS)
            gradients["filters"][offset] = weights["embedding"].T @ grad_by_byte
            gradients["embedding"] += grad_by_byte @ weights["filters"][offset].T
        return gradients

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, steps: int
    ) -> None:
        """Train on chunked, labelled texts. Each step samples a mini-batch of texts, then chunks from each text."""
        chunks = np.concatenate(examples)
        example_sizes = np.array([len(example) for example in examples])
        start_offsets = np.cumsum(example_sizes) - example_sizes
        chunk_counts = np.full(DOCUMENTS_PER_STEP, CHUNKS_PER_STEP)
        optimiser = Adam(self.weights)
        for step in range(steps):
            doc_indices = self._generator.integers(
                len(examples), size=DOCUMENTS_PER_STEP
            )
            chunk_doc_indices = np.repeat(doc_indices, chunk_counts)
            batch = chunks[
                start_offsets[chunk_doc_indices]
                + self._generator.integers(example_sizes[chunk_doc_indices])
            ]
            optimiser.step(
                self.gradients(batch, chunk_counts, labels[doc_indices]),
                LEARNING_RATE * (1 - step / steps),
            )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_chunks: int = 16,
    steps: int = 2500,
    seed: int = 0,
) -> QualityNetwork:
    """Train a network on ``labels``, which has columns ``doc_id`` and ``quality`` (1 for good, 0 for poor).

    Training uses a bounded sample that is independent of partitioning: up to ``max_documents`` labelled documents
    selected by hash, with up to ``max_chunks`` evenly spaced chunks each. Label rows containing nulls are dropped,
    and multiple labels for a document are averaged. If no document is labelled, the network is returned unfitted.
    """

    def sample_chunks(text: bytes) -> bytes:
        chunks = split_into_chunks(text)
        return chunks[
            np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks)).astype(int)
        ].tobytes()

    def chunk_batch(texts: pa.Array) -> ColumnBatch:
        return [[sample_chunks(text) for text in texts.to_pylist()]]

    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = bounded_sample(
        mean_labels, F.xxhash64("doc_id", F.lit(seed)), max_documents
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    chunked_docs = with_batch_udf_columns(
        labelled_docs, sanitize_text().cast("binary"), chunk_batch, "chunks binary"
    ).drop("text")
    sample = chunked_docs.orderBy("doc_id", "chunks").limit(max_documents).toArrow()

    network = QualityNetwork(seed)
    if sample.num_rows:
        examples = [
            np.frombuffer(buffer, np.uint8).reshape(-1, CHUNK_BYTES)
            for buffer in sample["chunks"].to_pylist()
        ]
        network.fit(examples, sample["label"].to_numpy(), steps)
    return network


def with_quality_scores(
    docs: DataFrame, network: QualityNetwork, column: str = "score"
) -> DataFrame:
    """Add ``column`` with the probability that each document is high quality, based solely on its full text.

    Null text is scored like empty text, as a single chunk of padding. Rows are scored independently, so
    duplicates are kept; other columns pass through unless overwritten.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        return [network.probabilities(texts.to_pylist())]

    result = apply_batch_udf(
        docs.sparkSession, sanitize_text().cast("binary"), score_batch, "score double"
    )
    return docs.withColumn(column, result["score"])


def filter_by_quality(
    docs: DataFrame,
    network: QualityNetwork,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose :func:`with_quality_scores` score is at least ``threshold``, without changing their columns."""
    score_col = unique_column_name(docs, "score")
    return (
        with_quality_scores(docs, network, score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )
