"""Document scoring by masked pseudo-likelihood, using a model trained on the whole corpus.

Every word is predicted from its left and right context, and a document's score is the sum of those
log-probabilities. The network predicts a word's *symbol*, or output class. Frequent words have their own symbol;
rarer words share one per frequency band, and split its probability in proportion to their corpus counts.

Exact counts are kept for all words. The most frequent words are broadcast, and the remaining out-of-vocabulary (OOV)
words are looked up with a join, so the broadcast size does not affect any word's symbol or probability share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.tasks import ColumnBatch, map_batches, with_batch_udf_columns
from starhouse.llm.training import Adam, Weights
from starhouse.llm.window_network import (
    NUM_SYMBOLS,
    ForwardPass,
    build_contexts,
    init_weights,
    restricted,
)
from starhouse.operators.skew import salted_lookup
from starhouse.session import (
    materialized,
    materialize_with_cleanup,
    short_lived_shuffles,
    temporary_rows,
)

WORDS_PER_STEP = 4096
LEARNING_RATE = 0.01
NUM_WORD_SYMBOLS = NUM_SYMBOLS * 7 // 8
NUM_FREQUENCY_BANDS = NUM_SYMBOLS - NUM_WORD_SYMBOLS
DEFAULT_VOCABULARY_SIZE = 100_000
MAX_VOCABULARY_WORD_LENGTH = 64  # Bounds the size in bytes of the broadcast vocabulary
BATCHES_PER_COUNT = (
    16  # Batches pre-aggregated in Python before their counts are sent to Spark
)
SAMPLING_MODULUS = 64  # Sample one in this many documents to detect skewed OOV join keys that need salting

# Each epoch trains on splits of the documents, with these bounds in sixteenths. Task weights are averaged after each.
# The first splits are small because tasks that start from untrained weights diverge the most.
TRAINING_SPLIT_BOUNDS = (0, 1, 4, 16)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words of all texts, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return words.filter(non_empty), np.bincount(
        word_lists.value_parent_indices().filter(non_empty), minlength=len(texts)
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct lowercased ``word`` in the corpus with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> ColumnBatch:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return totals["values"].combine_chunks(), totals["counts_sum"].combine_chunks()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        tables = []
        for batch in batches:
            tables.append(
                pa.Table.from_struct_array(
                    pc.value_counts(_tokenize_words(batch["text"])[0])
                )
            )
            if len(tables) == BATCHES_PER_COUNT:
                yield merge_counts(tables)
                tables = []
        if tables:
            yield merge_counts(tables)

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "word string, count long",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_top_words(counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent words.

    The cutoff count is computed first; otherwise every partition would send its own top ``size`` words. The collected
    histogram has one row per distinct count, which is at most about sqrt(2n) rows for a corpus of n words.
    """
    histogram = sorted(
        counts.groupBy(F.col("count").alias("uses")).count().collect(), reverse=True
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    min_count = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total >= size
        ),
        0,
    )
    return (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )


class Vocabulary:
    """The most frequent ``words``, in descending order of ``counts``, and the ``table`` of counts for all words.

    ``unlisted`` maps each count to the number of OOV words with that count. A word's frequency band and probability
    share depend only on its count, so there is one entry per vocabulary word, one per distinct OOV count, and a final
    one for unseen words. The unseen entry belongs to the rarest band and has a pseudo-count of 0.5.
    """

    def __init__(
        self,
        words: Sequence[str],
        counts: Sequence[int],
        unlisted: Mapping[int, int],
        table: DataFrame | None = None,
    ):
        self.words = pa.array(words, pa.string())
        self.table = table
        self.unlisted_counts = np.array(sorted(unlisted, reverse=True), np.int64)
        counts = np.array([*counts, *self.unlisted_counts, 0.5], np.float64)
        totals = counts * [
            *[1] * len(words),
            *map(unlisted.get, self.unlisted_counts.tolist()),
            1,
        ]
        n_frequent = min(NUM_WORD_SYMBOLS, len(words))
        _, ranks = np.unique(-counts[n_frequent:-1], return_inverse=True)
        rank_totals = np.bincount(ranks, totals[n_frequent:-1])
        bands = (
            (np.cumsum(rank_totals) - rank_totals)
            * NUM_FREQUENCY_BANDS
            // max(rank_totals.sum(), 1)
        )[ranks]
        self.symbols = np.r_[
            :n_frequent,
            NUM_WORD_SYMBOLS + bands,
            NUM_WORD_SYMBOLS + bands.max(initial=0),
        ].astype(np.int16)
        self.symbol_counts = np.bincount(self.symbols, np.ceil(totals), NUM_SYMBOLS)
        self.log_shares = np.log(
            counts / np.bincount(self.symbols, totals)[self.symbols]
        )

    def __getstate__(self) -> dict:
        """Exclude the ``table`` DataFrame when the vocabulary is pickled for broadcast."""
        return self.__dict__ | {"table": None}

    @classmethod
    def of(cls, docs: DataFrame, size: int) -> Vocabulary:
        """Count all words in the corpus and build a vocabulary of the top ``size``, breaking ties by sort order."""
        counts = materialized(count_words(docs))
        histogram = Counter(
            dict(counts.groupBy(F.col("count").alias("uses")).count().collect())
        )
        top_words = (
            _get_top_words(
                counts.where(F.length("word") <= MAX_VOCABULARY_WORD_LENGTH), size
            )
            .toArrow()
            .to_pydict()
        )
        return cls(
            top_words["word"],
            top_words["count"],
            histogram - Counter(top_words["count"]),
            counts,
        )

    def entries(
        self, texts: pa.Array, oov_counts: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the entry index of each word, and the word count of each text.

        ``oov_counts`` holds, for each text, the corpus counts of its OOV words in order, with zero for unseen words.
        """
        words, lengths = _tokenize_words(texts)
        entries = (
            pc.index_in(words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
            .astype(np.int64)
        )
        if len(self.unlisted_counts):
            oov_indices = np.flatnonzero(entries == len(self.words))
            counts = (
                np.zeros(0) if oov_counts is None else oov_counts.flatten().to_numpy()
            )
            if len(counts) != len(oov_indices):
                raise ValueError(
                    "Each word that the vocabulary does not list needs its count from the table."
                )
            entries[oov_indices] += np.searchsorted(-self.unlisted_counts, -counts)
        return entries, lengths


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    weights: Weights

    def log_probabilities(
        self, texts: pa.Array, oov_counts: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each word's log-probability given its context, and the word count of each text."""
        entries, lengths = self.vocabulary.entries(texts, oov_counts)
        symbols = self.vocabulary.symbols[entries]
        log_probs = self.vocabulary.log_shares[entries]
        contexts = build_contexts(symbols, lengths)
        weights = restricted(self.weights, self.vocabulary.symbol_counts > 0)
        for start in range(0, len(symbols), WORDS_PER_STEP):
            chunk = slice(start, start + WORDS_PER_STEP)
            log_probs[chunk] += ForwardPass(
                weights, contexts[chunk], symbols[chunk]
            ).log_probabilities()
        return log_probs, lengths


def _with_oov_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, str]:
    """Add a struct column of ``text`` and its OOV counts (``looked_up``). Return the DataFrame and the column name."""
    input_col = unique_column_name(docs, "counted")

    def build_input_struct(oov_counts: Column) -> Column:
        return F.struct(sanitize_text().alias("text"), oov_counts.alias("looked_up"))

    if not len(vocabulary.unlisted_counts):
        return (
            docs.withColumn(
                input_col, build_input_struct(F.array().cast("array<long>"))
            ),
            input_col,
        )

    broadcast_words = docs.sparkSession.sparkContext.broadcast(vocabulary.words)
    # Include doc_id in the join key, when present, so that duplicate texts do not all land in one task.
    key = F.xxhash64("text", *{"doc_id"}.intersection(docs.columns))
    variant = F.hash("text")

    def extract_oov_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            words, lengths = _tokenize_words(batch["text"])
            oov_idx = np.flatnonzero(pc.invert(pc.is_in(words, broadcast_words.value)))
            ends = np.cumsum(lengths)
            rows = np.searchsorted(ends, oov_idx, side="right")
            yield batch["key"].take(rows), batch["variant"].take(rows), oov_idx - (
                ends - lengths
            )[rows], words.take(oov_idx)

    def look_up_oov_counts() -> DataFrame:
        texts_df = docs.select(
            key.alias("key"), variant.alias("variant"), sanitize_text().alias("text")
        )
        oov_df = materialized(
            map_batches(
                texts_df,
                extract_oov_words,
                "key long, variant int, place int, word string",
            )
        )
        sample_df = oov_df.where(F.col("key") % SAMPLING_MODULUS == 0)
        lookup_df = salted_lookup(
            oov_df, vocabulary.table, "word", "left", spread_by="key", like=sample_df
        )
        ordered_counts = F.sort_array(
            F.collect_set(
                F.struct("place", F.coalesce("count", F.lit(0)).alias("count"))
            )
        )
        return (
            lookup_df.repartition("key")
            .groupBy("key", "variant")
            .agg(ordered_counts["count"].alias("looked_up"))
        )

    with short_lived_shuffles(docs.sparkSession):
        counts_df = materialize_with_cleanup(
            docs.sparkSession, look_up_oov_counts
        ).select(F.struct("*").alias(input_col))
    lookup = F.col(input_col)
    # Force a sort-merge join: small counts compress so well that Spark would underestimate the table and broadcast it.
    joined_df = docs.join(
        counts_df.hint("merge"),
        (lookup["key"] == key) & (lookup["variant"] == variant),
        "left",
    )
    return (
        joined_df.withColumn(input_col, build_input_struct(lookup["looked_up"])),
        input_col,
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], start: Weights
) -> Iterator[ColumnBatch]:
    """Train a copy of the weights on every word of a partition, and yield them with the word count."""
    weights = Weights(start.shapes, start.vector.copy())
    optimiser, num_words = Adam(weights), 0
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.int16)
        lengths = pc.binary_length(batch["symbols"]).to_numpy() // symbols.itemsize
        contexts = build_contexts(symbols, lengths)
        num_steps = -(-len(symbols) // WORDS_PER_STEP)
        for step in range(
            num_steps
        ):  # Stride so that each step samples the whole batch, not just a few documents
            prediction = ForwardPass(
                weights, contexts[step::num_steps], symbols[step::num_steps]
            )
            optimiser.step(prediction.into_gradients(), LEARNING_RATE)
        num_words += len(symbols)
    if num_words:
        yield np.arange(len(weights.vector)), weights.vector, np.full(
            len(weights.vector), num_words
        )


def _train_on_split(split_df: DataFrame, weights: Weights) -> Weights:
    weights_df = map_batches(
        split_df,
        partial(_train_partition, start=weights),
        "place int, weight double, words long",
    )
    means = (
        weights_df.groupBy("place")
        .agg(F.expr("CAST(sum(weight * words) / sum(words) AS float) AS weight"))
        .toArrow()
    )
    return (
        Weights(weights.shapes, means.sort_by("place")["weight"].to_numpy().copy())
        if means.num_rows
        else weights
    )


def _fit_model(
    docs: DataFrame, input_col: str, vocabulary: Vocabulary, epochs: int, seed: int
) -> LanguageModel:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.Array) -> ColumnBatch:
        entries, lengths = broadcast_vocab.value.entries(*batch.flatten())
        return [
            [
                row.tobytes()
                for row in np.split(
                    broadcast_vocab.value.symbols[entries], np.cumsum(lengths)[:-1]
                )
            ]
        ]

    texts_df = docs.select(F.xxhash64("text").alias("digest"), input_col)
    weights = init_weights(vocabulary.symbol_counts, seed)
    with temporary_rows(docs.sparkSession), short_lived_shuffles(docs.sparkSession):
        encoded_df = materialized(
            with_batch_udf_columns(
                texts_df, F.col(input_col), encode_batch, "symbols binary"
            ).drop(input_col)
        )
        for epoch in range(epochs):
            bucket = F.pmod(
                F.xxhash64("digest", F.lit(seed), F.lit(epoch)),
                F.lit(TRAINING_SPLIT_BOUNDS[-1]),
            )
            for low, high in pairwise(TRAINING_SPLIT_BOUNDS):
                weights = _train_on_split(
                    encoded_df.where(bucket.isin(*range(low, high))).select("symbols"),
                    weights,
                )
    return LanguageModel(vocabulary, weights)


def _score_documents(
    docs: DataFrame, input_col: str, model: LanguageModel
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> ColumnBatch:
        log_probs, lengths = broadcast_model.value.log_probabilities(*batch.flatten())
        return lengths, np.bincount(
            np.repeat(np.arange(len(batch)), lengths), log_probs, len(batch)
        )

    scored_df = with_batch_udf_columns(
        docs, F.col(input_col), score_batch, "n_tokens long, log_likelihood double"
    ).drop(input_col)
    return scored_df.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def train_language_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary and train on every word. Null and empty texts are ignored, and duplicate rows count again.

    Each task trains its own copy of the weights, and Spark averages the copies. The model is therefore deterministic
    for a given partitioning, and differs slightly between partitionings. Only the averaged weights and the
    ``vocabulary_size`` most frequent words are collected; these always include the words with their own symbol.
    """
    vocabulary = Vocabulary.of(docs, max(vocabulary_size, NUM_WORD_SYMBOLS))
    return _fit_model(*_with_oov_counts(docs, vocabulary), vocabulary, epochs, seed)


def with_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, their summed ``log_likelihood``, and ``pseudo_perplexity`` (lower for more likely text).

    A null text or one without words has a log-likelihood of zero and a null perplexity. Rows are scored
    independently, so duplicates are preserved; other columns pass through unless overwritten.
    """
    return _score_documents(*_with_oov_counts(docs, model.vocabulary), model)


def train_and_score_documents(
    docs: DataFrame, *, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Train a model on ``docs`` and score them as :func:`with_pseudo_likelihood` does, reusing one OOV lookup."""
    vocabulary = Vocabulary.of(docs, DEFAULT_VOCABULARY_SIZE)
    model_input = _with_oov_counts(docs, vocabulary)
    return _score_documents(
        *model_input, _fit_model(*model_input, vocabulary, epochs, seed)
    )
