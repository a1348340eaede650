import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import window_network as network
from starhouse.llm.jobs import language_model_scores
from starhouse.llm.language_model import (
    LanguageModel,
    Vocabulary,
    train_language_model,
    with_pseudo_likelihood,
    count_words,
)
from starhouse.llm.training import Weights
from tests.llm.corpus import collect_by_id, documents, generate_prose, split_words
from tests.llm.gradients import assert_gradients


def make_random_weights():
    size = len(Weights(network.SHAPES).vector)
    return Weights(network.SHAPES, np.random.default_rng(0).normal(0, 0.3, size))


def generate_paired_words(seed, num_pairs=100):
    """Generate word pairs whose first word is predictable only from right context, and second only from left context."""
    return " ".join(
        f"open{pair_id} close{pair_id}"
        for pair_id in random.Random(seed).choices(range(20), k=num_pairs)
    )


def test_contexts_mask_target_word_and_pad_at_document_boundaries():
    pad = network.PADDING_SYMBOL
    contexts = network.build_contexts(np.array([1, 2, 3, 4]), np.array([3, 0, 1]))
    assert contexts.tolist() == [
        [pad, pad, 2, 3],
        [pad, 1, 3, pad],
        [1, 2, pad, pad],
        [pad] * 4,
    ]


def test_gradients_match_finite_differences():
    weights = make_random_weights()
    symbols = np.random.default_rng(1).integers(network.NUM_SYMBOLS, size=50)
    contexts = network.build_contexts(symbols, np.array([20, 30]))

    def loss():
        return (
            -network.ForwardPass(weights, contexts, symbols).log_probabilities().mean()
        )

    assert_gradients(
        loss, weights, network.ForwardPass(weights, contexts, symbols).into_gradients()
    )


def test_word_probabilities_at_one_position_sum_to_one():
    vocab_words = [f"w{rank}" for rank in range(3000)]
    vocabulary = Vocabulary(
        vocab_words, [9000 // (rank + 1) for rank in range(3000)], unlisted={3: 1, 1: 1}
    )
    texts = pa.array(
        [f"w1 {word} w7" for word in [*vocab_words, "other", "another", "unseen"]]
    )
    oov_counts = pa.array([*[[]] * len(vocab_words), [3], [1], [0]])
    word_log_probs, _ = LanguageModel(
        vocabulary, make_random_weights()
    ).log_probabilities(texts, oov_counts)
    assert np.exp(word_log_probs[1::3]).sum() == pytest.approx(1)


def test_count_words_counts_every_word(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    texts = [None, "", " A\ta \n", *[generate_prose(seed, 50) for seed in range(40)]]
    expected = Counter(word.lower() for text in texts for word in split_words(text))
    assert dict(count_words(documents(spark, texts)).collect()) == expected


def test_vocabulary_keeps_most_frequent_words_and_counts_oov_words(spark):
    vocabulary = Vocabulary.of(
        documents(spark, ["d d d c c b b a", f"{'x' * 99} " * 5]), size=2
    )
    assert (
        vocabulary.words.to_pylist() == ["d", "b"]
        and vocabulary.symbol_counts.sum() == 13 + 1
    )


def test_oov_words_are_scored_by_corpus_frequency(spark):
    common_text = " ".join(f"w{i}" for i in range(1000))
    long_word = "x" * 99
    rare_text = " ".join(f"r{i}" for i in range(1000))
    corpus = documents(
        spark,
        [
            *[common_text] * 5,
            rare_text,
            "thrice thrice thrice once",
            f"{long_word} " * 7,
        ],
    )
    model = train_language_model(corpus, vocabulary_size=1000, epochs=0)
    scored_df = with_pseudo_likelihood(
        documents(spark, ["once", "thrice", long_word, "unseen"]), model
    )
    probabilities = np.exp(collect_by_id(scored_df, "log_likelihood"))
    assert probabilities / probabilities[0] == pytest.approx([1, 3, 7, 0.5], rel=1e-3)


def test_scores_are_independent_of_vocabulary_size(spark):
    texts = [generate_prose(seed, 300) for seed in range(30)]
    corpus = documents(spark, texts)
    docs = documents(
        spark, [*texts, generate_prose(-1, 300), None, texts[0]], [*range(32), 0]
    )
    small_vocab, full_vocab = (Vocabulary.of(corpus, size) for size in (900, 100_000))
    assert len(full_vocab.words) > 3 * len(small_vocab.words)
    join_scores, broadcast_scores = (
        collect_by_id(
            with_pseudo_likelihood(
                docs, LanguageModel(vocabulary, make_random_weights())
            ),
            "log_likelihood",
        )
        for vocabulary in (small_vocab, full_vocab)
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-9)


def test_held_out_words_are_predicted_from_bidirectional_context(spark):
    model = train_language_model(
        documents(spark, [generate_paired_words(seed) for seed in range(6000)])
    )
    held_out_text = generate_paired_words(-1)
    word_log_probs, _ = model.log_probabilities(pa.array([held_out_text]))
    assert (
        np.exp(word_log_probs[0::2]).mean() > 0.9
        and np.exp(word_log_probs[1::2]).mean() > 0.9
    )

    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 200))
    held_out_row, shuffled_row, null_row = sorted(
        with_pseudo_likelihood(
            documents(spark, [held_out_text, shuffled_text, None]), model
        ).collect()
    )
    assert (held_out_row.n_tokens, held_out_row.log_likelihood) == (
        200,
        pytest.approx(word_log_probs.sum(), rel=1e-3),
    )
    assert held_out_row.pseudo_perplexity < 1.2 and shuffled_row.pseudo_perplexity > 40
    assert null_row[2:] == (0, 0.0, None)


def test_job_scores_every_document(spark, generated_dir):
    rows = language_model_scores(spark, generated_dir).collect()
    assert len(rows) == 200 and all(
        row.log_likelihood < 0 and 1 < row.pseudo_perplexity < 1e6 for row in rows
    )
