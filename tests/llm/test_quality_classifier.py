import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from starhouse.llm import quality_classifier as quality
from starhouse.llm.jobs import train_corpus_quality_network, quality_scores
from starhouse.llm.training import Weights
from tests.llm.corpus import documents, generate_prose
from tests.llm.gradients import assert_gradients
from tests.support.compare import to_sorted_rows


def make_random_network():
    network = quality.QualityNetwork()
    network.weights = Weights(
        network.SHAPES,
        np.random.default_rng(0).normal(0, 0.2, len(network.weights.vector)),
    )
    return network


@pytest.mark.parametrize(
    "length", [0, 1, quality.STRIDE - 1, quality.STRIDE, quality.STRIDE + 1, 1000]
)
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = (
        np.random.default_rng(length)
        .integers(255, size=length, dtype=np.uint8)
        .tobytes()
    )
    chunks = [chunk.tobytes() for chunk in quality.split_into_chunks(text)]
    width = quality.FILTER_WIDTH
    assert chunks and all(
        any(text[start : start + width] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_gradients():
    network, texts, labels = (
        make_random_network(),
        [generate_prose(1, 40).encode(), b"", b"x###"],
        np.array([1, 0, 0.5]),
    )
    chunks_per_text = [quality.split_into_chunks(text) for text in texts]

    def loss():
        probabilities = network.probabilities(texts)
        return -np.mean(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    gradients = network.gradients(
        np.concatenate(chunks_per_text),
        np.array([len(chunks) for chunks in chunks_per_text]),
        labels,
    )
    assert_gradients(loss, network.weights, gradients)


def test_score_uses_full_text_and_is_independent_of_batch():
    network = make_random_network()
    text = generate_prose(2, 5000).encode()
    batch_scores = network.probabilities([b"other", text, text[:-3] + b"###"])
    assert (
        batch_scores[1] == pytest.approx(network.probabilities([text])[0], abs=1e-12)
        and batch_scores[1] != batch_scores[2]
    )


def test_training_handles_dirty_labels_and_is_independent_of_partitioning(spark):
    texts = [
        generate_prose(seed, 40).replace(" ", " " if seed % 2 else "## ")
        for seed in range(60)
    ]
    rows = [(seed, seed % 2) for seed in range(40)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (60, 0),
        (999, 0),
    ]
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    first, second = (
        quality.train_quality_network(df, labels, steps=100)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(first.weights.vector, second.weights.vector)
    assert to_sorted_rows(quality.filter_by_quality(docs, first), "doc_id") == [
        (seed,) for seed in range(1, 60, 2)
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = documents(spark, ["text"] * len(held_out_ids), held_out_ids)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert train_corpus_quality_network(spark, str(tmp_path)).probabilities(
        [b"text"]
    ).tolist() == [0.5]


def test_held_out_accuracy(spark, large_dir):
    scored = (
        quality_scores(spark, large_dir)
        .toArrow()
        .join(pq.read_table(f"{large_dir}/labels.parquet"), "doc_id")
    )
    rows = scored.to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert np.mean(is_correct) > 0.97
