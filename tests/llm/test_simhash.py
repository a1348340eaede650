import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from starhouse.llm import simhash
from starhouse.llm.jobs import near_duplicate_groups
from starhouse.llm.vantage_trees import (
    VISIT_BUDGET,
    LEAF_SIZE,
    HammingIndex,
    VantageTree,
    forest_bounds,
)
from starhouse.session import materialized
from tests.llm.corpus import documents, generate_prose, split_words
from tests.support.compare import to_sorted_rows


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_points(seed, count):
    """Generate distinct fingerprints: random values, chains of bit flips, and a dense cluster of about a third."""
    rng = np.random.default_rng(seed)
    points = rng.integers(2**64, size=count // 3, dtype=np.uint64).tolist()
    while len(points) < count:
        parent = points[0] if len(points) % 2 else points[rng.integers(len(points))]
        points.append(
            parent
            ^ sum(1 << int(bit) for bit in set(rng.integers(64, size=rng.integers(8))))
        )
    return np.unique(np.array(points, np.uint64))


def reference_component_labels(points, labels, max_distance=4):
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "A b\tC",
        "a b c d",
        "a b c d e",
        "É\xa0x\x1cy Z " * 9,
        generate_prose(1, 600),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("planned_for", [0, 10**9])
def test_forest_finds_exactly_the_pairs_within_max_distance(max_distance, planned_for):
    points = generate_clustered_points(max_distance, 2000)
    pairs = set()
    for bounds in forest_bounds(max_distance, planned_for):
        for left, right in HammingIndex(points, bounds).pairs(points):
            pairs |= set(zip(left.tolist(), right.tolist()))
    assert pairs == set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(points[:, None] ^ points) <= max_distance
            ).tolist(),
        )
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    tree = VantageTree(points, forest_bounds(4)[0], 128)
    assert (
        sum(
            len(tree.leaves[leaf]) * len(queries)
            for leaf, queries in tree.visits(points)
        )
        < 0.05 * 50_000**2
    )


@pytest.mark.parametrize("planned_for", [0, 10**9])
def test_expected_visits_approximates_actual_leaf_visits(planned_for):
    points = np.unique(
        np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    )
    bounds = forest_bounds(4, planned_for)[0]
    visits = sum(
        len(queries)
        for _, queries in VantageTree(points, bounds, LEAF_SIZE).visits(points)
    )
    assert visits / len(points) == pytest.approx(
        bounds[0].expected_visits(len(points)), rel=0.5
    )


@pytest.mark.parametrize(
    ("count", "trees"), [(10**6, 3), (10**7, 5), (10**9, 15), (10**11, 35)]
)
def test_tree_count_scales_to_stay_within_visit_budget(count, trees):
    forest = forest_bounds(4, count)
    assert (
        len(forest) == trees
        and sum(bound.expected_visits(count) for bound, _ in forest) <= VISIT_BUDGET
    )


@pytest.mark.parametrize("planned_for", [0, 10**9])
def test_clusters_across_shards_and_batches_match_brute_force(
    spark, settings, monkeypatch, planned_for
):
    monkeypatch.setattr(
        simhash,
        "forest_bounds",
        lambda max_distance, _: forest_bounds(max_distance, planned_for),
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"})
    points = generate_clustered_points(9, 2400)
    signed = points.view(np.int64)
    clusters_df = simhash.cluster_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), shard_size=100
    )
    labels = dict(clusters_df.collect())
    assert [
        labels.get(value, value) for value in signed.tolist()
    ] == reference_component_labels(points, signed).tolist()


def test_dense_cluster_is_split_across_shards(spark):
    points = generate_clustered_points(3, 30_000)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    for tree in simhash._fit_shard_trees(fingerprints_df, forest_bounds(4), 500):
        assert (
            max(len(members) for _, members in tree.visits(points, overlap=False))
            < 1500
        )


def test_job_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    points = [reference_fingerprint(text) for text in table["text"].to_pylist()]
    expected = zip(
        ids,
        [f"{point:016x}" for point in points],
        reference_component_labels(np.array(points, np.uint64), ids),
    )
    assert to_sorted_rows(near_duplicate_groups(spark, corpus_dir)) == list(expected)


def test_handles_null_ids_duplicate_rows_and_blank_texts(spark):
    first, second, third = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (None, second),
        (7, None),
        (8, " "),
        (5, third),
    ]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)
    groups = to_sorted_rows(
        simhash.find_near_duplicates(docs), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 5), (5, 5), (5, 5), (5, 5), (7, 7), (8, 7)]
    deduplicated = to_sorted_rows(simhash.drop_near_duplicates(docs))
    assert deduplicated == [
        (None, second),
        *sorted([(5, first), (5, third)]),
        (7, None),
    ]


def test_deduplication_shuffles_text_column_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = simhash.drop_near_duplicates(
        materialized(documents(spark, ["one", "two"]))
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1
