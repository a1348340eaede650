"""SimHash near-duplicate detection: cluster documents whose fingerprints are within a small Hamming distance.

Fingerprints are deduplicated first, so exact copies add no search cost. The top levels of each vantage-point
tree are fitted on a sample, and their leaves define the shards. Each fingerprint is indexed in its home shard
and sent as a query to the shards that its search radius overlaps. Each shard builds its own subtree and runs
an exact pair search. The sample and the number of trees affect only how work is distributed, not the results.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.sampling import sample_by_hash
from starhouse.llm.tasks import ColumnBatch, map_batches, with_batch_udf_columns
from starhouse.llm.vantage_trees import (
    FINGERPRINT_BITS,
    HammingBound,
    HammingIndex,
    VantageTree,
    forest_bounds,
)
from starhouse.llm.words import shingle_hashes
from starhouse.operators.components import connected_components
from starhouse.operators.skew import salted_lookup
from starhouse.session import materialized, materialize_with_cleanup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 10_000

SAMPLES_PER_SHARD = 32
MAX_SAMPLES = (
    3 << 20
)  # total across all trees; past this cap, shards grow instead of the sample and the broadcast


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash (the bitwise majority of the text's shingle hashes) as a signed 64-bit integer."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column, which is zero if the text is null or has no words."""

    def fingerprint_batch(texts: pa.Array) -> ColumnBatch:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_batch_udf_columns(
        docs, sanitize_text().cast("binary"), fingerprint_batch, "fingerprint long"
    )


def _points(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _fit_shard_trees(
    distinct_fingerprints: DataFrame,
    forest: Sequence[Sequence[HammingBound]],
    shard_size: int,
) -> list[VantageTree]:
    count = distinct_fingerprints.count()
    sample_size = min(
        math.ceil(max(count, 1) / shard_size) * SAMPLES_PER_SHARD,
        MAX_SAMPLES // len(forest),
    )
    sample = np.sort(
        _points(
            sample_by_hash(
                distinct_fingerprints, F.xxhash64("fingerprint"), count // sample_size
            ).toArrow()
        )
    )
    return [VantageTree(sample, bounds, SAMPLES_PER_SHARD) for bounds in forest]


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], trees: Broadcast
) -> Iterator[ColumnBatch]:
    """Route each fingerprint to its home shard and any higher-numbered shards it overlaps, to compare each pair once."""
    for points in map(_points, batches):
        for tree_id, tree in enumerate(trees.value):
            home_shards = np.empty(len(points), np.int32)
            for shard, members in tree.visits(points, overlap=False):
                home_shards[members] = shard
            indices_by_shard = dict(tree.visits(points))
            indices = np.concatenate(list(indices_by_shard.values()))
            shards = np.repeat(
                list(indices_by_shard),
                [len(shard_indices) for shard_indices in indices_by_shard.values()],
            )
            should_route = shards >= home_shards[indices]
            indices = indices[should_route]
            shards = shards[should_route]
            yield np.full(len(shards), tree_id), shards, shards != home_shards[
                indices
            ], points[indices].view(np.int64)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[roots] = parents[ancestors]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _build_spanning_forest(
    points: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> ColumnBatch:
    """Reduce a stream of index pairs to at most one edge per point with union-find, preserving connectivity."""
    parents = np.arange(len(points))
    for left, right in pairs:
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            needs_union = left != right
            left = left[needs_union]
            right = right[needs_union]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return points[non_roots].view(np.int64), points[
        _find_roots(parents, non_roots)
    ].view(np.int64)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Split sorted batches into runs that share the same ``(tree, shard, is_query)`` key."""
    for batch in batches:
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("tree", "shard", "is_query")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        yield from zip(
            map(tuple, keys[[0, *boundaries]]), np.split(_points(batch), boundaries)
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], forest: Sequence[Sequence[HammingBound]]
) -> Iterator[ColumnBatch]:
    """Index one shard at a time, then probe the index with the shard's queries, which are sorted after its members."""
    indexed_shard = members = index = None
    for (tree, shard, is_query), runs in itertools.groupby(
        _runs(batches), key=lambda run: run[0]
    ):
        if not is_query:
            members = np.concatenate([points for _, points in runs])
            indexed_shard, index = (tree, shard), HammingIndex(members, forest[tree])
            yield _build_spanning_forest(members, index.pairs(members))
        elif indexed_shard == (tree, shard):
            for _, queries in runs:
                pairs = (
                    (len(members) + query_idx, member_idx)
                    for query_idx, member_idx in index.pairs(queries)
                )
                yield _build_spanning_forest(np.concatenate([members, queries]), pairs)


def _find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    distinct_fingerprints = materialized(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    forest = forest_bounds(max_distance, distinct_fingerprints.count())
    trees = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        _fit_shard_trees(distinct_fingerprints, forest, shard_size)
    )
    route = partial(_route_to_shards, trees=trees)
    routed = map_batches(
        distinct_fingerprints,
        route,
        "tree int, shard int, is_query boolean, fingerprint long",
    )
    shards = routed.repartition("tree", "shard").sortWithinPartitions(*routed.columns)
    return map_batches(
        shards, partial(_search_shards, forest=forest), "src long, dst long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Map each distinct ``fingerprint`` within ``max_distance`` bits of another to ``group``, its cluster's minimum."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")

    def compute_groups() -> DataFrame:
        edges = _find_similar_pairs(fingerprints, max_distance, shard_size)
        return connected_components(edges).selectExpr(
            "node AS fingerprint", "component AS group"
        )

    return materialize_with_cleanup(fingerprints.sparkSession, compute_groups)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``group`` for each row."""
    fingerprinted_docs = with_fingerprints(docs, shingle_words)
    fingerprints = materialized(
        fingerprinted_docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    groups = cluster_fingerprints(fingerprints, max_distance, shard_size)
    joined = salted_lookup(
        fingerprints, groups, "fingerprint", "left", spread_by="doc_id"
    )
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Texts that are null or have no words get fingerprint zero and are clustered like any other. Duplicate rows are
    kept. Rows with a null ID are clustered too; a group containing only such rows has a null ``component_id``.
    """
    grouped = materialized(
        _assign_duplicate_groups(docs, shingle_words, max_distance, shard_size).drop(
            "text_hash"
        )
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return salted_lookup(grouped, component_ids, "group", spread_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def _row_key(text_hash: Column) -> Column:
    """Build a join key that handles null or duplicate IDs. A struct key would be cast in the join, adding a shuffle."""
    return F.concat_ws(":", "doc_id", text_hash)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`find_near_duplicates` group, preserving all columns.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by the lowest text hash, then by
    the other columns serialised as JSON.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, shard_size)
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "row_rank")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    canonical_keys = grouped.groupBy("group").agg(
        F.min_by(_row_key(F.col("text_hash")), sort_key).alias(key_col)
    )
    tiebreaker = F.to_json(
        F.struct(
            *[f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"]
        )
    )
    return (
        docs.withColumn(key_col, _row_key(F.xxhash64("text")))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .where(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
