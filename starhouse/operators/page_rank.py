"""Weighted PageRank for an edge list of integer ``src`` and ``dst`` ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.components import trim_dangling_links
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import union_all
from starhouse.operators.skew import KeySalter
from starhouse.session import materialized, get_shuffle_task_count

STEPS_PER_BLOCK = 12  # Iterations per query plan, before materializing the scores and checking convergence


class _PartitionedLinks:
    """Edges pre-partitioned by source node, so that propagating scores shuffles only the partial sums.

    Sources with too many edges for one task are salted, and the scores are then shuffled to match.
    """

    def __init__(self, transitions: DataFrame):
        self._salts = KeySalter(transitions, "src")
        self._keys = ["src", *self._salts.columns]
        partitioned = self._salts.dealt(transitions, "dst").repartition(
            get_shuffle_task_count(transitions.sparkSession), *self._keys
        )
        self.rows = partitioned.sortWithinPartitions(*self._keys)

    def flows(self, scores: DataFrame) -> DataFrame:
        """Return each edge's score contribution to its destination node."""
        # Force a sort-merge join. Otherwise Spark would broadcast the scores via the driver on every iteration.
        source_scores = self._salts.repeated(
            scores.withColumnRenamed("node", "src")
        ).hint("merge")
        joined = self.rows.join(source_scores, self._keys)
        return joined.selectExpr("dst AS node", "score * share AS score")


def _sum_scores(score_dfs: list[DataFrame]) -> DataFrame:
    return union_all(score_dfs).groupBy("node").agg(F.expr("sum(score) AS score"))


def _sum_power_series(
    first_term: DataFrame, edges: _PartitionedLinks, damping: float, max_residual: float
) -> list[DataFrame]:
    """Propagate ``first_term`` until the residual is within ``max_residual`` and return the sum of each block of terms."""
    # A block is the sum of k consecutive terms. Propagating it k times gives the next block.
    block = first_term
    for _ in range(STEPS_PER_BLOCK - 1):
        block = _sum_scores([first_term, edges.flows(block)])
    blocks = [materialized(block)]
    decay = damping**STEPS_PER_BLOCK
    while (blocks[-1].agg(F.sum("score")).first()[0] or 0) * decay / (
        1 - decay
    ) > max_residual:
        block = blocks[-1]
        for _ in range(STEPS_PER_BLOCK):
            block = _sum_scores([edges.flows(block)])
        blocks.append(materialized(block))
    return blocks


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s ``rank`` and in-degree (``in_links``) from one row per edge with a ``weight``.

    Dangling nodes distribute their score uniformly across all nodes. Since teleportation is also
    uniform, the ranks are proportional to the series 1 + M1 + M²1 + ..., where M is the damped
    transition matrix. No iteration therefore needs a global total, and the series is summed until
    the residual, relative to the total, is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = materialized(
        lookup_join(edges, out_weights, "src").selectExpr(
            "src", "dst", f"{damping}D * weight / total share"
        )
    )
    endpoints = transitions.selectExpr("stack(2, src, 0, dst, 1) AS (node, in_links)")
    nodes = materialized(
        endpoints.groupBy("node").agg(F.sum("in_links").alias("in_links"))
    )
    initial_scores = nodes.selectExpr("node", "1D AS score")

    # Iterate only over nodes with both incoming and outgoing edges. One final step computes the rest.
    all_edges = _PartitionedLinks(transitions)
    inner_edges = _PartitionedLinks(trim_dangling_links(transitions))
    first_term = materialized(_sum_scores([all_edges.flows(initial_scores)]))
    inner_edges.rows.persist().count()  # Lost cache partitions are recomputed from the materialized edges
    try:
        block_sums = _sum_power_series(
            first_term, inner_edges, damping, tolerance * nodes.count()
        )
    finally:
        inner_edges.rows.unpersist()
    scores = materialized(
        _sum_scores(
            [
                initial_scores,
                all_edges.flows(_sum_scores([initial_scores, *block_sums])),
            ]
        )
    )
    total_score = scores.agg(F.sum("score")).first()[0]
    return scores.join(nodes, "node").select(
        "node", (F.col("score") / F.lit(total_score)).alias("rank"), "in_links"
    )
