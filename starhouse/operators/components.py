"""Connected component algorithms for an edge list of integer ``src`` and ``dst`` ids.

Each iteration is a join and an aggregation, with intermediate state materialized to shared
storage. The algorithms run to convergence; there is no limit on path length.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.session import materialized

FIRST_SEARCH_STEPS = 16  # Initial iteration limit; without convergence, partial results are merged and it doubles


def _join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node attributes to both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        edges = lookup_join(edges, nodes.toDF(*column_names), endpoint)
    return edges


def trim_dangling_links(edges: DataFrame) -> DataFrame:
    """Keep the edges that have both a predecessor and a successor edge, as only these can be on a cycle."""
    with_predecessor = lookup_join(
        edges, edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
    )
    return materialized(
        lookup_join(
            with_predecessor,
            edges.selectExpr("src AS dst").distinct(),
            "dst",
            "left_semi",
        )
    )


def _resolve_component_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``node``-to-``label`` mappings to get each node's component id and size."""
    *earlier_mappings, labelled = [
        mapping.select("node", "label") for mapping in label_mappings
    ]
    for mapping in reversed(earlier_mappings):
        joined = lookup_join(mapping, labelled.toDF("label", "final"), "label", "left")
        labelled = joined.selectExpr("node", "coalesce(final, label) AS label")
    labelled = materialized(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled, components, "label").select(
        "node", "component", "size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the lowest node id in it) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node takes the label with
    the lowest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so even a long chain converges in O(log n) iterations.
    """
    edges = materialized(edges.select("src", "dst").distinct())
    label_mappings = []
    for seed in itertools.count():
        neighbours = edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, other)"
        )
        mapping = materialized(
            neighbours.groupBy("node").agg(
                F.expr(f"min_by(other, xxhash64({seed}, other)) AS label")
            )
        )
        label_mappings.append(mapping)
        edges = materialized(
            _join_node_attributes(edges, mapping)
            .where("src_label <> dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            .distinct()
        )
        if edges.isEmpty():
            return _resolve_component_labels(label_mappings)


def _propagate_min_labels(
    edges: DataFrame, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Return the minimum hash ``upstream`` and ``downstream`` of each ``node``, and a convergence flag.

    Hashes propagate one edge per iteration. Each node also follows a shortcut whose length doubles
    every iteration (pointer jumping), so a long path or cycle converges in O(log n) iterations.
    """
    # Process both directions at once, as two independent copies of the graph.
    directed_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, target)"
    )
    state = materialized(
        directed_edges.selectExpr(
            "forward",
            "stack(2, target, node, node, CAST(NULL AS bigint)) AS (node, origin)",
        )
        .groupBy("forward", "node")
        .agg(F.min("origin").alias("shortcut"))
        .withColumn("label", F.xxhash64("node"))
    )
    for _ in range(max_iterations):
        shortcuts = state.where("shortcut IS NOT NULL").selectExpr(
            "forward", "shortcut AS node", "node AS target"
        )
        all_edges = directed_edges.withColumn("jump", F.lit(False)).unionByName(
            shortcuts.withColumn("jump", F.lit(True))
        )
        messages = lookup_join(all_edges, state, ["node", "forward"]).selectExpr(
            "forward",
            "target AS node",
            "label",
            "if(jump, shortcut, NULL) AS shortcut",
            "NULL AS held",
        )
        state = materialized(
            messages.unionByName(
                state.selectExpr(
                    "forward", "node", "label", "NULL AS shortcut", "label AS held"
                )
            )
            .groupBy("forward", "node")
            .agg(
                F.min("label").alias("label"),
                F.min("shortcut").alias("shortcut"),
                F.expr("min(label) < min(held) AS changed"),
            )
        )
        if converged := state.where("changed").isEmpty():
            break
    min_labels = state.groupBy("node").agg(
        F.expr("min(label) FILTER (WHERE forward) AS upstream"),
        F.expr("min(label) FILTER (WHERE NOT forward) AS downstream"),
    )
    return min_labels, converged


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the nodes on directed cycles, each with its strongly connected ``component`` and its ``size``.

    Nodes with the same minimum hash both upstream and downstream share a component and are contracted.
    Once propagation has converged, nodes with different hashes cannot share a component, so the edges
    between them are removed. Both steps shrink the graph and are repeated until no cycles remain.
    """
    edges = materialized(edges.where("src <> dst").select("src", "dst").distinct())
    label_mappings = []
    max_iterations = FIRST_SEARCH_STEPS
    while not (edges := trim_dangling_links(edges)).isEmpty():
        nodes, converged = _propagate_min_labels(edges, max_iterations)
        hash_columns = ["upstream", "downstream"]
        representatives = (
            nodes.where("upstream = downstream")
            .groupBy(*hash_columns)
            .agg(F.min("node").alias("label"))
        )
        mapping = materialized(
            lookup_join(nodes, representatives, hash_columns, "left").withColumn(
                "label", F.coalesce("label", "node")
            )
        )
        label_mappings.append(mapping)
        cross_edges = _join_node_attributes(edges, mapping).where(
            "src_label <> dst_label"
        )
        if converged:
            cross_edges = cross_edges.where(
                "src_upstream = dst_upstream AND src_downstream = dst_downstream"
            )
        else:
            max_iterations *= 2
        edges = materialized(
            cross_edges.selectExpr("src_label AS src", "dst_label AS dst").distinct()
        )
    return _resolve_component_labels(
        label_mappings or [edges.toDF("node", "label")]
    ).where("size > 1")
