"""Graph analysis of users who collaborate on articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components
from starhouse.operators.joins import lookup_join
from starhouse.operators.page_rank import page_rank
from starhouse.plans.actions import (
    DECISION_ACTIONS,
    get_non_author_actions,
    get_logged_actions,
)
from starhouse.session import leaves_only_its_result
from starhouse.sources.exports import Source


@leaves_only_its_result
def collaboration_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the connected components of the graph of users who worked on the same articles.

    Each user is linked to one representative per article instead of to every collaborator. This yields
    the same components with at most one edge per event.
    """
    article_users = (
        get_logged_actions(Source(spark, source_dir))
        .select("article_id", "user_id")
        .distinct()
    )
    representatives = article_users.groupBy("article_id").agg(
        F.min("user_id").alias("dst")
    )
    edges = lookup_join(article_users, representatives, "article_id").selectExpr(
        "user_id AS src", "dst"
    )
    return connected_components(edges).toDF("user_id", "group_id", "group_size")


@leaves_only_its_result
def reviewer_influence(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score users by PageRank, with edges from authors to the users who review or decide on their articles.

    Edges are weighted by distinct article count. ``author_count`` is the user's in-degree.
    """
    edges = (
        get_non_author_actions(Source(spark, source_dir), "review", *DECISION_ACTIONS)
        .groupBy(F.col("author_id").alias("src"), F.col("user_id").alias("dst"))
        .agg(F.count_distinct("article_id").alias("weight"))
    )
    return page_rank(edges, damping).toDF("user_id", "influence", "author_count")
