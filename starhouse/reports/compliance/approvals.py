"""Separation-of-duties reports for article approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.components import strongly_connected_components
from starhouse.operators.joins import lookup_join
from starhouse.operators.timeline import Timeline
from starhouse.plans.actions import (
    DECISION_ACTIONS,
    get_non_author_actions,
    get_logged_actions,
)
from starhouse.session import leaves_only_its_result
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES


def self_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find approvals by the article's author or by a user who previously submitted it."""
    source = Source(spark, source_dir)
    first_submissions = (
        get_logged_actions(source, "submit")
        .groupBy("article_id", "user_id")
        .agg(F.min(F.struct("acted_at", "log_id")).alias("submitted"))
    )
    authors = source[ARTICLES].selectExpr("article_id", "user_id AS author_id")
    approvals = lookup_join(
        get_logged_actions(source, "approve"),
        first_submissions,
        ["article_id", "user_id"],
        "left",
    )
    return (
        lookup_join(approvals, authors, "article_id", "left")
        .selectExpr(
            "log_id",
            "article_id",
            "user_id",
            "acted_at",
            "user_id <=> author_id AS is_author",
            "coalesce(submitted < struct(acted_at, log_id), false) AS is_submitter",
        )
        .where("is_author OR is_submitter")
        .distinct()
    )


def published_without_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find publish events whose latest preceding submission or decision is missing or is not an approval."""
    events = get_logged_actions(
        Source(spark, source_dir), "submit", "publish", *DECISION_ACTIONS
    )
    review_step = F.when(
        F.col("action_key") != "publish", F.struct("action_key", "acted_at")
    )
    return (
        Timeline(events, ["article_id"], ["acted_at", "log_id"])
        .previous(events.distinct(), step=review_step)
        .where("action_key = 'publish' AND step.action_key IS DISTINCT FROM 'approve'")
        .selectExpr(
            "log_id",
            "article_id",
            "user_id",
            "acted_at",
            "step.action_key AS last_step",
            "step.acted_at AS last_step_at",
        )
    )


@leaves_only_its_result
def approval_circles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of users who approve one another's articles, directly or through a cycle of any length."""
    approvals = get_non_author_actions(Source(spark, source_dir), "approve")
    edges = approvals.selectExpr("user_id AS src", "author_id AS dst")
    return strongly_connected_components(edges).toDF(
        "user_id", "circle_id", "circle_size"
    )
