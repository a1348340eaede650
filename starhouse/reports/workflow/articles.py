"""Article status, lifecycle milestone and lead time reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import elapsed_seconds
from starhouse.functions.measures import fill_null
from starhouse.operators.quantiles import exact_quantiles
from starhouse.operators.rows import get_latest_rows
from starhouse.plans.actions import (
    ACTION_STATUSES,
    INITIAL_STATUS,
    action_status,
    get_logged_actions,
)
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES

MILESTONES = {
    "submitted_at": "submit",
    "reviewed_at": "review",
    "approved_at": "approve",
    "first_published_at": "publish",
}


def article_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per article with each milestone's earliest timestamp, the rework count and time to publish."""
    source = Source(spark, source_dir)
    milestone_aggs = [
        F.min(F.when(F.col("action_key") == action, F.col("acted_at"))).alias(name)
        for name, action in MILESTONES.items()
    ]
    event_stats = (
        get_logged_actions(source)
        .distinct()
        .groupBy("article_id")
        .agg(
            *milestone_aggs,
            F.count("*").alias("event_count"),
            F.expr("count_if(action_key = 'requestchange') AS rework_count"),
            F.count_distinct("user_id").alias("actor_count"),
        )
    )
    return (
        source[ARTICLES]
        .select("article_id", "created_at")
        .join(event_stats, "article_id", "left")
        .fillna(0, ["event_count", "rework_count", "actor_count"])
        .withColumn(
            "seconds_to_publish", elapsed_seconds("created_at", "first_published_at")
        )
    )


def status_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return articles whose stored status differs from the status implied by their latest status event."""
    source = Source(spark, source_dir)
    status_events = get_logged_actions(source, *ACTION_STATUSES).select(
        "article_id", "acted_at", "log_id", action_status("action_key").alias("status")
    )
    return (
        source[ARTICLES]
        .join(
            get_latest_rows(status_events, ["article_id"], ["acted_at", "log_id"]),
            "article_id",
            "left",
        )
        .select(
            "article_id",
            "status_code",
            fill_null("status", INITIAL_STATUS)
            .cast("smallint")
            .alias("implied_status"),
            F.col("log_id").alias("last_log_id"),
        )
        .where("status_code <> implied_status")
    )


def time_to_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact median, p90 and maximum time from creation to publication, per department and quarter."""
    lead_times = (
        Source(spark, source_dir)[ARTICLES]
        .where("published_at IS NOT NULL")
        .select(
            "department_id",
            F.year("published_at").alias("year"),
            F.quarter("published_at").alias("quarter"),
            elapsed_seconds("created_at", "published_at").alias("lead_time"),
        )
    )
    quantiles = {
        "median_sec": Fraction(1, 2),
        "p90_sec": Fraction(9, 10),
        "max_sec": Fraction(1),
    }
    lead_time_stats = exact_quantiles(
        lead_times, ["department_id", "year", "quarter"], "lead_time", quantiles
    )
    return lead_time_stats.withColumnRenamed("row_count", "article_count")
