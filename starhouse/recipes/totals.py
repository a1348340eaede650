"""Counts, averages and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import integer_avg
from starhouse.functions.text import label_sort_key, normalize_text_key
from starhouse.operators.rows import get_distinct_members
from starhouse.plans.star import open_star_schema
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, NOTIFICATIONS, STAFF_USERS, VIEW_LOG


def distinct_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate article titles, ignoring case and trailing spaces and keeping the most frequent spelling."""
    return get_distinct_members(
        Source(spark, source_dir)[ARTICLES], "title", "title_key"
    )


def delivered_reads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows in the view log. An empty log yields one row with a count of 0."""
    return Source(spark, source_dir)[VIEW_LOG].agg(F.count("*").alias("row_count"))


def notices_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count notifications per recipient and type."""
    notifications = (
        Source(spark, source_dir)[NOTIFICATIONS]
        .select("notification_id", "user_id", "notice_type")
        .distinct()
    )
    grouped = notifications.groupBy(
        "user_id", normalize_text_key("notice_type").alias("notice_key")
    )
    return grouped.agg(F.count("*").alias("notice_count"))


def mean_duration_per_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the average view duration per day in whole seconds, truncated toward zero."""
    reads = open_star_schema(spark, source_dir, warehouse_dir).reads(
        "date_id", "view_duration"
    )
    return reads.groupBy("date_id").agg(
        integer_avg("view_duration").alias("avg_duration_sec")
    )


def escalations_per_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count escalated events for each day that has workflow events."""
    events = open_star_schema(spark, source_dir, warehouse_dir).events()
    return events.groupBy("date_id").agg(
        F.count_if("is_escalated").alias("escalated_events")
    )


def signed_in_reads_per_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count authenticated reads for each day that has reads."""
    reads = open_star_schema(spark, source_dir, warehouse_dir).reads(
        "date_id", "is_anonymous"
    )
    return reads.groupBy("date_id").agg(
        F.count_if(~F.col("is_anonymous")).alias("authenticated_views")
    )


def users_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort users by last and first name, ignoring case and collating accented letters with their base letters."""
    users = Source(spark, source_dir)[STAFF_USERS].select(
        "user_id", "last_name", "first_name"
    )
    return users.orderBy(
        label_sort_key("last_name"), label_sort_key("first_name"), "user_id"
    )


def authors_by_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count articles per author, sorted by descending count."""
    author_counts = (
        Source(spark, source_dir)[ARTICLES]
        .groupBy("user_id")
        .agg(F.count("*").alias("article_count"))
    )
    return author_counts.orderBy(F.desc("article_count"), "user_id")
