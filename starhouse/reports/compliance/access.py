"""Reports on clearance headcounts and unauthorized reads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_key, month_index_to_key, month_key_to_index
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import get_latest_rows
from starhouse.plans import model
from starhouse.plans.clearances import (
    build_change_entries,
    build_initial_entries,
    with_reader_level,
)
from starhouse.plans.star import open_star_schema
from starhouse.sources.exports import Source
from starhouse.sources.tables import AUDIT_LOG, USER_CHANGES


def restricted_reads(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return view and reader counts for articles that were read without the required clearance.

    Anonymous and unknown readers have level 0.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    views_with_level = with_reader_level(
        star.source, star.article_views("reader_id"), spread_by="article_id"
    )
    return (
        star.with_article(views_with_level, "security_level AS required_level")
        .withColumn("shortfall", F.expr("required_level - reader_level"))
        .groupBy("article_id", "required_level")
        .agg(
            F.expr("sum(total_views) AS total_views"),
            F.expr("sum(if(shortfall > 0, total_views, 0)) AS restricted_views"),
            F.expr(
                "sum(if(shortfall > 0 AND reader_id IS NULL, total_views, 0)) AS anonymous_views"
            ),
            F.expr(
                "count_if(shortfall > 0 AND reader_id IS NOT NULL) AS signed_in_readers"
            ),
            F.expr("max(shortfall) AS max_shortfall"),
        )
        .where("restricted_views > 0")
    )


def reads_before_publication(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find articles that were read before publication, including those never published.

    ``outsider_views`` counts early reads by signed-in users who neither wrote nor worked on the article.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    reads = star.unchecked_reads("view_id", "article_id", "reader_id", "viewed_at")
    early_reads = (
        star.reads_with_article(reads, "published_at", "user_id AS author_id")
        .where("published_at IS NULL OR published_at > viewed_at")
        .groupBy("article_id", "published_at", "author_id", "reader_id")
        .agg(F.count("*").alias("views"), F.min("viewed_at").alias("viewed_at"))
    )
    contributors = (
        star.source[AUDIT_LOG]
        .selectExpr("article_id", "user_id AS reader_id", "true AS involved")
        .distinct()
    )
    return (
        lookup_join(early_reads, contributors, ["article_id", "reader_id"], "left")
        .groupBy("article_id", "published_at")
        .agg(
            F.expr("sum(views) AS early_views"),
            F.expr("min(viewed_at) AS first_viewed_at"),
            F.expr("sum(if(reader_id IS NULL, views, 0)) AS anonymous_views"),
            F.expr(
                "sum(if(reader_id <> author_id AND involved IS NULL, views, 0)) AS outsider_views"
            ),
        )
    )


def clearance_headcount(
    spark: SparkSession,
    source_dir: str,
    start_month: int = 202401,
    end_month: int = 202512,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Count users per department and clearance level at the end of each month."""
    source = Source(spark, source_dir)
    start_index = month_key_to_index(F.lit(start_month))
    end_index = month_key_to_index(F.lit(end_month))
    entries = (
        build_initial_entries(source, load_time)
        .unionByName(build_change_entries(source, source[USER_CHANGES], load_time))
        .withColumn(
            "from_month",
            F.greatest(month_key_to_index(month_key("valid_from")), start_index),
        )
        .where(F.col("from_month") <= end_index)
    )
    next_month = F.lead("from_month").over(
        Window.partitionBy("user_id").orderBy("from_month")
    )  # At most one row per user and month
    interval_counts = (
        get_latest_rows(entries, ["user_id", "from_month"], ["valid_from", "change_id"])
        .withColumn("to_month", F.coalesce(next_month - 1, end_index))
        .groupBy("department_id", "security_level", "from_month", "to_month")
        .agg(F.count("*").alias("users"))
    )
    return (
        interval_counts.withColumn(
            "month", F.explode(F.sequence("from_month", "to_month"))
        )
        .groupBy(
            month_index_to_key("month").alias("month_id"),
            "department_id",
            "security_level",
        )
        .agg(F.sum("users").alias("user_count"))
    )
