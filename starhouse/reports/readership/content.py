"""Readership reports by article, category and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.plans.star import open_star_schema
from starhouse.reports.readership.summary import read_total_aggregates
from starhouse.sources.tables import ARTICLE_TAGS, TOPIC_TAGS


def top_articles_by_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Return the most viewed articles per category and month, with their share of the group's views.

    The window computes only the rank, so each task can apply the top-N limit before the shuffle.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    group_cols = ["month_id", "category_id"]
    view_counts = star.with_article(star.article_views("month_id"), "category_id")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_views"), "article_id"
    )
    top_articles = view_counts.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).where(F.col("rank_no") <= top)
    group_totals = view_counts.groupBy(*group_cols).agg(
        F.sum("total_views").alias("group_views")
    )
    return star.with_article(
        top_articles.join(group_totals, group_cols), "title"
    ).selectExpr(
        *group_cols,
        "rank_no",
        "article_id",
        "title",
        "total_views",
        "total_views / group_views AS view_share",
    )


def tag_readership(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return article and view counts per tag, using both primary tags and those in the bridge table.

    ``weighted_views`` splits each article's views evenly across its tags to avoid double counting.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    tags = star.source[TOPIC_TAGS]
    primary_tags = star.articles().select("article_id", "tag_id")
    article_tags = lookup_join(
        primary_tags.unionByName(star.with_article(star.source[ARTICLE_TAGS])),
        tags,
        "tag_id",
        "left_semi",
    )
    tag_totals = (
        article_tags.groupBy("article_id")
        .agg(
            F.collect_set("tag_id").alias("tags")
        )  # bounded by the tag table, which does not grow
        .join(star.article_views(), "article_id", "left")
        .selectExpr(
            "explode(tags) AS tag_id",
            "total_views",
            "total_views / size(tags) AS share",
        )
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("article_count"),
            F.sum("total_views").alias("total_views"),
            F.sum("share").alias("weighted_views"),
        )
    )
    return tags.join(tag_totals, "tag_id", "left").fillna(
        0, ["article_count", "total_views", "weighted_views"]
    )


def article_drill_across(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return workflow and readership metrics for every article, including those with no views.

    Both fact tables are aggregated to one row per article before the join to avoid fan-out.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    event_counts = (
        star.events()
        .groupBy("article_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_escalated").alias("escalated_events"),
        )
    )
    views = star.unchecked_reads("article_id", "is_anonymous", "view_duration")
    count_cols = ["event_count", "escalated_events", "total_views", "anonymous_views"]
    return (
        star.articles()
        .join(event_counts, "article_id", "left")
        .join(
            views.groupBy("article_id").agg(*read_total_aggregates()),
            "article_id",
            "left",
        )
        .fillna(0, count_cols)
        .selectExpr(
            "article_id",
            "title",
            *count_cols,
            "total_duration",
            "published_at IS NOT NULL AND total_views = 0 AS published_unread",
        )
    )


def readership_decay(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return views and their cumulative share by category and whole days since publication."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    category_window = Window.partitionBy(
        "category_id"
    )  # each partition has one row per age in days
    cumulative_views = F.sum("total_views").over(category_window.orderBy("age_days"))
    category_views = F.sum("total_views").over(category_window)
    views = star.unchecked_reads("view_id", "article_id", "viewed_at")
    return (
        star.reads_with_article(views, "category_id", "published_at")
        .where("published_at <= viewed_at")
        .groupBy(
            "category_id",
            F.expr("extract(DAY FROM viewed_at - published_at) AS age_days"),
        )
        .agg(
            F.count("*").alias("total_views"),
            F.count_distinct("article_id").alias("article_count"),
        )
        .withColumn("cumulative_share", cumulative_views / category_views)
    )
