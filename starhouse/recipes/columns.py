"""Row-level flags, text metrics and filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import is_in_date_range
from starhouse.functions.measures import escalation_flag, fill_null
from starhouse.functions.text import (
    remove_spaces,
    normalize_text_key,
    text_length,
    word_count,
)
from starhouse.operators.joins import lookup_join
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.plans.actions import action_level
from starhouse.plans.dimensions import with_clearance
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, STAFF_USERS, VIEW_LOG


def event_action_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each workflow event with the clearance level its action requires."""
    events = (
        Source(spark, source_dir)[AUDIT_LOG].select("log_id", "action_name").distinct()
    )
    return events.withColumn("required_level", action_level("action_name"))


def author_escalations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag articles whose author lacks the required clearance. The flag is false if either level is unknown."""
    source = Source(spark, source_dir)
    authors = with_clearance(source, source[STAFF_USERS]).selectExpr(
        "user_id", "security_level AS author_level"
    )
    return lookup_join(source[ARTICLES], authors, "user_id", "left").select(
        "article_id",
        escalation_flag("author_level", "security_level").alias("is_escalated"),
    )


def read_anonymity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag anonymous reads. A signed-in reader missing from the staff table does not count as anonymous."""
    reads = Source(spark, source_dir)[VIEW_LOG]
    return reads.select(
        "view_id", F.col("user_id").isNull().alias("is_anonymous")
    ).distinct()


def events_in_period(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2024, 2, 15),
    end_date: date = date(2025, 8, 14),
) -> DataFrame:
    """Return workflow events from ``start_date`` to ``end_date`` inclusive, using predicate pushdown."""
    return (
        Source(spark, source_dir)[AUDIT_LOG]
        .where(is_in_date_range("acted_at", start_date, end_date))
        .distinct()
    )


def title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each article's title with its normalized comparison key."""
    return Source(spark, source_dir)[ARTICLES].select(
        "article_id", "title", normalize_text_key("title").alias("title_key")
    )


def article_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the characters in each article's title and text, excluding trailing spaces."""
    return Source(spark, source_dir)[ARTICLES].select(
        "article_id",
        text_length("title").alias("title_length"),
        text_length("content_text").alias("text_length"),
    )


def unspaced_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove spaces from each article's text so that comparisons ignore spacing."""
    articles = Source(spark, source_dir)[ARTICLES]
    return articles.select(
        "article_id", remove_spaces("content_text").alias("unspaced_text")
    )


def article_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each article's word count, computed as in the workflow fact table."""
    return Source(spark, source_dir)[ARTICLES].select(
        "article_id", word_count("content_text").alias("word_count")
    )


def main_tags_or_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each article's main tag ID, or -1 if it is null."""
    return Source(spark, source_dir)[ARTICLES].select(
        "article_id", fill_null("tag_id", UNKNOWN_KEY).alias("tag_id")
    )
