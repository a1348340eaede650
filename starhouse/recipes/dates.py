"""Calendar attributes and time arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import (
    date_key,
    date_names,
    date_parts,
    timestamp_to_date,
    elapsed_seconds,
    week_key,
)
from starhouse.operators.rows import date_series
from starhouse.plans.dimensions import build_date_dimension
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, AUDIT_LOG


def _read_creation_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return Source(spark, source_dir)[ARTICLES].select("article_id", "created_at")


def event_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each workflow event's date key, even if it falls outside the date dimension's range."""
    return (
        Source(spark, source_dir)[AUDIT_LOG]
        .select("log_id", date_key("acted_at").alias("date_id"))
        .distinct()
    )


def creation_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the year, month, day and quarter of each article's creation date."""
    return _read_creation_times(spark, source_dir).withColumns(date_parts("created_at"))


def creation_date_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the month and weekday names of each article's creation date."""
    return _read_creation_times(spark, source_dir).withColumns(date_names("created_at"))


def articles_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the articles created in each ISO week."""
    grouped_by_week = _read_creation_times(spark, source_dir).groupBy(
        week_key("created_at").alias("week_id"),
        F.weekofyear("created_at").alias("week"),
    )
    return grouped_by_week.agg(F.count("*").alias("article_count"))


def decision_deadlines(
    spark: SparkSession, source_dir: str, days: int = 14
) -> DataFrame:
    """Return each article's decision due date, ``days`` days after its creation."""
    return _read_creation_times(spark, source_dir).withColumn(
        "due_on", F.date_add(timestamp_to_date("created_at"), days)
    )


def publication_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seconds from each article's creation to its publication, or null if it is unpublished."""
    lead_time = elapsed_seconds("created_at", "published_at").alias("lead_time_sec")
    return Source(spark, source_dir)[ARTICLES].select("article_id", lead_time)


def articles_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the articles created per day, zero-filling gaps between the first and last creation dates."""
    creation_dates = _read_creation_times(spark, source_dir).select(
        timestamp_to_date("created_at").alias("date")
    )
    counts = creation_dates.groupBy("date").agg(F.count("*").alias("article_count"))
    start_date, end_date = creation_dates.agg(F.min("date"), F.max("date")).first()
    return (
        date_series(spark, start_date, end_date).join(counts, "date", "left").fillna(0)
        if start_date
        else counts
    )


def calendar_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension with the number of workflow events logged on each day."""
    counts = (
        event_date_keys(spark, source_dir)
        .groupBy("date_id")
        .agg(F.count("*").alias("event_count"))
    )
    return (
        build_date_dimension(spark)
        .join(counts, "date_id", "left")
        .fillna(0, ["event_count"])
    )
