"""Reports on signed-in reader behavior: department reach, sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_key_to_index
from starhouse.functions.measures import fill_null, sum_aggregates
from starhouse.operators.joins import lookup_join
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.operators.timeline import Timeline
from starhouse.plans import model
from starhouse.plans.star import open_star_schema
from starhouse.sources.tables import DEPARTMENTS, STAFF_USERS


def department_readership_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate views by reader department and owner department, with the share of the former's staff reached.

    Anonymous readers and unknown users or departments are reported as department -1.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    departments = star.source[DEPARTMENTS]
    staff = lookup_join(
        star.source[STAFF_USERS], departments, "department_id", "left_semi"
    ).selectExpr("user_id AS reader_id", "department_id AS reader_department_id")
    owner_departments = departments.selectExpr(
        "department_id", "department_id AS owner"
    )
    reads = star.reads_with_article(
        star.unchecked_reads("view_id", "article_id", "reader_id"), "department_id"
    )
    views_per_reader = (
        lookup_join(reads, owner_departments, "department_id", "left")
        .groupBy(
            "reader_id", fill_null("owner", UNKNOWN_KEY).alias("owner_department_id")
        )
        .agg(F.count("*").alias("total_views"))
    )
    department_pair_totals = (
        lookup_join(views_per_reader, staff, "reader_id", "left")
        .groupBy("reader_department_id", "owner_department_id")
        .agg(
            *sum_aggregates("total_views"),
            F.count("reader_id").alias("signed_in_readers"),
        )
    )
    headcounts = staff.groupBy("reader_department_id").agg(
        F.count("*").alias("headcount")
    )
    return (
        department_pair_totals.join(headcounts, "reader_department_id", "left")
        .withColumn("staff_reach", F.col("signed_in_readers") / F.col("headcount"))
        .drop("headcount")
        .fillna(UNKNOWN_KEY, ["reader_department_id"])
    )


def reading_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_gap_sec: int = 1800,
) -> DataFrame:
    """Sessionize each signed-in reader's reads, starting a new session after a gap longer than ``max_gap_sec``."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    signed_in_filter = "reader_id IS NOT NULL"
    timeline = Timeline(
        star.rough(model.READ_FEED).where(signed_in_filter),
        ["reader_id"],
        ["viewed_at", "view_id"],
    )
    reads = star.reads(
        "view_id", "reader_id", "viewed_at", "article_id", "view_duration"
    ).where(signed_in_filter)
    is_same_session = F.col("viewed_at") <= F.col("read_before") + F.make_dt_interval(
        secs=F.lit(max_gap_sec)
    )
    reads_with_session_starts = timeline.previous(
        reads, read_before=F.col("viewed_at")
    ).withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col("viewed_at"))
    )
    return (
        timeline.previous(reads_with_session_starts, opened_at=F.col("opens_at"))
        .groupBy(
            F.col("reader_id").alias("user_id"),
            F.coalesce("opens_at", "opened_at").alias("started_at"),
        )
        .agg(
            F.max("viewed_at").alias("ended_at"),
            F.count("*").alias("total_views"),
            F.count_distinct("article_id").alias("article_count"),
            F.sum("view_duration").alias("total_duration"),
        )
    )


def reader_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for reader cohorts, defined by the month of each reader's first read."""
    cohort_window = Window.partitionBy(
        "cohort_month"
    )  # At most one row per cohort and month
    return (
        open_star_schema(spark, source_dir, warehouse_dir)
        .reads("reader_id", "month_id")
        .where("reader_id IS NOT NULL")
        .distinct()
        .withColumn(
            "cohort_month", F.min("month_id").over(Window.partitionBy("reader_id"))
        )  # At most one row per reader and month
        .groupBy(
            "cohort_month",
            (month_key_to_index("month_id") - month_key_to_index("cohort_month")).alias(
                "months_later"
            ),
        )
        .agg(F.count("*").alias("active_readers"))
        .withColumn("cohort_size", F.max("active_readers").over(cohort_window))
        .withColumn("retention", F.col("active_readers") / F.col("cohort_size"))
    )
