"""Approximate readership metrics from fixed-size sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import sum_aggregates
from starhouse.plans.star import open_star_schema
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import publish

READER_SKETCHES = Table(
    "ReaderSketches",
    parse_ddl_fields(
        "category_id bigint, month_id int, signed_in_views bigint, readers binary"
    ),
    key_size=2,
)

SKETCH_LG_CONFIG_K = 13  # 2^13 buckets give a standard error of about 1.2%
QUANTILE_ACCURACY = 2000  # rank error is at most 1/2000 of the group's row count
DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def merge_reader_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers for each sketch and every cube total, using 0 for rolled-up keys."""
    return (
        sketches.cube("category_id", "month_id")
        .agg(
            *sum_aggregates("signed_in_views"),
            F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("approx_readers"),
        )
        .fillna(0, ["category_id", "month_id"])
    )


def approx_distinct_readers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct signed-in readers per category and month, with subtotals and a grand total.

    Stores one HyperLogLog sketch per category and month. Totals merge these instead of rescanning the fact table.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    views = star.unchecked_reads(
        "view_id", "article_id", "month_id", "reader_id"
    ).where("reader_id IS NOT NULL")
    sketches = (
        star.reads_with_article(views, "category_id")
        .groupBy("category_id", "month_id")
        .agg(
            F.count("*").alias("signed_in_views"),
            F.hll_sketch_agg("reader_id", SKETCH_LG_CONFIG_K).alias("readers"),
        )
    )
    return merge_reader_sketches(
        publish(spark, warehouse_dir, READER_SKETCHES, sketches)
    )


def approx_duration_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 view duration per category, for anonymous and signed-in readers."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    views = star.unchecked_reads(
        "view_id", "article_id", "is_anonymous", "view_duration"
    )
    timed_views = views.where("view_duration IS NOT NULL")
    estimates = F.percentile_approx(
        "view_duration", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(DURATION_QUANTILES)
    ]
    grouped = star.reads_with_article(timed_views, "category_id").groupBy(
        "category_id", "is_anonymous"
    )
    return grouped.agg(F.count("*").alias("timed_views"), *quantile_cols)


def approx_most_read_articles(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_percent: int = 1,
) -> DataFrame:
    """Return the articles that account for at least ``min_percent`` percent of a month's views.

    Callers may treat the counts as estimates, but they are exact: map-side aggregation makes
    popular articles cheap to count, so a sketch would save little.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    view_counts = star.with_article(star.article_views("month_id")).selectExpr(
        "month_id", "article_id", "total_views AS approx_views"
    )
    monthly_totals = view_counts.groupBy("month_id").agg(
        F.sum("approx_views").alias("month_views")
    )
    with_totals = view_counts.join(
        F.broadcast(monthly_totals), "month_id"
    )  # safe to broadcast: one row per month
    return with_totals.where(
        F.col("approx_views") * 100 >= F.col("month_views") * min_percent
    )
