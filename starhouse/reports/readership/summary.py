"""Readership summary by article title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import integer_mean, sum_aggregates
from starhouse.functions.text import normalize_text_key
from starhouse.plans import model
from starhouse.plans.star import StarSchema, open_star_schema
from starhouse.sources.schema import Table, parse_ddl_fields

READERSHIP_SUMMARY = Table(
    "ReadershipSummary",
    parse_ddl_fields(
        "title_key string, title string, total_views bigint, anonymous_views bigint,"
        "authenticated_views bigint, avg_duration_sec bigint"
    ),
)

READ_TOTALS = ("total_views", "anonymous_views", "timed_views", "total_duration")


def read_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the additive view measures named in ``READ_TOTALS``."""
    return [
        F.count("*").alias("total_views"),
        F.count_if("is_anonymous").alias("anonymous_views"),
        F.count("view_duration").alias("timed_views"),
        F.sum("view_duration").alias("total_duration"),
    ]


def summarize_readership(star: StarSchema) -> DataFrame:
    """Aggregate views by title, pre-aggregating so that titles are joined and normalized once per article."""
    return (
        star.unchecked_reads("article_sk", "is_anonymous", "view_duration")
        .groupBy("article_sk")
        .agg(*read_total_aggregates())
        .join(
            star.dimension(model.DIM_ARTICLE).select("article_sk", "title"),
            "article_sk",
        )
        .groupBy(normalize_text_key("title").alias("title_key"))
        .agg(F.max("title").alias("title"), *sum_aggregates(*READ_TOTALS))
        .withColumns(
            {
                "authenticated_views": F.col("total_views") - F.col("anonymous_views"),
                "avg_duration_sec": integer_mean("total_duration", "timed_views"),
            }
        )
        .select(*READERSHIP_SUMMARY.columns)
        .orderBy(F.desc("total_views"), "title_key")
    )


def readership_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return total, anonymous and signed-in views and mean view duration per title, most viewed first.

    Articles with the same normalized title are grouped together. Articles with no views are excluded.
    """
    return summarize_readership(open_star_schema(spark, source_dir, warehouse_dir))
