"""Readership reports by calendar period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key, date_key_to_date, month_key, week_key
from starhouse.functions.measures import integer_mean, sum_aggregates
from starhouse.plans import model
from starhouse.plans.star import open_star_schema
from starhouse.reports.readership.summary import READ_TOTALS, read_total_aggregates
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import publish, estimate_sort_tasks

DAILY_ARTICLE_READERSHIP = Table(
    "DailyArticleReadership",
    parse_ddl_fields(
        "article_id bigint, date_id int, total_views bigint, anonymous_views bigint, signed_in_readers bigint,"
        "timed_views bigint, total_duration bigint, views_to_date bigint, month_id int"
    ),
    key_size=2,
    partition_by="month_id",
    sort_by=("date_id",),
)

TRAILING_DAYS = (1, 7, 28)


def readership_by_period(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 2, 15),
    last_day: date = date(2025, 8, 14),
) -> DataFrame:
    """Return views and total view duration per month, from ``first_day`` to ``last_day`` inclusive.

    On a published warehouse, partition pruning limits the scan to those months.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return (
        star.daily_reads(first_day, last_day)
        .join(star.dimension(model.DIM_DATE), "date_id")
        .groupBy("year", "month", "month_name")
        .agg(*sum_aggregates("total_views", "total_duration"))
    )


def daily_article_readership(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the aggregate table of views per article and day, with distinct readers and a running total."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    daily_totals = (
        star.unchecked_reads("article_id", "date_id", "reader_id", "view_duration")
        .transform(star.dealt, "article_id", "date_id")
        .withColumn("is_anonymous", F.col("reader_id").isNull())
        .groupBy("article_id", "date_id")
        .agg(
            *read_total_aggregates(),
            F.count_distinct("reader_id").alias("signed_in_readers"),
        )
    )
    running_window = Window.partitionBy("article_id").orderBy(
        "date_id"
    )  # each partition has one row per day
    articles = star.dealt(star.articles().select("article_id"), "article_id")
    matched_totals = star.dealt(daily_totals, "article_id").join(articles, "article_id")
    result = matched_totals.withColumns(
        {
            "views_to_date": F.sum("total_views").over(running_window),
            "month_id": F.expr("date_id div 100"),
        }
    )
    num_tasks = estimate_sort_tasks(star.rough(model.READ_FEED))
    return publish(
        spark, warehouse_dir, DAILY_ARTICLE_READERSHIP, result, num_tasks
    ).drop("month_id")


def readership_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up readership by ISO week, month, quarter, year and overall, with exact distinct counts at every level.

    Views are pre-aggregated per article and per reader into buckets: weeks split at month boundaries. Each
    article or reader is counted only in its first bucket of a period, so rows are not duplicated per level.
    """

    def get_period_keys(date_col: str) -> dict[str, Column]:
        quarter = F.year(date_col) * 10 + F.quarter(date_col)
        overall = F.when(F.col(date_col).isNotNull(), 0)
        return {
            "week": week_key(date_col),
            "month": month_key(date_col),
            "quarter": quarter,
            "year": F.year(date_col),
            "all": overall,
        }

    star = open_star_schema(spark, source_dir, warehouse_dir)
    views = star.reads("date_id", "article_id", "reader_id", "view_duration")
    view_date = date_key_to_date("date_id")
    current_keys = get_period_keys("start")
    previous_keys = get_period_keys("start_before")
    member_window = Window.partitionBy("is_article", "member").orderBy(
        "start"
    )  # each partition has one row per bucket
    first_seen_counts = [
        F.count_if(
            F.col("member").isNotNull()
            & ~current_keys[grain].eqNullSafe(previous_keys[grain])
        ).alias(grain)
        for grain in current_keys
    ]
    bucket_totals = (
        views.withColumn(
            "start", F.greatest(F.trunc(view_date, "week"), F.trunc(view_date, "month"))
        )
        .selectExpr(
            "start",
            "view_duration",
            "stack(2, true, article_id, false, reader_id) AS (is_article, member)",
        )
        .transform(star.dealt, "start", "is_article", "member")
        .withColumn("is_anonymous", F.col("member").isNull())
        .groupBy("start", "is_article", "member")
        .agg(*read_total_aggregates())
        .transform(star.dealt, "is_article", "member")
        .withColumn("start_before", F.lag("start").over(member_window))
        .groupBy("start", "is_article")
        .agg(*sum_aggregates(*READ_TOTALS), *first_seen_counts)
    )
    rollup_levels = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            period_key.alias("period_id"),
            F.col(grain).alias("newcomers"),
        )
        for grain, period_key in current_keys.items()
    ]
    return (
        bucket_totals.select("*", F.inline(F.array(*rollup_levels)))
        .groupBy("period_kind", "period_id")
        .agg(
            *[
                F.expr(f"sum({name}) FILTER (WHERE NOT is_article) AS {name}")
                for name in READ_TOTALS
            ],
            F.expr("sum(newcomers) FILTER (WHERE is_article) AS article_count"),
            F.expr("sum(newcomers) FILTER (WHERE NOT is_article) AS signed_in_readers"),
        )
        .select(
            "period_kind",
            "period_id",
            "total_views",
            "article_count",
            "signed_in_readers",
            F.expr("anonymous_views / total_views AS anonymous_share"),
            integer_mean("total_duration", "timed_views").alias("avg_duration_sec"),
        )
    )


def daily_readership_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return views and exact distinct readers per calendar day, plus 7-day views and 7- and 28-day readers.

    A reader is counted once per trailing window, by their latest active day in it. Each active day therefore
    applies until the reader's next one, and only the aggregated counts are exploded across days.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    max_window_days = max(TRAILING_DAYS)
    next_active_day = F.lead("day").over(
        Window.partitionBy("reader_id").orderBy("day")
    )  # one row per reader per day
    contributions = (
        star.reads("reader_id", "date_id")
        .transform(star.dealt, "reader_id", "date_id")
        .groupBy("reader_id", "date_id")
        .agg(F.count("*").alias("views"))
        .transform(star.dealt, "reader_id")
        .withColumn("day", date_key_to_date("date_id"))
        .withColumn(
            "latest_for",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)),
        )
        .groupBy("day", "latest_for")
        .agg(*sum_aggregates("views"), F.count("reader_id").alias("readers"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1)))
        )
    )
    trend = contributions.groupBy(
        date_key(F.date_add("day", "days_later")).alias("date_id")
    ).agg(
        F.expr("sum(if(days_later = 0, views, 0)) AS total_views"),
        F.expr("sum(if(days_later < 7, views, 0)) AS views_7d"),
        *[
            F.expr(
                f"sum(if(days_later < least(latest_for, {n}), readers, 0)) AS readers_{n}d"
            )
            for n in TRAILING_DAYS
        ],
    )
    return (
        star.dimension(model.DIM_DATE)
        .select("date_id")
        .join(trend, "date_id", "left")
        .fillna(0)
    )
