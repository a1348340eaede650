"""Forecast of daily reads per category."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key
from starhouse.plans.star import open_star_schema
from starhouse.session import materialized
from starhouse.sources.tables import CATEGORIES

SHARE_HALF_LIFE_DAYS = 90
RIDGE_PENALTY = (
    1e-4  # keeps the coefficient at zero for any month missing from the history
)
BACKGROUND_VIEWS = 1  # pseudocount added to each day when fitting, so a few recent reads do not imply a steep trend


def _calendar_features(forecast_from: date) -> Column:
    """Build a feature vector of a linear trend in years plus one-hot weekday and month, dropping the first of each."""
    weekday_indicators = [f"weekday(day) = {weekday}" for weekday in range(1, 7)]
    month_indicators = [f"month(day) = {month}" for month in range(2, 13)]
    terms = [
        f"datediff(day, DATE '{forecast_from.isoformat()}') / 365",
        *weekday_indicators,
        *month_indicators,
    ]
    return array_to_vector(
        F.array(*[F.expr(f"CAST({term} AS double)") for term in terms])
    )


def forecast_daily_reads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    history_from: date = date(2024, 1, 1),
    forecast_from: date = date(2025, 10, 1),
    forecast_to: date = date(2025, 12, 31),
) -> DataFrame:
    """Forecast daily reads per category from ``forecast_from`` to ``forecast_to``, alongside the actual counts.

    A Poisson regression with trend, weekday and month effects forecasts the daily total, which is less
    noisy than any single category. The total is then allocated by each category's recency-weighted share.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    article_views_df = star.with_article(star.article_views("date_id"), "category_id")
    category_views_df = article_views_df.groupBy("category_id", "date_id").agg(
        F.sum("total_views").alias("views")
    )
    day_col = F.explode(F.sequence(F.lit(history_from), F.lit(forecast_to))).alias(
        "day"
    )
    is_history = F.col("day") < F.lit(forecast_from)
    recency_weight = F.when(
        is_history,
        F.pow(0.5, F.datediff(F.lit(forecast_from), "day") / SHARE_HALF_LIFE_DAYS),
    )
    series_df = materialized(
        star.source[CATEGORIES]
        .select("category_id", day_col)
        .withColumn("date_id", date_key("day"))
        .join(category_views_df, ["category_id", "date_id"], "left")
        .fillna(0, ["views"])
        .withColumn("recent_views", F.col("views") * recency_weight)
    )

    forecast = F.lit(0.0)
    if total_recent_views := series_df.agg(F.sum("recent_views")).first()[0]:
        features = _calendar_features(forecast_from)
        daily_totals_df = (
            series_df.where(is_history)
            .groupBy("day")
            .agg((F.sum("views") + BACKGROUND_VIEWS).alias("label"))
        )
        estimator = GeneralizedLinearRegression(
            family="poisson", regParam=RIDGE_PENALTY, tol=1e-4
        )
        model = estimator.fit(daily_totals_df.withColumn("features", features))
        series_df = model.transform(series_df.withColumn("features", features))
        category_share = (
            F.sum("recent_views").over(Window.partitionBy("category_id"))
            / total_recent_views
        )  # one row per day
        forecast = F.round(
            F.greatest(F.col("prediction") - BACKGROUND_VIEWS, F.lit(0))
            * category_share,
            4,
        )
    return (
        series_df.withColumn("forecast_views", forecast)
        .where(~is_history)
        .select(
            "category_id",
            "date_id",
            F.col("views").alias("actual_views"),
            "forecast_views",
        )
    )
