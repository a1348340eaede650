"""Reader segmentation and anomaly detection based on time of day, read volume and content sensitivity."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key
from starhouse.plans.clearances import with_reader_level
from starhouse.plans.star import StarSchema, open_star_schema
from starhouse.session import leaves_only_its_result, materialized

DAY_PARTS = (
    "night",
    "morning",
    "afternoon",
    "evening",
)  # six hours each, starting at midnight

BASELINE_PRIOR_DAYS = (
    20  # number of other active days at which a reader's own baseline gets 50% weight
)
SIGNALS = ("volume", "hours", "level", "restricted")


def _views_by_day_part() -> list[Column]:
    return [
        F.expr(f"count_if(hour(viewed_at) div 6 = {index}) AS {part}")
        for index, part in enumerate(DAY_PARTS)
    ]


def reader_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster signed-in readers with k-means on the share of their reads in each quarter of the day.

    Segments are numbered by average time of day, from earliest to latest.
    """
    reads_df = (
        open_star_schema(spark, source_dir, warehouse_dir)
        .reads("reader_id", "viewed_at")
        .where("reader_id IS NOT NULL")
    )
    profiles_df = materialized(
        reads_df.groupBy(F.col("reader_id").alias("user_id"))
        .agg(F.count("*").alias("total_views"), *_views_by_day_part())
        .selectExpr(
            "user_id",
            "total_views",
            *[f"{part} / total_views AS {part}_share" for part in DAY_PARTS],
        )
    )
    share_cols = profiles_df.columns[2:]
    if len(profiles_df.select(*share_cols).distinct().take(2)) < 2:
        return profiles_df.withColumn("segment_no", F.lit(1))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*share_cols))
    )
    model = KMeans(k=segments, seed=seed, tol=1e-3).fit(features_df)
    mean_day_part = np.array(model.clusterCenters()) @ np.arange(len(DAY_PARTS))
    segment_numbers = F.lit((mean_day_part.argsort().argsort() + 1).tolist())
    return model.transform(features_df).select(
        *profiles_df.columns, segment_numbers[F.col("prediction")].alias("segment_no")
    )


def _log_bucket(value: Column) -> Column:
    """Bucket a non-negative value on a log scale, in steps of about 20%, to keep cardinality low at any magnitude."""
    return F.floor(4 * F.log2(F.greatest(value, F.lit(0)) + 1)).cast("int")


def _aggregate_reader_days(star: StarSchema) -> DataFrame:
    """Return one row per signed-in reader and active day, with a log-bucketed value for each of the ``SIGNALS``."""
    reads_df = star.unchecked_reads("article_id", "reader_id", "viewed_at").where(
        "reader_id IS NOT NULL"
    )
    reader_days_df = (
        with_reader_level(
            star.source, star.with_article(reads_df, "security_level AS article_level")
        )
        .groupBy(
            F.col("reader_id").alias("user_id"), date_key("viewed_at").alias("date_id")
        )
        .agg(
            F.expr("count(*) AS total_views"),
            F.expr("count_if(article_level > reader_level) AS restricted_views"),
            F.expr("max(article_level) AS max_article_level"),
            *_views_by_day_part(),
        )
    )

    def sum_other_days(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("user_id")) - F.col(
            column
        )  # one row per calendar day

    # Cross-entropy of the day's reads against the reader's Laplace-smoothed day-part distribution on other days.
    baseline_shares = {
        part: (sum_other_days(part) + 1)
        / (sum_other_days("total_views") + len(DAY_PARTS))
        for part in DAY_PARTS
    }
    cross_entropy = -sum(
        F.col(part) * F.log(share) for part, share in baseline_shares.items()
    ) / F.col("total_views")
    signal_values = [
        F.col("total_views"),
        cross_entropy,
        F.col("max_article_level"),
        F.col("restricted_views"),
    ]
    return reader_days_df.withColumns(
        dict(zip(SIGNALS, map(_log_bucket, signal_values)))
    ).drop(*DAY_PARTS)


def _compute_tail_probabilities(reader_days_df: DataFrame) -> dict[str, Column]:
    """Return, for each signal, the fraction of all reader-days whose bucket is at or above the current row's."""
    histogram = (
        reader_days_df.unpivot([], list(SIGNALS), "signal", "grade")
        .groupBy("signal", "grade")
        .count()
        .collect()
    )
    tail_probs = {}
    for signal in SIGNALS:
        counts = {
            bucket: count for name, bucket, count in histogram if name == signal
        } or {0: 1}
        tail_counts = np.cumsum(
            [counts.get(bucket, 0) for bucket in range(max(counts), -1, -1)]
        )
        tail_probs[signal] = F.lit((tail_counts[::-1] / tail_counts[-1]).tolist())[
            F.col(signal)
        ]
    return tail_probs


@leaves_only_its_result
def unusual_reader_activity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_chance: float = 1e-4,
) -> DataFrame:
    """Flag the days on which a signed-in reader deviates from their own baseline, for security review.

    There are four signals: read count, time of day, highest article security level, and reads above the
    reader's clearance. Each ``<signal>_chance`` is an empirical p-value: the fraction of the reader's other days
    that were at least as extreme, smoothed toward the all-reader distribution to handle short histories.
    Fisher's method combines them into one ``chance``, and days at or below ``max_chance`` are flagged.
    ``reason`` names the signal with the lowest p-value.
    """
    reader_days_df = materialized(
        _aggregate_reader_days(open_star_schema(spark, source_dir, warehouse_dir))
    )
    reader_window = Window.partitionBy("user_id")  # one row per calendar day
    num_other_days = F.count("*").over(reader_window) - 1
    p_values = {
        f"{signal}_chance": (
            F.count("*").over(reader_window.orderBy(F.desc(signal)))
            - 1
            + BASELINE_PRIOR_DAYS * tail_prob
        )
        / (num_other_days + BASELINE_PRIOR_DAYS)
        for signal, tail_prob in _compute_tail_probabilities(reader_days_df).items()
    }
    baseline_views = F.try_divide(
        F.sum("total_views").over(reader_window) - F.col("total_views"), num_other_days
    )
    neg_log_p_sum = -sum(map(F.log, p_values))
    combined_p_value = F.exp(-neg_log_p_sum) * sum(
        F.pow(neg_log_p_sum, n) / math.factorial(n) for n in range(len(SIGNALS))
    )
    rarest_signal = F.least(
        *[
            F.expr(f"struct({signal}_chance AS chance, '{signal}' AS name)")
            for signal in SIGNALS
        ]
    )
    return (
        reader_days_df.withColumns({"usual_views": baseline_views, **p_values})
        .withColumns({"chance": combined_p_value, "reason": rarest_signal["name"]})
        .where(F.col("chance") <= max_chance)
        .drop(*SIGNALS)
    )
