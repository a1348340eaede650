"""Read duration prediction based on article length and reader pace."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.functions.text import word_count
from starhouse.operators.joins import lookup_join
from starhouse.plans.star import open_star_schema
from starhouse.session import leaves_only_its_result, materialized

MAX_READ_DURATION_SEC = (
    3600  # longer durations indicate a page left open rather than reading
)
NUM_LENGTH_BANDS = (
    96  # three bands per doubling of the word count, enough for any text length
)
PACE_PRIOR_READS = (
    3  # number of reads at which a reader's observed pace gets 50% weight
)


def _estimate_median_duration(training_df: DataFrame) -> Column:
    """Return the median duration by length band and reader type (anonymous or signed in), interpolating unseen bands."""
    # Memory is bounded: the aggregation state has one entry per distinct second, and the result has two rows per band.
    medians = (
        training_df.groupBy("is_anonymous", "band")
        .agg(F.median("view_duration").alias("seconds"))
        .collect()
    )
    if not medians:
        return F.lit(0.0)

    def interpolate_median(is_anonymous: bool) -> Column:
        observed_medians = [
            row for row in medians if row.is_anonymous == is_anonymous
        ] or medians
        bands, seconds = zip(
            *sorted((row.band, row.seconds) for row in observed_medians)
        )
        return F.lit(np.interp(range(NUM_LENGTH_BANDS), bands, seconds))[F.col("band")]

    return F.when(F.col("is_anonymous"), interpolate_median(True)).otherwise(
        interpolate_median(False)
    )


@leaves_only_its_result
def predict_read_duration(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    scored_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the duration of every read on or after ``scored_from``, training only on earlier reads.

    The prediction is the median duration for articles of that length, scaled by the reader's historical
    pace. Using medians and a clipped ratio keeps very short views from distorting either factor.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    length_band = (
        F.floor(3 * F.log2(word_count("content_text"))).cast("int").alias("band")
    )
    reads_df = star.reads_with_article(
        star.unchecked_reads(
            "view_id", "article_id", "reader_id", "viewed_at", "view_duration"
        ),
        length_band,
    ).withColumn("is_anonymous", F.col("reader_id").isNull())
    in_scoring_period = F.col("viewed_at") >= timestamp_ntz_lit(scored_from)
    valid_history_df = reads_df.where(
        ~in_scoring_period & F.col("view_duration").between(0, MAX_READ_DURATION_SEC)
    )
    training_df = materialized(
        valid_history_df.select("reader_id", "is_anonymous", "band", "view_duration")
    )

    median_duration = _estimate_median_duration(training_df)
    log_ratio = F.greatest(
        F.least(F.log1p("view_duration") - F.log1p(median_duration), F.lit(1.0)),
        F.lit(-1.0),
    )
    reader_pace_df = (
        training_df.where("NOT is_anonymous")
        .groupBy("reader_id")
        .agg((F.sum(log_ratio) / (F.count("*") + PACE_PRIOR_READS)).alias("log_pace"))
    )
    predicted_duration = F.least(
        median_duration * F.exp(F.zeroifnull("log_pace")),
        F.lit(float(MAX_READ_DURATION_SEC)),
    )
    return lookup_join(
        reads_df.where(in_scoring_period),
        reader_pace_df,
        "reader_id",
        "left",
        spread_by="view_id",
    ).select(
        "view_id",
        F.col("view_duration").alias("duration_sec"),
        F.round(predicted_duration, 3).alias("predicted_sec"),
    )
