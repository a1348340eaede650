"""Streaming jobs that consume the article view log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_to_date, hour_start
from starhouse.functions.measures import integer_mean, sum_aggregates
from starhouse.functions.text import normalize_text_key
from starhouse.operators.joins import lookup_join, sum_over_intervals
from starhouse.operators.rows import union_all, get_new_rows
from starhouse.plans.fact_loads import (
    prepare_read_dimensions,
    get_reads_with_natural_keys,
)
from starhouse.plans.facts import in_calendar, with_read_columns
from starhouse.plans.incremental import append_reads
from starhouse.reports.readership.summary import READ_TOTALS, read_total_aggregates
from starhouse.session import materialized
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Store
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, VIEW_LOG
from starhouse.streaming.runner import (
    append_deduplicated,
    read_landing_stream,
    deduplicate_batch,
    run_stream,
    id_ledger_table,
    month_partition,
)

COUNTED_READS = id_ledger_table("CountedReads", "view_id")

HOURLY_READERSHIP = Table(
    "HourlyReadership",
    parse_ddl_fields(
        "hour_start timestamp_ntz, category_id bigint, total_views bigint, anonymous_views bigint,"
        "timed_views bigint, total_duration bigint, month_id int"
    ),
    key_size=2,
    partition_by="month_id",
)

ARRIVED_READS = Table(
    "ArrivedReads",
    parse_ddl_fields(
        "view_id bigint, article_id bigint, viewed_at timestamp_ntz, is_anonymous boolean,"
        "export_date date, month_id int"
    ),
    partition_by="month_id",
)

PUBLICATION_AUDIENCE = Table(
    "PublicationAudience",
    parse_ddl_fields(
        "log_id bigint, article_id bigint, acted_at timestamp_ntz, total_views bigint, anonymous_views bigint,"
        "first_viewed_at timestamp_ntz, month_id int"
    ),
    partition_by="month_id",
)


def stream_fact_article_view(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Stream reads into the fact table exactly once, quarantining those that fail validation.

    A read whose article is missing is loaded in the first batch after that article arrives.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        source = Source(spark, source_dir, strict=True)
        prepare_read_dimensions(draft, source, load_time)
        append_reads(draft, source, batch)

    stream = read_landing_stream(spark, VIEW_LOG, landing_dir or source_dir)
    return get_reads_with_natural_keys(
        run_stream(
            stream, Store(spark, warehouse_dir), "read_fact", process_batch, every
        )
    )


def stream_hourly_readership(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly readership per category, updating earlier hours as late reads arrive."""
    group_cols = ["hour_start", "category_id", "month_id"]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        reads = deduplicate_batch(draft, COUNTED_READS, batch)
        categories = Source(spark, source_dir)[ARTICLES].select(
            "article_id", "category_id"
        )
        enriched_reads = lookup_join(reads, categories, "article_id").withColumn(
            "hour_start", hour_start("viewed_at")
        )
        deltas = materialized(
            enriched_reads.groupBy(*group_cols).agg(*read_total_aggregates())
        )
        draft.merge(
            HOURLY_READERSHIP,
            deltas,
            lambda existing_df: existing_df.unionByName(deltas)
            .groupBy(*group_cols)
            .agg(*sum_aggregates(*READ_TOTALS)),
        )

    stream = with_read_columns(
        read_landing_stream(spark, VIEW_LOG, landing_dir or source_dir).where(
            in_calendar("viewed_at")
        )
    )
    stream = stream.drop("user_id", "reader_id", "duration_sec", "date_id")
    hourly_totals = run_stream(
        stream, Store(spark, warehouse_dir), "hourly_readership", process_batch, every
    ).read(HOURLY_READERSHIP)
    avg_duration = integer_mean("total_duration", "timed_views").alias(
        "avg_duration_sec"
    )
    return hourly_totals.select(
        "hour_start", "category_id", "total_views", "anonymous_views", avg_duration
    )


def _filter_to_nearby_days(
    df: DataFrame, row_time: str, other_df: DataFrame, other_time: str, day_offset: int
) -> DataFrame:
    """Keep rows that match an ``other_df`` row on article and on its date or its date plus ``day_offset`` days."""
    day = timestamp_to_date(other_time)
    article_days = other_df.select(
        "article_id", F.explode(F.array(day, day + day_offset)).alias("day")
    ).distinct()
    return lookup_join(
        df.withColumn("day", timestamp_to_date(row_time)),
        article_days,
        ["article_id", "day"],
        "left_semi",
    ).drop("day")


def _get_nearby_months(
    df: DataFrame, time_col: Column | str, day_offset: int
) -> list[int]:
    """Return the distinct month partitions of the rows and of their dates shifted by ``day_offset`` days."""
    months = df.select(
        F.explode(
            F.array(
                "month_id", month_partition(timestamp_to_date(time_col) + day_offset)
            )
        )
    )
    return [month for (month,) in months.distinct().collect()]


def _update_audiences(draft: Draft, batch: DataFrame) -> None:
    """Update audience totals by joining new reads to all publications and stored reads to new publications.

    Stored reads and publications therefore only need scanning in the month partitions around the batch's rows.
    """
    publication_cols = ["log_id", "article_id", "acted_at", "month_id"]
    previous_release = draft.store.latest()
    new_reads = append_deduplicated(
        draft, ARRIVED_READS, batch.where("view_id IS NOT NULL")
    )
    months = _get_nearby_months(batch, F.coalesce("viewed_at", "acted_at"), -1)
    existing_publications = previous_release.read(PUBLICATION_AUDIENCE, months).select(
        *publication_cols
    )
    batch_publications = batch.where("log_id IS NOT NULL").select(*publication_cols)
    new_publications = materialized(
        get_new_rows(batch_publications, existing_publications, "log_id")
    )
    affected_publications = materialized(
        _filter_to_nearby_days(
            existing_publications, "acted_at", new_reads, "viewed_at", -1
        ).unionByName(new_publications)
    )
    existing_reads = previous_release.read(
        ARRIVED_READS, _get_nearby_months(new_publications, "acted_at", 1)
    )

    join_pairs = {
        "earlier": (new_publications, existing_reads),
        "new": (affected_publications, new_reads),
    }
    interval_dfs, read_dfs = [], []
    for name, (publications, candidate_reads) in join_pairs.items():
        interval_dfs.append(
            publications.selectExpr(
                "*", "acted_at + INTERVAL 24 HOURS AS until", f"'{name}' AS pairing"
            )
        )
        read_dfs.append(
            _filter_to_nearby_days(
                candidate_reads, "viewed_at", publications, "acted_at", 1
            ).withColumn("pairing", F.lit(name))
        )
    deltas = sum_over_intervals(
        union_all(interval_dfs),
        materialized(union_all(read_dfs)),
        ["article_id", "pairing"],
        start="acted_at",
        end="until",
        point_time="viewed_at",
        point_id="view_id",
        amounts={
            "total_views": F.lit(1),
            "anonymous_views": F.col("is_anonymous").cast("int"),
        },
        first="first_viewed_at",
    )

    def apply_deltas(existing_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(deltas.drop("until", "pairing")).groupBy(
            *publication_cols
        )
        return grouped.agg(
            *sum_aggregates("total_views", "anonymous_views"),
            F.min("first_viewed_at").alias("first_viewed_at"),
        )

    draft.merge(PUBLICATION_AUDIENCE, affected_publications, apply_deltas)


def stream_reads_after_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure each publication's audience in its first 24 hours, regardless of which log arrives first."""
    landing_dir = landing_dir or source_dir
    publications = (
        read_landing_stream(spark, AUDIT_LOG, landing_dir)
        .where(normalize_text_key("action_name") == "publish")
        .select(
            "log_id",
            "article_id",
            "acted_at",
            month_partition("acted_at").alias("month_id"),
        )
    )
    reads = (
        read_landing_stream(spark, VIEW_LOG, landing_dir)
        .withColumns(
            {
                "is_anonymous": F.col("user_id").isNull(),
                "month_id": month_partition("viewed_at"),
            }
        )
        .select(*ARRIVED_READS.columns)
    )
    events = publications.unionByName(reads, allowMissingColumns=True)
    release = run_stream(
        events,
        Store(spark, warehouse_dir),
        "publication_audience",
        _update_audiences,
        every,
    )
    return release.read(PUBLICATION_AUDIENCE).drop("month_id")
