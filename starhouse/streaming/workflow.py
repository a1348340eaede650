"""Streaming jobs on the workflow log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import escalation_flag, fill_null, sum_aggregates
from starhouse.functions.text import normalize_text_key
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import conform_to_schema
from starhouse.plans.actions import INITIAL_STATUS, action_status
from starhouse.plans.dimensions import with_clearance
from starhouse.sources.compaction import compact_recent_appends
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, STAFF_USERS
from starhouse.streaming.runner import (
    append_deduplicated,
    read_landing_stream,
    deduplicate_batch,
    run_stream,
    id_ledger_table,
    month_partition,
)

ESCALATION_ALERTS = Table(
    "EscalationAlerts",
    parse_ddl_fields(
        "log_id bigint, acted_at timestamp_ntz, user_id bigint, article_id bigint, action_key string,"
        "actor_level smallint, required_level smallint, export_date date, export_month int"
    ),
    partition_by="export_month",
)

COUNTED_EVENTS = id_ledger_table("CountedEvents", "log_id")

# Each micro-batch appends a partial aggregate per article. Use read_article_statuses to get the merged status.
ARTICLE_STATUS = Table(
    "ArticleStatus",
    parse_ddl_fields(
        "article_id bigint, status_code smallint, status_since timestamp_ntz, is_published boolean,"
        "event_count bigint, last_acted_at timestamp_ntz, status_log_id bigint"
    ),
)


def stream_escalation_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert for each incoming workflow event whose user lacks the clearance the article requires."""

    def append_alerts(draft: Draft, batch: DataFrame) -> None:
        source = Source(spark, source_dir)
        articles = source[ARTICLES].selectExpr(
            "article_id", "security_level AS required_level"
        )
        actors = with_clearance(source, source[STAFF_USERS]).selectExpr(
            "user_id", "security_level AS actor_level"
        )
        events = lookup_join(
            lookup_join(batch, articles, "article_id"), actors, "user_id"
        )
        append_deduplicated(
            draft,
            ESCALATION_ALERTS,
            events.where(escalation_flag("actor_level", "required_level")),
            batch,
        )

    stream = read_landing_stream(
        spark, AUDIT_LOG, landing_dir or source_dir
    ).withColumns(
        {
            "action_key": normalize_text_key("action_name"),
            "export_month": month_partition("export_date"),
        }
    )
    release = run_stream(
        stream, Store(spark, warehouse_dir), "escalation_alerts", append_alerts, every
    )
    return release.read(ESCALATION_ALERTS).drop("export_date", "export_month")


def _combine_statuses(rows: DataFrame) -> DataFrame:
    """Merge partial status aggregates into one row per article. The result is independent of merge order."""
    ordering_key = F.when(
        F.col("status_since").isNotNull(), F.struct("status_since", "status_log_id")
    )
    return rows.groupBy("article_id").agg(
        fill_null(F.max_by("status_code", ordering_key), INITIAL_STATUS).alias(
            "status_code"
        ),
        F.max("status_since").alias("status_since"),
        F.max_by("status_log_id", ordering_key).alias("status_log_id"),
        F.bool_or("is_published").alias("is_published"),
        F.max("last_acted_at").alias("last_acted_at"),
        *sum_aggregates("event_count"),
    )


def _update_statuses(draft: Draft, batch: DataFrame) -> None:
    draft.append(
        ARTICLE_STATUS,
        _combine_statuses(deduplicate_batch(draft, COUNTED_EVENTS, batch)),
    )
    compact_recent_appends(draft, ARTICLE_STATUS, _combine_statuses)


def read_article_statuses(release: Release) -> DataFrame:
    """Return each article's current status by merging the partial aggregates written by the stream."""
    return conform_to_schema(
        _combine_statuses(release.read(ARTICLE_STATUS)), ARTICLE_STATUS
    ).drop("status_log_id")


def stream_article_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each article's workflow status from events that may arrive out of order."""
    status = action_status("action_name")
    stream = read_landing_stream(spark, AUDIT_LOG, landing_dir or source_dir).select(
        "log_id",
        "export_date",
        "article_id",
        status.alias("status_code"),
        F.when(status.isNotNull(), F.col("acted_at")).alias("status_since"),
        F.col("log_id").alias("status_log_id"),
        (normalize_text_key("action_name") == "publish").alias("is_published"),
        F.lit(1).alias("event_count"),
        F.col("acted_at").alias("last_acted_at"),
    )
    return read_article_statuses(
        run_stream(
            stream,
            Store(spark, warehouse_dir),
            "article_status",
            _update_statuses,
            every,
        )
    )
