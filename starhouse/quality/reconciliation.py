"""Reconcile every delivered log row as a duplicate, rejected or loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import passes_all_rules
from starhouse.operators.rows import union_all
from starhouse.plans import model
from starhouse.plans.facts import LogMatcher, event_rules, read_fact_rules
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table
from starhouse.sources.store import Store
from starhouse.sources.tables import AUDIT_LOG, VIEW_LOG

# Quarantine tables for export validation, separate from those holding rows pending a warehouse load.
UNLOADABLE_ROWS = {
    model.EVENT_FEED: AUDIT_LOG.quarantine("UnloadableAuditLog"),
    model.READ_FEED: VIEW_LOG.quarantine("UnloadableViewLog"),
}


def rejected_events(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the workflow events and reads an initial fact load would reject, with the first failure reason."""
    source = Source(spark, source_dir)
    draft = Store(spark, store_dir).draft()
    matcher = LogMatcher(source)
    draft.replace_all(
        {
            table: matcher.refused(feed, source[feed.log])
            for feed, table in UNLOADABLE_ROWS.items()
        }
    )
    release = draft.commit()
    return union_all(
        release.read(table).selectExpr(
            f"'{feed.log.name}' AS source_table",
            f"{feed.log.key[0]} AS event_id",
            f"{feed.time} AS event_at",
            "article_id",
            "user_id",
            "reason",
        )
        for feed, table in UNLOADABLE_ROWS.items()
    )


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report received, duplicate, rejected, loaded and late rows, and the maximum delay, per log and export date."""
    source = Source(spark, source_dir)
    matcher = LogMatcher(source)

    def deduplicate_with_counts(log_table: Table, *columns: str) -> DataFrame:
        return (
            source[log_table]
            .groupBy(*log_table.key, "export_date", *columns)
            .agg(F.count("*").alias("copies"))
        )

    events = matcher.match_events(
        deduplicate_with_counts(AUDIT_LOG, "acted_at", "article_id", "user_id")
    )
    reads = matcher.match_reads(
        deduplicate_with_counts(VIEW_LOG, "viewed_at", "article_id")
    )
    return union_all(
        df.withColumn("loaded", passes_all_rules(rules))
        .withColumn(
            "delay_days",
            F.expr(
                f"if(loaded, greatest(datediff(export_date, {event_time_col}), 0), 0)"
            ),
        )
        .groupBy(F.lit(log_table.name).alias("source_table"), "export_date")
        .agg(
            F.expr("sum(copies) AS received_rows"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr("count_if(NOT loaded) AS rejected_rows"),
            F.expr("count_if(loaded) AS loaded_rows"),
            F.expr("count_if(delay_days > 0) AS late_rows"),
            F.expr("max(delay_days) AS max_delay_days"),
        )
        for log_table, df, rules, event_time_col in (
            (AUDIT_LOG, events, event_rules(), "acted_at"),
            (VIEW_LOG, reads, read_fact_rules(), "viewed_at"),
        )
    )
