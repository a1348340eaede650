"""Incremental loads that append a range of export dates to an existing warehouse without rebuilding it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import month_key
from starhouse.operators.constraints import IntegrityError
from starhouse.plans import model
from starhouse.plans.fact_loads import (
    prepare_read_dimensions,
    prepare_workflow_dimensions,
)
from starhouse.plans.facts import FactLoader
from starhouse.plans.merges import read_change_feed, merge_user_changes
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources.exports import Source
from starhouse.sources.redelivery import filter_new_rows
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Store, WriteResult, estimate_sort_tasks
from starhouse.sources.tables import AUDIT_LOG, VIEW_LOG

READ_BATCHES = Table(
    "ReadBatches",
    parse_ddl_fields(
        "batch_no int, month_id int, added_rows bigint, stored_rows bigint, stored_duration bigint"
    ),
    key_size=2,
)

REFRESH_CUTOFFS = (date(2024, 4, 1), date(2025, 1, 1))


def filter_by_export_date(
    df: DataFrame, exported_from: date | None, exported_before: date | None
) -> DataFrame:
    """Return the rows first exported in ``[exported_from, exported_before)``. Either bound may be ``None``."""
    if exported_from:
        df = df.where(F.col("export_date") >= exported_from)
    return df.where(F.col("export_date") < exported_before) if exported_before else df


def append_new_rows(
    draft: Draft,
    loader: FactLoader,
    feed: model.FactFeed,
    log_df: DataFrame,
    retry: bool = True,
) -> WriteResult:
    """Append new valid rows to the feed's fact table, quarantine invalid rows, and return the append result.

    With ``retry``, quarantined rows that are now valid are also loaded and removed from quarantine. Late-arriving
    rows are written as new files in their month's partition; existing fact files are never rewritten.
    """
    quarantined_df = draft.read(feed.quarantine).select(*log_df.columns)
    num_tasks = estimate_sort_tasks(log_df)
    if retry := retry and feed.quarantine in draft:
        log_df = log_df.union(
            materialized(loader.loadable(feed, quarantined_df).select(*log_df.columns))
        )
    deduplicated_df = filter_new_rows(
        draft,
        feed.fact,
        log_df.withColumn("month_id", month_key(feed.time)),
        tasks=num_tasks,
    )
    new_rows = materialized(deduplicated_df.select(*log_df.columns))
    fact_rows = loader.fact_rows(feed, new_rows, is_distinct=True)
    append_facts = partial(
        draft.append, feed.fact, fact_rows, estimate_sort_tasks(new_rows)
    )

    def update_quarantine() -> None:
        if retry:
            draft.replace(
                feed.quarantine, loader.refused(feed, quarantined_df.union(new_rows))
            )
        else:
            draft.append(
                feed.quarantine,
                filter_new_rows(draft, feed.quarantine, loader.refused(feed, new_rows)),
            )

    return run_concurrently(draft.spark, [append_facts, update_quarantine])[0]


def append_reads(draft: Draft, source: Source, log_df: DataFrame) -> WriteResult:
    """Append a batch of views, retrying quarantined views if articles have arrived since the last attempt."""
    article_folders = draft.folders[model.ARTICLE_DETAILS.name]
    retry, draft.notes["reads_tried_with"] = (
        draft.notes.get("reads_tried_with") != article_folders,
        article_folders,
    )
    return append_new_rows(
        draft, FactLoader(source, draft), model.READ_FEED, log_df, retry
    )


@leaves_no_rows
def incremental_view_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    batch_no: int,
    exported_from: date | None = None,
    exported_before: date | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append one batch of exported views to the view fact table and return monthly statistics for all batches.

    Batch numbers must increase. Batches that are already loaded are skipped, so an interrupted schedule can
    safely restart from the beginning. Views redelivered under a new batch number are deduplicated.
    A view of a missing article is quarantined and then loaded with the batch in which the article arrives.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    draft = store.draft()
    if batch_no > draft.notes.get("last_read_batch", 0):
        prepare_read_dimensions(draft, source, load_time)
        write_result = append_reads(
            draft,
            source,
            filter_by_export_date(source[VIEW_LOG], exported_from, exported_before),
        )
        added_by_month = (
            write_result.rows()
            .groupBy("month_id")
            .agg(F.count("*").alias("added_rows"))
        )
        stored_by_month = (
            draft.read(model.FACT_ARTICLE_VIEW, write_result.partitions)
            .groupBy("month_id")
            .agg(
                F.count("*").alias("stored_rows"),
                F.zeroifnull(F.sum("view_duration")).alias("stored_duration"),
            )
        )
        monthly_stats = added_by_month.join(stored_by_month, "month_id")
        draft.append(
            READ_BATCHES, monthly_stats.withColumn("batch_no", F.lit(batch_no))
        )
        draft.commit(last_read_batch=batch_no)
    return store.read(READ_BATCHES)


def _get_last_export_date(df: DataFrame) -> date | None:
    return df.agg(F.max("export_date")).first()[0]


def refresh_workflow(
    source: Source,
    store: Store,
    exported_before: date | None = None,
    load_time: datetime | None = None,
) -> None:
    """Process exports since the last watermark: merge user changes, append new events and retry quarantined ones.

    The users, facts, quarantine table and watermark are committed atomically. The run is skipped if
    ``exported_before`` is at or before the current watermark.
    """
    draft = store.draft()
    run_no = draft.notes.get("workflow_runs", 0) + 1
    watermark = draft.notes.get("workflow_exports_reached")
    exported_from = watermark and date.fromisoformat(watermark)
    if exported_from and exported_before and exported_before <= exported_from:
        return
    events = filter_by_export_date(source[AUDIT_LOG], exported_from, exported_before)
    changes = filter_by_export_date(
        read_change_feed(source, model.DIM_USER), exported_from, exported_before
    )

    prepare_workflow_dimensions(draft, source, events, load_time)
    if last_change_date := _get_last_export_date(changes):
        merge_user_changes(draft, changes)
    appended_df = append_new_rows(
        draft, FactLoader(source, draft, run_no), model.EVENT_FEED, events
    ).rows()
    if duplicate := appended_df.groupBy("log_id").count().where("count > 1").first():
        raise IntegrityError(
            f"Event {duplicate.log_id} would be stored more than once."
        )

    # With no upper bound, the last export date in either feed may be incomplete, so the next run reprocesses it.
    new_watermark = exported_before or min(
        filter(None, [last_change_date, _get_last_export_date(events)]),
        default=exported_from,
    )
    draft.commit(
        workflow_runs=run_no,
        workflow_exports_reached=new_watermark and new_watermark.isoformat(),
    )


@leaves_no_rows
def incremental_audit_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = REFRESH_CUTOFFS,
    load_time: datetime | None = None,
) -> DataFrame:
    """Incrementally load the workflow fact table, assigning each event its user's clearance as of load time.

    Runs one refresh for each of the ``cutoffs`` after the watermark, then a final refresh for all later
    exports. An event whose user has not arrived yet is quarantined and retried in every subsequent
    run. Existing fact rows are never updated.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    for exported_before in [*sorted(cutoffs), None]:
        refresh_workflow(source, store, exported_before, load_time)
    return store.read(model.FACT_AUDIT_LOG).select(
        "log_id",
        "run_no",
        "user_id",
        "article_id",
        "department_id",
        "actor_level",
        "is_escalated",
    )
