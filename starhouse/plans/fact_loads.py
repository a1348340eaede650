"""Jobs that load a single fact table or one of its monthly partitions."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import is_in_date_range
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.plans import model
from starhouse.plans.dimensions import add_new_actions, add_new_members
from starhouse.plans.facts import FactLoader, reader_columns
from starhouse.session import run_concurrently, leaves_no_rows
from starhouse.sources.exports import Source
from starhouse.sources.store import Draft, Release, Store, estimate_sort_tasks
from starhouse.sources.tables import AUDIT_LOG, VIEW_LOG


def prepare_workflow_dimensions(
    draft: Draft, source: Source, log: DataFrame, load_time: datetime | None
) -> None:
    """Ensure that the workflow fact's dimensions contain all source members and the actions in ``log``."""
    if model.DIM_ACTION in draft:
        add_new_actions(draft, log)
    add_new_members(
        draft, source, model.get_fact_dimensions(model.FACT_AUDIT_LOG), load_time
    )


def prepare_read_dimensions(
    draft: Draft, source: Source, load_time: datetime | None
) -> None:
    """Ensure that the read fact's dimensions contain all source members."""
    add_new_members(
        draft, source, model.get_fact_dimensions(model.FACT_ARTICLE_VIEW), load_time
    )


def replace_fact(draft: Draft, loader: FactLoader, feed: model.FactFeed) -> None:
    """Overwrite a fact table and its quarantine table from the full log."""
    log = loader.source[feed.log]
    write_fact = partial(
        draft.replace, feed.fact, loader.fact_rows(feed, log), estimate_sort_tasks(log)
    )
    run_concurrently(
        draft.spark,
        [
            write_fact,
            partial(draft.replace, feed.quarantine, loader.refused(feed, log)),
        ],
    )


@leaves_no_rows
def fact_audit_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the workflow fact: one row per editorial event, with its dimension keys and measures.

    Events with an unknown article, user, role or department, or dated outside the calendar, are quarantined.
    """
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    prepare_workflow_dimensions(draft, source, source[AUDIT_LOG], load_time)
    replace_fact(draft, FactLoader(source, draft), model.EVENT_FEED)
    fact_df = draft.commit().read(model.FACT_AUDIT_LOG)
    return fact_df.drop("actor_level", "acted_at", "export_date", "run_no", "month_id")


@leaves_no_rows
def fact_article_view(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the read fact: one row per read, with anonymous and unmatched readers mapped to the unknown members.

    Reads of an unknown article, or dated outside the calendar, are quarantined.
    """
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    prepare_read_dimensions(draft, source, load_time)
    replace_fact(draft, FactLoader(source, draft), model.READ_FEED)
    return (
        draft.commit()
        .read(model.FACT_ARTICLE_VIEW)
        .drop("reader_id", "viewed_at", "export_date", "month_id")
    )


def get_reads_with_natural_keys(release: Release) -> DataFrame:
    """Return the stored read fact with natural keys, so the result is independent of surrogate key assignment."""
    return release.read(model.FACT_ARTICLE_VIEW).select(
        "view_id",
        "user_id",
        "article_id",
        "department_id",
        "date_id",
        "view_duration",
        "is_anonymous",
        "security_level",
    )


def ensure_read_fact(store: Store, source: Source, load_time: datetime | None) -> None:
    """Publish an initial load of the read fact unless it already exists in the warehouse."""
    draft = store.draft()
    if model.FACT_ARTICLE_VIEW not in draft:
        prepare_read_dimensions(draft, source, load_time)
        replace_fact(draft, FactLoader(source, draft), model.READ_FEED)
        draft.commit()


def reload_read_month(draft: Draft, source: Source, month_id: int) -> None:
    """Reload one month of the read fact and its quarantine table. Other fact partitions are not rewritten.

    Reads whose reader is already resolved keep their user version, clearance and department, so a reload does not
    undo a repair or a point-in-time load.
    """
    year, month = divmod(month_id, 100)
    in_month = is_in_date_range(
        "viewed_at", date(year, month, 1), date(year, month, monthrange(year, month)[1])
    )
    loader = FactLoader(source, draft)
    log = source[VIEW_LOG].where(in_month)
    resolved_reads = draft.read(model.FACT_ARTICLE_VIEW, [month_id]).where(
        F.col("user_sk") != UNKNOWN_KEY
    )
    stored_readers = resolved_reads.select(
        "view_id", "reader_id", F.struct(*reader_columns()).alias("settled")
    )
    reads = loader.fact_rows(model.READ_FEED, log).join(
        stored_readers, ["view_id", "reader_id"], "left"
    )
    coalesced_cols = {
        name: F.coalesce(f"settled.{name}", name) for name in reader_columns()
    }
    draft.replace_partitions(
        model.FACT_ARTICLE_VIEW, [month_id], reads.withColumns(coalesced_cols)
    )
    other_month_rejects = draft.read(model.REJECTED_READS).where(~in_month)
    draft.replace(
        model.REJECTED_READS,
        other_month_rejects.unionByName(loader.refused(model.READ_FEED, log)),
    )


@leaves_no_rows
def write_partitioned_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month_id: int | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Partition the read fact by month, reload one month (the latest by default) and return monthly statistics.

    Monthly partitions and date-sorted files act as a date index: a date range query prunes the partitions
    outside the range, and skips files for other days within the remaining ones.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    ensure_read_fact(store, source, load_time)
    draft = store.draft()
    if month_id := month_id or max(
        draft.partitions(model.FACT_ARTICLE_VIEW), default=None
    ):
        prepare_read_dimensions(draft, source, load_time)
        reload_read_month(draft, source, month_id)
        draft.commit()
    return (
        store.read(model.FACT_ARTICLE_VIEW)
        .groupBy("month_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.count_distinct("article_sk").alias("article_count"),
            F.sum("view_duration").alias("total_duration"),
        )
    )
