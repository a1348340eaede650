"""Small-file compaction and retention support for warehouse data folders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.rows import union_all
from starhouse.plans import model
from starhouse.plans.incremental import READ_BATCHES
from starhouse.plans.merges import REJECTED_CHANGES
from starhouse.plans.restatement import RESTATED_ROWS
from starhouse.session import run_concurrently
from starhouse.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    list_files_by_partition,
)
from starhouse.sources.schema import Table
from starhouse.sources.store import Release, Store
from starhouse.streaming.reads import ARRIVED_READS, COUNTED_READS
from starhouse.streaming.users import CLEARANCE_ENTRIES
from starhouse.streaming.workflow import COUNTED_EVENTS, ESCALATION_ALERTS

APPENDED_TABLES = (
    *model.WAREHOUSE_TABLES,
    *REJECTED_CHANGES.values(),
    model.REJECTED_READS,
    RESTATED_ROWS,
    READ_BATCHES,
    ARRIVED_READS,
    COUNTED_READS,
    COUNTED_EVENTS,
    ESCALATION_ALERTS,
    CLEARANCE_ENTRIES,
)


def _monthly_file_count(release: Release, fact: Table) -> Column:
    file_counts = {
        month: sum(files.count for files in file_groups)
        for month, file_groups in list_files_by_partition(release, fact).items()
    }
    map_entries = ", ".join(f"{month}, {count}" for month, count in file_counts.items())
    return F.expr(f"CAST(map({map_entries}) AS map<int, bigint>)[month_id]")


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files from incremental and streaming loads, and return monthly statistics for both fact tables.

    Only partitions and tables with multiple files below half of ``target_bytes`` are rewritten. The compacted files
    are verified to contain the same rows and are published in a single commit. Existing load checkpoints stay valid.
    """
    store = Store(spark, warehouse_dir)
    release_before = store.latest()
    draft = store.draft()
    if not release_before.number:
        raise LookupError(f"Nothing is published in {warehouse_dir}.")
    run_concurrently(
        spark,
        [
            partial(compact, draft, table, target_bytes)
            for table in APPENDED_TABLES
            if table in draft
        ],
    )
    release_after = (
        draft.commit() if draft.folders != release_before.folders else release_before
    )
    return union_all(
        release_after.read(fact)
        .groupBy(F.lit(fact.name).alias("fact_name"), "month_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("article_sk").alias("article_count"),
            F.sum(measure).alias("measure_sum"),
        )
        .withColumns(
            {
                "files_before": _monthly_file_count(release_before, fact),
                "files_after": _monthly_file_count(release_after, fact),
            }
        )
        for fact, measure in (
            (model.FACT_AUDIT_LOG, "process_time"),
            (model.FACT_ARTICLE_VIEW, "view_duration"),
        )
    )


def unused_folders(
    spark: SparkSession, warehouse_dir: str, kept_releases: int = 10
) -> DataFrame:
    """List the data folders not referenced by any of the last ``kept_releases`` releases.

    The library never deletes stored data; pass this list to a retention job to do so. Folders that
    belong to a running or resumable load are excluded.
    """
    store = Store(spark, warehouse_dir)
    latest_number = store.latest().number
    retained_releases = map(
        store.release,
        range(max(latest_number - max(kept_releases, 1), 0) + 1, latest_number + 1),
    )
    referenced = {
        folder
        for release in retained_releases
        for folders in release.folders.values()
        for folder in folders
    }
    unreferenced = [
        (store.root / folder,)
        for folder in store.written_folders(until=latest_number)
        if folder not in referenced
    ]
    return spark.createDataFrame(unreferenced, "folder string")
