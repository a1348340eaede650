"""Streaming job that consumes the user change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.plans import model
from starhouse.plans.clearances import (
    build_change_entries,
    build_clearance_versions,
    deduplicate_entries,
    build_initial_entries,
)
from starhouse.session import materialized
from starhouse.sources.compaction import compact_recent_appends
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store
from starhouse.sources.tables import USER_CHANGES
from starhouse.streaming.runner import read_landing_stream, run_stream

# Entries that leave the level unchanged are kept, since a late-arriving earlier change can make them relevant.
CLEARANCE_ENTRIES = Table(
    "ClearanceEntries",
    parse_ddl_fields(
        "user_id bigint, valid_from timestamp_ntz, change_id bigint, security_level smallint, id_range int"
    ),
    key_size=3,
    partition_by="id_range",
)

# Each batch appends the full history of every affected user. Query it through read_clearance_histories.
CLEARANCE_HISTORY = Table(
    "ClearanceHistory",
    parse_ddl_fields(
        "user_id bigint, release_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, security_level smallint"
    ),
    key_size=3,
)


def _with_id_partition(entries: DataFrame) -> DataFrame:
    """Assign one of 1,024 partitions by id range, so a batch of recent users reads only a few partitions."""
    return entries.withColumn(
        "id_range", F.expr("CAST(pmod(user_id >> 16, 1024) AS int)")
    )


def _filter_latest_histories(rows: DataFrame) -> DataFrame:
    latest_releases = rows.groupBy("user_id").agg(
        F.max("release_no").alias("release_no")
    )
    return lookup_join(rows, latest_releases, latest_releases.columns, "left_semi")


def read_clearance_histories(release: Release) -> DataFrame:
    """Return the latest clearance history that the stream has written for each user."""
    return _filter_latest_histories(release.read(CLEARANCE_HISTORY)).selectExpr(
        "user_id",
        "security_level",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _merge_clearance_entries(draft: Draft, entries: DataFrame) -> None:
    """Append new entries and rebuild the clearance history of the affected users."""
    write_result = draft.append(CLEARANCE_ENTRIES, _with_id_partition(entries))
    affected_users = write_result.rows().select("user_id").distinct()
    user_entries = lookup_join(
        draft.read(CLEARANCE_ENTRIES, write_result.partitions),
        affected_users,
        "user_id",
        "left_semi",
    )
    rebuilt_versions = build_clearance_versions(
        materialized(deduplicate_entries(user_entries))
    )
    draft.append(
        CLEARANCE_HISTORY,
        rebuilt_versions.withColumn("release_no", F.lit(draft.number)),
    )
    compact_recent_appends(draft, CLEARANCE_HISTORY, _filter_latest_histories)


def stream_user_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Maintain each user's SCD Type 2 clearance history from the change feed, applying late changes in event-time order."""
    store = Store(spark, warehouse_dir)
    draft = store.draft()
    if CLEARANCE_HISTORY not in draft:
        initial_entries = build_initial_entries(Source(spark, source_dir), load_time)
        versions = initial_entries.withColumns(
            {"valid_to": F.lit(None), "release_no": F.lit(draft.number)}
        )
        draft.replace_all(
            {
                CLEARANCE_ENTRIES: _with_id_partition(initial_entries),
                CLEARANCE_HISTORY: versions,
            }
        )
        draft.commit()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _merge_clearance_entries(
            draft, build_change_entries(Source(spark, source_dir), batch, load_time)
        )

    release = run_stream(
        read_landing_stream(spark, USER_CHANGES, landing_dir or source_dir),
        store,
        "user_history",
        process_batch,
        every,
    )
    return read_clearance_histories(release)
