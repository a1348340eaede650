"""The scheduled refresh job: load a delivery into the warehouse, validate it and publish it."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit, utc_now
from starhouse.functions.measures import sum_aggregates
from starhouse.operators.constraints import passes_all_rules, get_rejected_rows
from starhouse.operators.history import upsert_members
from starhouse.operators.rows import union_all, with_constants, with_defaults
from starhouse.plans import model
from starhouse.plans.build import BUILD_INPUTS, verify_warehouse
from starhouse.plans.dimensions import (
    add_new_actions,
    build_date_dimension,
    upsert_latest_records,
    members,
    record_initial_load_time,
    record_exports,
    report_findings,
    build_unknown_member,
)
from starhouse.plans.facts import FactLoader
from starhouse.plans.incremental import append_new_rows
from starhouse.plans.merges import (
    REJECTED_CHANGES,
    read_change_feed,
    change_rules,
    replace_history,
)
from starhouse.plans.star import PublishedStarSchema
from starhouse.reports.readership.summary import (
    READERSHIP_SUMMARY,
    summarize_readership,
)
from starhouse.reports.workflow.summary import WORKFLOW_SUMMARY, summarize_workflow
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources.compaction import compact
from starhouse.sources.exports import Source
from starhouse.sources.redelivery import filter_new_rows
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store
from starhouse.sources.tables import AUDIT_LOG, CHANGE_FEEDS

REFRESH_RUNS = Table(
    "RefreshRuns",
    parse_ddl_fields(
        "run_no int, table_name string, row_count bigint, waiting_rows bigint, escalated_rows bigint,"
        "level_sum bigint, newest_valid_from timestamp_ntz, load_time timestamp_ntz, delivery string"
    ),
    key_size=2,
)

_SUMMARY_COLUMN_TYPES = {
    "is_escalated": "boolean",
    "security_level": "smallint",
    "valid_from": "timestamp_ntz",
}


def _latest_edits_table(dimension: Table) -> Table:
    """Define the table that stores each member's latest valid edit, so older edits and master rows cannot overwrite it."""
    attributes = [
        field for field in dimension.fields[1:] if field not in model.SCD2_FIELDS
    ]
    return Table(
        f"{dimension.name}LatestEdits", (*attributes, *model.CHANGE_METADATA_FIELDS)
    )


def _resolve_current_records(
    draft: Draft, source: Source, dimension: Table, changes_after: datetime
) -> DataFrame:
    """Return each member's latest valid change, falling back to its master row. Invalid changes are quarantined."""
    feed = read_change_feed(source, dimension)
    rules = change_rules(dimension, changes_after)
    quarantine = REJECTED_CHANGES[dimension]
    draft.append(
        quarantine, filter_new_rows(draft, quarantine, get_rejected_rows(feed, rules))
    )
    record_exports(draft, source, dimension)
    if dimension is model.DIM_USER:
        return upsert_latest_records(
            draft, model.USER_RECORDS, feed.where(passes_all_rules(rules))
        )
    edits = upsert_latest_records(
        draft, _latest_edits_table(dimension), feed.where(passes_all_rules(rules))
    )
    unedited = members(source, dimension).join(edits, dimension.columns[1], "left_anti")
    master_records = with_defaults(
        with_constants(unedited, model.INITIAL_VERSION_METADATA),
        dimension,
        changes_after,
    )
    common_columns = [name for name in edits.columns if name in dimension.columns]
    return edits.select(*common_columns).union(master_records.select(*common_columns))


def _overwrite_changed_rows(draft: Draft, dimension: Table, records: DataFrame) -> None:
    """Upsert changed records. Changes are detected by row hash, so only the text of changed rows is shuffled."""
    surrogate_key, natural_key = model.get_dimension_keys(dimension)
    stored = draft.read(dimension)
    row_hash = F.xxhash64(*dimension.columns[2:]).alias("digest")
    changed_keys = records.select(natural_key, row_hash).join(
        stored.select(natural_key, row_hash), [natural_key, "digest"], "left_anti"
    )
    changed_keys = materialized(changed_keys.select(natural_key))
    if dimension not in draft or not changed_keys.isEmpty():
        changed_records = materialized(
            records.join(changed_keys, natural_key, "left_semi")
        )
        draft.replace(
            dimension,
            upsert_members(stored, changed_records, natural_key, surrogate_key),
        )


def _update_dimensions(
    draft: Draft, source: Source, load_time: datetime, changes_after: datetime
) -> None:
    def update_dimension(dimension: Table) -> None:
        records = _resolve_current_records(draft, source, dimension, changes_after)
        if dimension not in model.HISTORIES:
            return _overwrite_changed_rows(draft, dimension, records)
        if dimension not in draft:
            draft.replace(dimension, build_unknown_member(draft.spark, dimension))
            record_initial_load_time(draft, [dimension], changes_after)
        versions = model.HISTORIES[dimension].merge_snapshot(
            draft.read(dimension), records, load_time
        )
        replace_history(draft, dimension, versions)

    steps = [partial(update_dimension, dimension) for dimension in REJECTED_CHANGES]
    steps.append(partial(add_new_actions, draft, source[AUDIT_LOG]))
    steps.append(partial(report_findings, draft, source, model.DIMENSIONS))
    if model.DIM_DATE not in draft:
        steps.append(
            partial(draft.replace, model.DIM_DATE, build_date_dimension(draft.spark))
        )
    run_concurrently(draft.spark, steps)


def _compute_table_stats(release: Release) -> DataFrame:
    def aggregate_table(
        table: Table, table_name: str, is_quarantine: bool
    ) -> DataFrame:
        missing_columns = {
            column: F.lit(None).cast(data_type)
            for column, data_type in _SUMMARY_COLUMN_TYPES.items()
            if column not in table.columns
        }
        df = release.read(table).withColumns(missing_columns)
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"count_if(NOT {is_quarantine}) AS row_count",
            f"count_if({is_quarantine}) AS waiting_rows",
            "count_if(is_escalated) AS escalated_rows",
            "zeroifnull(sum(security_level)) AS level_sum",
            "max(valid_from) AS newest_valid_from",
        )

    table_stats = [
        aggregate_table(table, table.name, False) for table in model.WAREHOUSE_TABLES
    ]
    quarantine_stats = [
        aggregate_table(feed.quarantine, feed.fact.name, True)
        for feed in model.FACT_FEEDS
    ]
    sums = sum_aggregates("row_count", "waiting_rows", "escalated_rows", "level_sum")
    max_valid_from = F.max("newest_valid_from").alias("newest_valid_from")
    return (
        union_all(table_stats + quarantine_stats)
        .groupBy("table_name")
        .agg(*sums, max_valid_from)
    )


def run_refresh(
    source: Source,
    store: Store,
    load_time: datetime,
    changes_after: datetime = model.INITIAL_LOAD_TIME,
) -> None:
    """Run a single refresh. See :func:`refresh_warehouse`."""
    source.verify([*BUILD_INPUTS, *CHANGE_FEEDS])
    draft = store.draft()
    fingerprint = source.fingerprint([*BUILD_INPUTS, *CHANGE_FEEDS])
    runs = draft.read(REFRESH_RUNS)
    load_time_col = F.col("load_time")
    is_rerun, has_later_run, previous_run_no = runs.agg(
        F.bool_or(
            (load_time_col == timestamp_ntz_lit(load_time))
            & (F.col("delivery") == fingerprint)
        ),
        F.bool_or(load_time_col > timestamp_ntz_lit(load_time)),
        F.zeroifnull(
            F.max(F.when(load_time_col < timestamp_ntz_lit(load_time), F.col("run_no")))
        ),
    ).first()
    if is_rerun:
        return
    if has_later_run:
        raise ValueError(
            f"The warehouse has been refreshed since {load_time}, and history cannot go back."
        )

    _update_dimensions(draft, source, load_time, changes_after)
    loader = FactLoader(source, draft, previous_run_no + 1)
    star = PublishedStarSchema(source, draft)

    def append_and_compact(feed: model.FactFeed) -> None:
        append_new_rows(draft, loader, feed, source[feed.log])
        compact(draft, feed.fact)

    run_concurrently(
        draft.spark, [partial(append_and_compact, feed) for feed in model.FACT_FEEDS]
    )
    run_stats = with_constants(
        _compute_table_stats(draft),
        {"run_no": loader.run_no, "load_time": load_time, "delivery": fingerprint},
    )
    reports = {
        WORKFLOW_SUMMARY: summarize_workflow(star),
        READERSHIP_SUMMARY: summarize_readership(star),
        REFRESH_RUNS: runs.where(
            load_time_col < timestamp_ntz_lit(load_time)
        ).unionByName(run_stats),
    }
    run_concurrently(
        draft.spark,
        [partial(verify_warehouse, draft), partial(draft.replace_all, reports)],
    )
    draft.commit()


def get_refresh_run_stats(store: Store) -> DataFrame:
    """Return statistics for the nine warehouse tables after each published run."""
    return store.read(REFRESH_RUNS).drop("load_time", "delivery")


@leaves_no_rows
def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    load_time: datetime | None = None,
    changes_after: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Load one delivery into a new or existing warehouse and return table statistics for every run so far.

    Dimensions are updated from each member's current record. A changed user or department gets one new version, valid
    from ``load_time`` (default: now); their changes apply only if dated after ``changes_after``. The job then appends
    new and pending log rows, compacts small files, validates keys and writes both summaries, all in a single release.

    A delivery's logs may be incremental or cumulative. Rerunning the same refresh is a no-op.
    """
    store = Store(spark, warehouse_dir)
    run_refresh(Source(spark, source_dir), store, load_time or utc_now(), changes_after)
    return get_refresh_run_stats(store)
