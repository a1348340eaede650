"""Test that jobs updating a stored warehouse preserve keys, are idempotent and resume after a failure."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from starhouse.operators.constraints import IntegrityError
from starhouse.operators.history import ScdType2
from starhouse.plans import merges, model
from starhouse.plans.build import verify_warehouse
from starhouse.plans.fact_loads import fact_article_view, get_reads_with_natural_keys
from starhouse.plans.incremental import incremental_audit_load, incremental_view_load
from starhouse.plans.point_in_time import (
    fact_article_view_as_of,
    fact_audit_log_as_of,
    rekey_late_readers,
)
from starhouse.quality.reconciliation import rejected_events
from starhouse.recipes.tables import (
    append_published_articles,
    refresh_notification_copy,
)
from starhouse.reports.readership.estimates import approx_distinct_readers
from starhouse.reports.readership.periods import daily_article_readership
from starhouse.sources.store import Draft, Store
from starhouse.upkeep.folders import compact_warehouse, unused_folders
from tests.support.compare import (
    assert_matches_sql_definition,
    to_sorted_rows,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    ("merge", "dimension"),
    [
        (merges.scd0_action_insert, model.DIM_ACTION),
        (merges.scd1_article_merge, model.DIM_ARTICLE),
        (merges.scd1_category_tag_merge, model.DIM_TAG),
        (merges.scd2_user_merge, model.DIM_USER),
        (merges.scd2_department_merge, model.DIM_DEPARTMENT),
    ],
    ids=["actions", "articles", "tags", "users", "departments"],
)
def test_merge_is_idempotent(spark, awkward_dir, warehouse_dir, merge, dimension):
    store = Store(spark, warehouse_dir)
    output_tables = {dimension, merges.REJECTED_CHANGES.get(dimension, dimension)}
    merge(spark, awkward_dir, warehouse_dir)
    first_run_rows = {
        table: to_sorted_rows(store.read(table)) for table in output_tables
    }
    merge(spark, awkward_dir, warehouse_dir)
    assert {
        table: to_sorted_rows(store.read(table)) for table in output_tables
    } == first_run_rows
    assert all(first_run_rows.values())


def test_incremental_merge_quarantines_backdated_and_invalid_changes(
    spark, exports, warehouse_dir
):
    def make_change(change_id, changed_at, **overrides):
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "first_name": f"Name {change_id}",
            **overrides,
        }

    initial_changes = [make_change(1, datetime(2024, 6, 1))]
    merges.scd2_user_merge(spark, exports(user_changes=initial_changes), warehouse_dir)
    new_changes = [
        make_change(2, datetime(2024, 3, 1)),
        make_change(3, model.INITIAL_LOAD_TIME),
        make_change(4, datetime(2024, 7, 1), role_id=9),
        make_change(5, datetime(2024, 8, 1)),
    ]
    versions_df = merges.scd2_user_merge(
        spark, exports(user_changes=initial_changes + new_changes), warehouse_dir
    )
    assert to_sorted_rows(versions_df, "user_sk", "first_name") == [
        (1, "x"),
        (2, "Name 1"),
        (3, "Name 5"),
    ]
    rejected_df = Store(spark, warehouse_dir).read(
        merges.REJECTED_CHANGES[model.DIM_USER]
    )
    assert to_sorted_rows(rejected_df, "change_id", "reason") == [
        (2, "backdated"),
        (3, "backdated"),
        (4, "unknown_role"),
    ]


def test_invalid_scd2_history_is_not_published(
    spark, exports, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(
        ScdType2,
        "merge_changes",
        lambda _, existing_df, *__: existing_df.union(existing_df),
    )
    with pytest.raises(IntegrityError, match="broken history"):
        merges.scd2_department_merge(spark, exports(), warehouse_dir)
    assert Store(spark, warehouse_dir).read(model.DIM_DEPARTMENT).count() == 2


def test_snapshot_merge_versions_changed_users(spark, exports, warehouse_dir):
    merge = partial(merges.scd2_user_snapshot_merge, spark, warehouse_dir=warehouse_dir)
    merge(
        exports(staff_users=[{"user_id": 1}, {"user_id": 2}]),
        load_time=datetime(2024, 1, 1),
    )
    next_snapshot_dir = exports(
        staff_users=[
            {"user_id": 1, "last_name": "New"},
            {"user_id": 2, "last_name": "New", "role_id": 9},
        ]
    )
    for _ in range(2):
        versions_df = merge(next_snapshot_dir, load_time=datetime(2025, 1, 1))
        assert to_sorted_rows(versions_df, "user_sk", "user_id", "is_current") == [
            (1, 1, False),
            (2, 2, True),
            (3, 1, True),
        ]


def test_facts_reference_user_version_valid_at_event_time(
    spark, awkward_dir, warehouse_dir
):
    fact_audit_log_as_of(spark, awkward_dir, warehouse_dir)
    fact_article_view_as_of(spark, awkward_dir, warehouse_dir)
    release = Store(spark, warehouse_dir).latest()
    verify_warehouse(release)
    versions = release.read(model.DIM_USER).orderBy("valid_from").collect()
    for fact, time_col in (
        (model.FACT_AUDIT_LOG, "acted_at"),
        (model.FACT_ARTICLE_VIEW, "viewed_at"),
    ):
        for row in release.read(fact).collect():
            user_versions = [
                version for version in versions if version.user_id == row.user_id
            ]
            candidate_versions = [
                version
                for version in user_versions
                if version.valid_from <= row[time_col]
            ]
            assert (
                row.user_sk
                == (
                    candidate_versions[-1] if candidate_versions else user_versions[0]
                ).user_sk
            )


def test_rekey_updates_only_views_of_late_arriving_users_and_is_idempotent(
    spark, awkward_dir, warehouse_dir
):
    store = Store(spark, warehouse_dir)
    fact_article_view(spark, awkward_dir, warehouse_dir)
    rows_before = to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW))
    rekeyed_ids = to_sorted_rows(
        rekey_late_readers(spark, awkward_dir, warehouse_dir), "view_id"
    )
    rows_after = to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW))
    assert [
        old[:1] for old, new in zip(rows_before, rows_after, strict=True) if old != new
    ] == rekeyed_ids
    verify_warehouse(store.latest())
    assert rekey_late_readers(spark, awkward_dir, warehouse_dir).isEmpty()
    assert to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW)) == rows_after


def test_overlapping_view_batches_match_full_load_and_can_be_compacted(
    spark, awkward_dir, warehouse_dir
):
    store = Store(spark, warehouse_dir)
    load_batch = partial(incremental_view_load, spark, awkward_dir, warehouse_dir)
    load_batch(1, None, date(2025, 2, 1))
    first_batch_files = set(store.read(model.FACT_ARTICLE_VIEW).inputFiles())
    batches = to_sorted_rows(load_batch(2, date(2024, 4, 1)))
    assert to_sorted_rows(load_batch(1)) == batches and store.latest().number == 2
    assert first_batch_files < set(store.read(model.FACT_ARTICLE_VIEW).inputFiles())
    full_load_rows = sorted(fetch_sql_rows(awkward_dir, "SELECT * FROM read_fact"))
    assert to_sorted_rows(get_reads_with_natural_keys(store.latest())) == full_load_rows
    rejected_ids = fetch_sql_rows(
        awkward_dir, "SELECT view_id FROM view_log EXCEPT SELECT view_id FROM reads"
    )
    assert to_sorted_rows(store.read(model.REJECTED_READS), "view_id") == sorted(
        rejected_ids
    )

    compaction_stats = compact_warehouse(spark, warehouse_dir).collect()
    assert {row.files_after for row in compaction_stats} == {1} and max(
        row.files_before for row in compaction_stats
    ) == 2
    release = store.latest()
    assert len(release.folders["FactArticleView"]) == len(
        release.partitions(model.FACT_ARTICLE_VIEW)
    )
    assert to_sorted_rows(get_reads_with_natural_keys(release)) == full_load_rows
    unreferenced_dirs = {
        Path(row.folder)
        for row in unused_folders(spark, warehouse_dir, kept_releases=1).collect()
    }
    referenced_dirs = {
        Path(warehouse_dir, folder)
        for folders in release.folders.values()
        for folder in folders
    }
    assert {
        file.parent for file in Path(warehouse_dir).rglob("*.parquet")
    } - referenced_dirs == unreferenced_dirs

    compact_warehouse(spark, warehouse_dir)
    assert store.latest().number == release.number
    assert (
        to_sorted_rows(load_batch(3)) == batches
        and to_sorted_rows(get_reads_with_natural_keys(store.latest()))
        == full_load_rows
    )


def test_incremental_batch_inserts_new_articles_and_users(
    spark, exports, warehouse_dir
):
    first_batch_tables = {
        "articles": [{"article_id": 5}],
        "view_log": [{"view_id": 1, "article_id": 5}],
    }
    incremental_view_load(spark, exports(**first_batch_tables), warehouse_dir, 1)
    second_batch_dir = exports(
        articles=[{"article_id": 2}, {"article_id": 5}],
        staff_users=[{"user_id": 1}, {"user_id": 3}],
        view_log=[{"view_id": 2, "article_id": 2, "user_id": 3}],
    )
    incremental_view_load(spark, second_batch_dir, warehouse_dir, 2)
    release = Store(spark, warehouse_dir).latest()
    assert to_sorted_rows(
        release.read(model.FACT_ARTICLE_VIEW), "view_id", "article_sk", "user_sk"
    ) == [(1, 1, -1), (2, 2, 2)]
    verify_warehouse(release)


def test_incremental_load_resumes_from_run_that_failed_before_commit(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    store = Store(spark, warehouse_dir)
    original_commit = Draft.commit

    def fail_on_second_run(draft, **metadata):
        if metadata["workflow_runs"] == 2:
            raise OSError("the cluster went away")
        return original_commit(draft, **metadata)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "commit", fail_on_second_run)
        incremental_audit_load(spark, awkward_dir, warehouse_dir)
    first_run_rows = set(to_sorted_rows(store.read(model.FACT_AUDIT_LOG)))

    assert_matches_sql_definition(
        incremental_audit_load(spark, awkward_dir, warehouse_dir),
        incremental_audit_load,
        awkward_dir,
    )
    assert first_run_rows < set(to_sorted_rows(store.read(model.FACT_AUDIT_LOG)))
    verify_warehouse(store.latest())
    assert store.latest().number == 3


def test_recurring_refresh_loads_new_same_day_events_and_retries_pending_events(
    spark, exports, warehouse_dir
):
    refresh = partial(
        incremental_audit_load, spark, warehouse_dir=warehouse_dir, cutoffs=[]
    )
    morning_events = [{"log_id": 1}, {"log_id": 2, "user_id": 7}]
    assert to_sorted_rows(
        refresh(exports(audit_log=morning_events)), "log_id", "run_no"
    ) == [(1, 1)]
    evening_export_dir = exports(
        audit_log=[*morning_events, {"log_id": 3}], user_changes=[{"user_id": 7}]
    )
    for _ in range(2):
        assert to_sorted_rows(refresh(evening_export_dir), "log_id", "run_no") == [
            (1, 1),
            (2, 2),
            (3, 2),
        ]


@pytest.mark.parametrize(
    "job", [append_published_articles, refresh_notification_copy, rejected_events]
)
def test_rerunning_job_does_not_duplicate_persisted_rows(
    spark, awkward_dir, warehouse_dir, job
):
    job(spark, awkward_dir, warehouse_dir)
    assert_matches_sql_definition(
        job(spark, awkward_dir, warehouse_dir), job, awkward_dir
    )


def test_aggregate_tables_are_overwritten_in_existing_warehouse(
    spark, awkward_dir, warehouse_dir
):
    fact_article_view(spark, awkward_dir, warehouse_dir)
    for _ in range(2):
        daily_df = daily_article_readership(spark, awkward_dir, warehouse_dir)
        readers_df = approx_distinct_readers(spark, awkward_dir, warehouse_dir)
    assert_matches_sql_definition(daily_df, daily_article_readership, awkward_dir)
    assert readers_df.inputFiles() and all(
        "/ReaderSketches/" in path for path in readers_df.inputFiles()
    )
