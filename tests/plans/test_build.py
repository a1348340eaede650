from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starhouse.operators.constraints import IntegrityError
from starhouse.plans import build, model
from starhouse.plans.dimensions import (
    LOAD_FINDINGS,
    dim_action,
    dim_department,
    dim_user,
)
from starhouse.plans.fact_loads import (
    fact_article_view,
    fact_audit_log,
    replace_fact,
    write_partitioned_fact,
)
from starhouse.plans.facts import FactLoader
from starhouse.quality.reconciliation import rejected_events
from starhouse.quality.warehouse_checks import check_warehouse
from starhouse.sources.exports import Source
from starhouse.sources.store import Store
from starhouse.sources.tables import AUDIT_LOG, VIEW_LOG
from tests.support.compare import assert_matches_sql_definition, to_sorted_rows


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_interrupted_build_publishes_nothing_and_resumes_from_completed_tables(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    def fail_after_partial_write(draft, loader, feed):
        if feed is model.EVENT_FEED:
            return replace_fact(draft, loader, feed)
        draft.replace(
            feed.fact, loader.fact_rows(feed, loader.source[VIEW_LOG].limit(50))
        )
        raise OSError("the cluster went away")

    store = Store(spark, warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "replace_fact", fail_after_partial_write)
        build.build_warehouse(spark, awkward_dir, warehouse_dir)
    assert store.latest().number == 0

    completed_mtimes = {
        table: get_file_mtimes(f"{warehouse_dir}/{table.name}")
        for table in (*model.DIMENSIONS, model.FACT_AUDIT_LOG)
    }
    monthly_summary = to_sorted_rows(
        build.resume_warehouse_build(spark, awkward_dir, warehouse_dir)
    )
    assert completed_mtimes == {
        table: get_file_mtimes(f"{warehouse_dir}/{table.name}")
        for table in completed_mtimes
    }
    events_df = store.read(model.FACT_AUDIT_LOG)
    views_df = store.read(model.FACT_ARTICLE_VIEW)
    assert_matches_sql_definition(
        events_df.select(events_df.columns[:17]), fact_audit_log, awkward_dir
    )
    assert_matches_sql_definition(
        views_df.select(views_df.columns[:11]), fact_article_view, awkward_dir
    )

    published_mtimes = get_file_mtimes(warehouse_dir)
    assert (
        to_sorted_rows(build.resume_warehouse_build(spark, awkward_dir, warehouse_dir))
        == monthly_summary
    )
    assert get_file_mtimes(warehouse_dir) == published_mtimes

    source = Source(spark, awkward_dir)
    rejections_df = rejected_events(spark, awkward_dir)
    for log_table, fact_df, quarantine_table in (
        (AUDIT_LOG, events_df, model.REJECTED_EVENTS),
        (VIEW_LOG, views_df, model.REJECTED_READS),
    ):
        unloaded_df = (
            source[log_table].distinct().join(fact_df, log_table.key, "left_anti")
        )
        assert to_sorted_rows(
            store.read(quarantine_table), *log_table.columns
        ) == to_sorted_rows(unloaded_df)
        expected = to_sorted_rows(
            rejections_df.where(rejections_df.source_table == log_table.name),
            "event_id",
            "reason",
        )
        assert (
            to_sorted_rows(store.read(quarantine_table), *log_table.key, "reason")
            == expected
        )


def test_existing_warehouse_survives_failed_validation_until_successful_rebuild(
    spark, exports, awkward_dir, newsroom_dir, warehouse_dir, monkeypatch
):
    store = Store(spark, warehouse_dir)
    build.build_warehouse(spark, exports(), warehouse_dir)

    mtimes_before = get_file_mtimes(warehouse_dir)
    validation_df = build.warehouse_publish_gate(spark, awkward_dir, warehouse_dir)
    assert {row.published for row in validation_df.collect()} == {False}
    assert get_file_mtimes(warehouse_dir) == mtimes_before
    violations_df = Store(spark, f"{warehouse_dir}_violations").read(
        build.VALIDATION_VIOLATIONS
    )
    assert ("action_width", "a" * 21, "21") in to_sorted_rows(violations_df)

    original_with_readers = FactLoader.with_readers

    def with_orphaned_duplicates(loader, views_df):
        df = original_with_readers(loader, views_df)
        return df.union(df.withColumn("article_sk", df.article_sk + 1000))

    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="article_sk: 1 .*primary_key: 1 "
    ):
        patch.setattr(FactLoader, "with_readers", with_orphaned_duplicates)
        build.build_warehouse(spark, exports(), warehouse_dir)
    assert store.latest().number == 1

    # The failed build used different input, so none of its completed tables may be reused.
    assert_matches_sql_definition(
        build.build_warehouse(spark, newsroom_dir, warehouse_dir),
        build.build_warehouse,
        newsroom_dir,
    )


def test_dimension_loads_report_violations_without_truncating_values(
    spark, exports, warehouse_dir
):
    source_dir = exports(
        departments=[{"department_name": "d" * 31}],
        security_roles=[{"security_level": 300}],
        staff_users=[{"user_id": 1}, {"user_id": 2, "role_id": 9}],
        audit_log=[{"action_name": "a" * 21}],
    )
    load_time = datetime(2025, 3, 30, 2, 30)
    assert to_sorted_rows(dim_action(spark, source_dir, warehouse_dir), "action") == [
        ("a" * 21,)
    ]
    assert to_sorted_rows(
        dim_user(spark, source_dir, warehouse_dir, load_time), "valid_from"
    )[1:] == [(load_time,)]
    for _ in range(2):
        assert to_sorted_rows(
            dim_department(spark, source_dir, warehouse_dir), "department"
        ) == [("Unknown",), ("d" * 31,)]
    assert to_sorted_rows(Store(spark, warehouse_dir).read(LOAD_FINDINGS)) == [
        ("DimAction", "action", "a" * 21, "too_wide", 21, 20),
        ("DimDepartment", "department", "1", "too_wide", 31, 30),
        ("DimUser", "security_level", "1", "too_wide", 300, 255),
        ("DimUser", "security_level", "2", "unknown_role", None, None),
    ]


def test_month_reload_overwrites_only_its_partition_and_keeps_files_sorted_by_date(
    spark, exports, warehouse_dir
):
    def make_view(view_id, month, day, **overrides):
        return {
            "view_id": view_id,
            "viewed_at": datetime(2024, month, day),
            **overrides,
        }

    initial_views = [
        make_view(1, 1, 20),
        make_view(2, 1, 3),
        make_view(3, 1, 11),
        make_view(4, 2, 1),
        make_view(5, 2, 2, article_id=7),
    ]
    fact_article_view(spark, exports(view_log=initial_views), warehouse_dir)
    store = Store(spark, warehouse_dir)
    (january_file,) = (
        store.latest().read(model.FACT_ARTICLE_VIEW, [202401]).inputFiles()
    )

    partition_stats_df = write_partitioned_fact(
        spark,
        exports(view_log=[make_view(5, 2, 2), make_view(6, 2, 29)]),
        warehouse_dir,
    )
    assert to_sorted_rows(
        partition_stats_df, "month_id", "row_count", "last_date_id"
    ) == [(202401, 3, 20240120), (202402, 2, 20240229)]
    assert store.latest().read(model.FACT_ARTICLE_VIEW, [202401]).inputFiles() == [
        january_file
    ]
    assert pq.ParquetFile(january_file.removeprefix("file://")).read()[
        "view_id"
    ].to_pylist() == [2, 3, 1]
    assert store.read(model.REJECTED_READS).isEmpty()

    with pytest.raises(IntegrityError, match="FactArticleView uses the stored keys"):
        dim_user(spark, exports(), warehouse_dir)


def test_warehouse_checks_detect_corruption_after_build(spark, exports, warehouse_dir):
    source_dir = exports(view_log=[{"user_id": 1}])
    build.build_warehouse(spark, source_dir, warehouse_dir)
    draft = Store(spark, warehouse_dir).draft()
    draft.replace(model.DIM_ARTICLE, draft.read(model.DIM_ARTICLE).limit(0))
    draft.append(model.DIM_USER, draft.read(model.DIM_USER).where("user_sk = 1"))
    draft.commit()
    assert to_sorted_rows(
        check_warehouse(spark, source_dir, warehouse_dir).where("violations > 0")
    ) == [
        ("DimUser.history", 2),
        ("DimUser.primary_key", 1),
        ("FactArticleView.article_sk", 1),
        ("FactAuditLog.article_sk", 1),
    ]


def test_view_with_null_timestamp_or_article_is_quarantined(
    spark, exports, warehouse_dir
):
    views = [
        {"view_id": 1},
        {"view_id": 2, "viewed_at": None},
        {"view_id": 3, "article_id": None},
    ]
    assert to_sorted_rows(
        fact_article_view(spark, exports(view_log=views), warehouse_dir), "view_id"
    ) == [(1,)]
    rejected_df = Store(spark, warehouse_dir).read(model.REJECTED_READS)
    assert to_sorted_rows(rejected_df, "view_id", "reason") == [
        (2, "outside_calendar"),
        (3, "unknown_article"),
    ]


def test_fact_files_contain_only_fact_rows_and_columns_and_are_clustered_by_date(
    spark, exports, warehouse_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    views = [
        {"view_id": view_id, "viewed_at": datetime(2024, 3, 1 + view_id % 31)}
        for view_id in range(1, 3000)
    ]
    fact_article_view(
        spark,
        exports(view_log=[*views, {"view_id": 9999, "article_id": 9}]),
        warehouse_dir,
    )
    file_tables = [
        pq.ParquetFile(path).read()
        for path in Path(warehouse_dir, "FactArticleView").rglob("*.parquet")
    ]
    assert sum(map(len, file_tables)) == len(views)
    assert all(
        table.column_names == model.FACT_ARTICLE_VIEW.columns[:-1]
        for table in file_tables
    )
    date_ids_per_file = [table["date_id"].to_pylist() for table in file_tables]
    assert (
        len(file_tables) == 8
        and sum(
            min(date_ids) <= 20240315 <= max(date_ids) for date_ids in date_ids_per_file
        )
        <= 2
    )
