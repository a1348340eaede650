"""Jobs run in sequence on the same warehouse cause no data loss, duplicates or inconsistencies."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from starhouse.cli import find_jobs
from starhouse.functions.dates import utc_now
from starhouse.plans import model
from starhouse.plans.build import build_warehouse
from starhouse.plans.fact_loads import (
    fact_article_view,
    fact_audit_log,
    write_partitioned_fact,
)
from starhouse.plans.incremental import incremental_audit_load, incremental_view_load
from starhouse.plans.merges import (
    REJECTED_CHANGES,
    scd1_article_merge,
    scd2_user_merge,
    scd2_user_snapshot_merge,
)
from starhouse.plans.point_in_time import (
    fact_audit_log_as_of,
    rekey_late_readers,
    workflow_summary_as_of,
)
from starhouse.quality.reconciliation import rejected_events
from starhouse.reports.compliance.escalations import escalation_restatement
from starhouse.reports.readership.audience import department_readership_matrix
from starhouse.reports.readership.content import (
    article_drill_across,
    top_articles_by_category,
)
from starhouse.reports.readership.periods import daily_article_readership
from starhouse.session import get_checkpoint_root
from starhouse.sources.store import Store
from tests.support.compare import assert_matches_sql_definition, to_sorted_rows

ROLES = [{"role_id": level, "security_level": level} for level in range(1, 10)]
DEPARTMENTS = [
    {"department_id": 1, "department_name": "News"},
    {"department_id": 2, "department_name": "Sport"},
]


def test_view_of_late_arriving_article_is_loaded_once_and_removed_from_quarantine(
    spark, exports, warehouse_dir
):
    store = Store(spark, warehouse_dir)
    views = [
        {"view_id": view_id, "article_id": article_id}
        for view_id, article_id in enumerate([1, 2, 2, 3], start=1)
    ]
    initial_dir = exports(view_log=views)
    for batch_no in (1, 2):
        incremental_view_load(spark, initial_dir, warehouse_dir, batch_no)
        assert to_sorted_rows(store.read(model.REJECTED_READS), "view_id") == [
            (2,),
            (3,),
            (4,),
        ]
    incremental_view_load(
        spark,
        exports(articles=[{}, {"article_id": 2}], view_log=views[:2]),
        warehouse_dir,
        3,
    )
    assert to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW), "view_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_rows(store.read(model.REJECTED_READS), "view_id", "reason") == [
        (4, "unknown_article")
    ]


def test_incremental_loads_are_consistent_with_check_and_merge_in_same_warehouse(
    spark, exports, warehouse_dir
):
    def make_change(change_id, hour, role_id):
        return {
            "change_id": change_id,
            "user_id": 7,
            "changed_at": datetime(2024, 6, 1, hour),
            "role_id": role_id,
        }

    store = Store(spark, warehouse_dir)
    run_load = partial(incremental_audit_load, warehouse_dir=warehouse_dir, cutoffs=[])
    events = [{"log_id": log_id, "user_id": 7} for log_id in (1, 2)]
    changes = [make_change(1, 8, 3), make_change(2, 10, 5)]
    morning_dir = exports(
        security_roles=ROLES, audit_log=events[:1], user_changes=changes
    )
    run_load(spark, morning_dir)
    rejected_events(spark, morning_dir, warehouse_dir)
    changes += [make_change(3, 15, 9), make_change(4, 9, 2)]
    evening_dir = exports(security_roles=ROLES, audit_log=events, user_changes=changes)
    assert to_sorted_rows(
        run_load(spark, evening_dir), "log_id", "run_no", "actor_level"
    ) == [(1, 1, 5), (2, 2, 9)]
    joined_df = store.read(model.FACT_AUDIT_LOG).join(
        store.read(model.DIM_USER), "user_sk"
    )
    assert to_sorted_rows(joined_df, "log_id", "security_level") == [(1, 5), (2, 9)]

    merged_df = scd2_user_merge(spark, evening_dir, warehouse_dir).where("user_id = 7")
    assert to_sorted_rows(
        merged_df.selectExpr("hour(valid_from)", "security_level")
    ) == [(8, 3), (10, 5), (15, 9)]
    assert to_sorted_rows(
        store.read(REJECTED_CHANGES[model.DIM_USER]), "change_id", "reason"
    ) == [(4, "backdated")]


def test_change_older_than_merged_snapshot_creates_no_version(
    spark, exports, warehouse_dir
):
    source_dir = exports(security_roles=ROLES, user_changes=[{"role_id": 4}])
    versions = to_sorted_rows(
        scd2_user_snapshot_merge(
            spark, source_dir, warehouse_dir, datetime(2025, 1, 1)
        ),
        "user_sk",
    )
    assert to_sorted_rows(
        incremental_audit_load(spark, source_dir, warehouse_dir, cutoffs=[]),
        "actor_level",
    ) == [(1,)]
    assert (
        to_sorted_rows(
            Store(spark, warehouse_dir).read(model.DIM_USER).where("user_sk > 0"),
            "user_sk",
        )
        == versions
    )


def test_loads_after_merge_take_clearance_and_department_from_same_user_version(
    spark, exports, warehouse_dir
):
    source_dir = exports(
        security_roles=ROLES,
        departments=DEPARTMENTS,
        user_changes=[
            {"role_id": 4, "department_id": 2},
            {"change_id": 2, "user_id": 7, "role_id": 6},
        ],
        audit_log=[{}, {"log_id": 2, "user_id": 7}],
        view_log=[{"user_id": 1}, {"view_id": 2, "user_id": 7}],
    )
    current = to_sorted_rows(
        scd2_user_merge(spark, source_dir, warehouse_dir).where("is_current"),
        "user_sk",
        "security_level",
    )
    expected = [(2, 4, 2), (3, 6, 1)]
    assert current == [row[:2] for row in expected]
    fact_audit_log(spark, source_dir, warehouse_dir)
    incremental_view_load(spark, source_dir, warehouse_dir, 1)
    for fact, level_col in zip(model.FACTS, ["actor_level", "security_level"]):
        assert (
            to_sorted_rows(
                Store(spark, warehouse_dir).read(fact),
                "user_sk",
                level_col,
                "department_id",
            )
            == expected
        )


def test_reloading_month_preserves_rekeyed_rows(spark, exports, warehouse_dir):
    later_change = {
        "change_id": 2,
        "user_id": 7,
        "role_id": 5,
        "changed_at": datetime(2025, 1, 1),
    }
    changes = [{"user_id": 7, "role_id": 3}, later_change]
    source_dir = exports(
        security_roles=ROLES, user_changes=changes, view_log=[{"user_id": 7}]
    )
    store = Store(spark, warehouse_dir)
    assert to_sorted_rows(
        rekey_late_readers(spark, source_dir, warehouse_dir),
        "user_id",
        "security_level",
    ) == [(7, 3)]
    rekeyed_rows = to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW))
    write_partitioned_fact(spark, source_dir, warehouse_dir)
    assert to_sorted_rows(store.read(model.FACT_ARTICLE_VIEW)) == rekeyed_rows


def test_new_dimension_member_is_valid_from_its_load_time(
    spark, exports, warehouse_dir
):
    started_at = utc_now()
    explicit_time = datetime(2026, 3, 1)
    for batch_no, load_time in enumerate([None, explicit_time, None], start=1):
        users = [{"user_id": user_id + 1} for user_id in range(batch_no)]
        incremental_view_load(
            spark,
            exports(staff_users=users),
            warehouse_dir,
            batch_no,
            load_time=load_time,
        )
    valid_from = dict(
        to_sorted_rows(
            Store(spark, warehouse_dir).read(model.DIM_USER), "user_id", "valid_from"
        )
    )
    assert (valid_from[1], valid_from[2]) == (
        model.INITIAL_LOAD_TIME,
        explicit_time,
    ) and started_at < valid_from[3] < utc_now()


def test_published_reports_keep_purged_articles_and_show_merged_titles(
    spark, exports, warehouse_dir
):
    views = [{"view_id": 1}, {"view_id": 2, "article_id": 2}]
    full_dir = exports(articles=[{}, {"article_id": 2}], view_log=views)
    fact_audit_log(spark, full_dir, warehouse_dir)
    fact_article_view(spark, full_dir, warehouse_dir)
    edit = {
        "article_id": 1,
        "new_name": "Edited",
        "content_text": "",
        "status_code": 1,
        "security_level": 1,
    }
    purged_dir = exports(view_log=views, catalog_changes=[edit])
    scd1_article_merge(spark, purged_dir, warehouse_dir)
    for report in (
        daily_article_readership,
        department_readership_matrix,
        article_drill_across,
    ):
        assert (
            sum(
                row.total_views
                for row in report(spark, purged_dir, warehouse_dir).collect()
            )
            == 2
        )
    assert to_sorted_rows(
        top_articles_by_category(spark, purged_dir, warehouse_dir), "title"
    ) == [("Edited",), ("x",)]


def test_escalation_restatement_is_independent_of_fact_load_method(
    spark, awkward_dir, warehouse_dir
):
    fact_audit_log_as_of(spark, awkward_dir, warehouse_dir)
    assert_matches_sql_definition(
        escalation_restatement(spark, awkward_dir, warehouse_dir),
        escalation_restatement,
        awkward_dir,
    )


def test_events_before_department_rename_keep_old_name(spark, exports):
    renamed_at = datetime(2024, 6, 1)
    event_times = [datetime(2023, 1, 1), datetime(2024, 5, 31), renamed_at]
    source_dir = exports(
        departments=DEPARTMENTS,
        catalog_changes=[
            {
                "department_id": 1,
                "new_name": "World",
                "security_level": 1,
                "changed_at": renamed_at,
            }
        ],
        audit_log=[
            {"log_id": log_id, "acted_at": acted_at}
            for log_id, acted_at in enumerate(event_times, start=1)
        ],
    )
    assert to_sorted_rows(
        workflow_summary_as_of(spark, source_dir), "department", "event_count"
    ) == [("News", 2), ("World", 1)]


def test_build_cleans_up_intermediate_tables(spark, exports, warehouse_dir):
    checkpoint_root = Path(get_checkpoint_root(spark))
    dirs_before = set(checkpoint_root.rglob("rows-*"))
    assert build_warehouse(spark, exports(), warehouse_dir).count() == 9
    assert set(checkpoint_root.rglob("rows-*")) == dirs_before


@pytest.mark.parametrize(
    ("job", "result_tables"),
    [
        ("scd1_article_merge", 0),
        ("missing_notifications", 1),
        ("recommend_articles", 1),
    ],
)
def test_job_cleans_up_all_checkpoints_except_its_result(
    spark, newsroom_dir, job, result_tables
):
    checkpoint_root = Path(get_checkpoint_root(spark))
    dirs_before = set(checkpoint_root.rglob("rows-*"))
    result_df = find_jobs()[job](spark, newsroom_dir)
    leftover_columns = [
        spark.read.parquet(str(path)).columns
        for path in set(checkpoint_root.rglob("rows-*")) - dirs_before
    ]
    assert leftover_columns == [result_df.toArrow().column_names] * result_tables
