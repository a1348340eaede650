"""Test the scheduled refresh over three source exports in which the master tables grow."""

from datetime import date, datetime

import pytest

from starhouse.plans import model
from starhouse.plans.refresh import refresh_warehouse
from starhouse.quality.warehouse_checks import check_warehouse
from starhouse.reports.readership.summary import READERSHIP_SUMMARY
from starhouse.sources.store import Store
from tests.support.compare import to_sorted_rows

LOAD_TIMES = [datetime(2024, 7, 1), datetime(2024, 8, 1), datetime(2024, 9, 1)]


@pytest.fixture
def deliveries(exports):
    """Return three successive export directories.

    Article 2 arrives in the second export and user 7 in the third. The third export's logs and
    change feeds are incremental, containing only new rows.
    """
    roles = [{"role_id": level, "security_level": level} for level in (1, 3, 5)]
    article_update = {
        "article_id": 1,
        "new_name": "Edited",
        "content_text": "a b",
        "status_code": 1,
        "security_level": 4,
    }
    events = [
        {"log_id": 1},
        {"log_id": 2, "article_id": 2},
        {"log_id": 3, "user_id": 7},
    ]
    views = [
        {"view_id": 1, "user_id": 1},
        {"view_id": 2, "user_id": 1, "article_id": 2},
    ]
    both_articles = [{}, {"article_id": 2}]
    third_export_date = date(2024, 8, 15)
    return [
        exports(security_roles=roles, audit_log=events, view_log=views),
        exports(
            security_roles=roles,
            articles=both_articles,
            audit_log=events,
            view_log=views,
            user_changes=[{"change_id": 2, "role_id": 5}],
            catalog_changes=[article_update],
        ),
        exports(
            security_roles=roles,
            articles=both_articles,
            staff_users=[{}, {"user_id": 7, "role_id": 3}],
            audit_log=[],
            view_log=[{"view_id": 3, "user_id": 7, "export_date": third_export_date}],
            user_changes=[
                {"change_id": 1, "role_id": 3, "export_date": third_export_date}
            ],
        ),
    ]


def test_refresh_loads_successive_exports_and_is_idempotent(
    spark, deliveries, warehouse_dir
):
    store = Store(spark, warehouse_dir)
    for source_dir, load_time in zip(deliveries, LOAD_TIMES):
        runs_df = refresh_warehouse(spark, source_dir, warehouse_dir, load_time)
        assert (
            to_sorted_rows(
                check_warehouse(spark, source_dir, warehouse_dir).where(
                    "violations > 0"
                )
            )
            == []
        )

    audit_runs_df = runs_df.where("table_name = 'FactAuditLog'")
    assert to_sorted_rows(
        audit_runs_df, "row_count", "waiting_rows", "escalated_rows"
    ) == [(1, 2, 0), (2, 1, 0), (3, 0, 1)]
    versions = to_sorted_rows(
        store.read(model.DIM_USER).where("user_sk > 0"),
        "user_sk",
        "security_level",
        "valid_from",
    )
    assert versions == list(zip([1, 2, 3], [1, 5, 3], LOAD_TIMES))
    views_df = store.read(model.FACT_ARTICLE_VIEW)
    assert to_sorted_rows(views_df, "view_id", "user_sk", "security_level") == [
        (1, 1, 1),
        (2, 2, 5),
        (3, 3, 3),
    ]
    assert len(views_df.inputFiles()) == 1
    assert to_sorted_rows(store.read(READERSHIP_SUMMARY), "title", "total_views") == [
        ("Edited", 2),
        ("x", 1),
    ]

    for source_dir, load_time in zip(deliveries, LOAD_TIMES):
        refresh_warehouse(spark, source_dir, warehouse_dir, load_time)
    assert store.latest().number == 3
    with pytest.raises(ValueError, match="cannot go back"):
        refresh_warehouse(spark, deliveries[2], warehouse_dir, LOAD_TIMES[0])

    runs_df = refresh_warehouse(spark, deliveries[2], warehouse_dir)
    assert to_sorted_rows(runs_df.where("run_no = 4").drop("run_no")) == to_sorted_rows(
        runs_df.where("run_no = 3").drop("run_no")
    )
