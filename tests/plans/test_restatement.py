from datetime import datetime

from starhouse.plans import model
from starhouse.plans.point_in_time import load_as_of
from starhouse.plans.restatement import restate_late_history
from starhouse.sources.exports import Source
from starhouse.sources.store import Store
from tests.support.compare import to_sorted_rows


def test_late_arriving_changes_restate_scd2_dimensions_and_facts_idempotently(
    spark, exports, warehouse_dir
):
    def month_start(month):
        return datetime(2024, month, 1)

    tables = {
        "security_roles": [{}, {"role_id": 5, "security_level": 5}],
        "articles": [{"security_level": 3}],
        "audit_log": [
            *[{"log_id": n, "acted_at": month_start(n)} for n in (2, 4, 8)],
            {"log_id": 9, "user_id": 7},
        ],
        "view_log": [
            {"view_id": n, "viewed_at": month_start(n), "user_id": user}
            for n, user in ((2, 1), (4, 7), (8, None))
        ],
    }
    on_time_changes = [{"change_id": 1, "changed_at": month_start(6), "role_id": 5}]
    late_changes = [
        {"change_id": 2, "changed_at": month_start(3), "role_id": 5},
        {"change_id": 3, "user_id": 7},
    ]
    department_changes = [
        {
            "department_id": 1,
            "new_name": "World ",
            "security_level": 1,
            "changed_at": month_start(7),
        }
    ]
    store = Store(spark, warehouse_dir)
    initial_release = load_as_of(
        store.draft(),
        Source(spark, exports(**tables, user_changes=on_time_changes)),
        model.FACT_FEEDS,
        None,
    )

    full_export_dir = exports(
        **tables,
        user_changes=on_time_changes + late_changes + late_changes,
        catalog_changes=department_changes
    )
    assert to_sorted_rows(
        restate_late_history(spark, full_export_dir, warehouse_dir)
    ) == [
        ("FactArticleView", 4, 0, 1, -1, 1, None, "x"),
        ("FactAuditLog", 4, 1, 5, 1, 1, "x", "x"),
        ("FactAuditLog", 8, 5, 5, 1, 1, "x", "world"),
        ("FactAuditLog", 9, None, 1, None, 1, None, "x"),
    ]
    restated_release = store.latest()
    # The June version (user_sk 2) is dropped because it no longer differs from the preceding version.
    versions = to_sorted_rows(
        restated_release.read(model.DIM_USER).where("user_id = 1"),
        "user_sk",
        "valid_from",
        "valid_to",
    )
    assert versions == [(1, month_start(1), month_start(3)), (3, month_start(3), None)]
    events = to_sorted_rows(
        restated_release.read(model.FACT_AUDIT_LOG), "log_id", "user_sk", "is_escalated"
    )
    assert events == [(2, 1, True), (4, 3, False), (8, 3, False), (9, 4, True)]
    assert restated_release.read(model.REJECTED_EVENTS).isEmpty()
    for fact in model.FACTS:
        assert (
            initial_release.read(fact, [202402]).inputFiles()
            == restated_release.read(fact, [202402]).inputFiles()
        )

    assert restate_late_history(spark, full_export_dir, warehouse_dir).isEmpty()
    assert all(
        to_sorted_rows(store.read(table))
        == to_sorted_rows(restated_release.read(table))
        for table in (*model.HISTORIES, *model.FACTS)
    )
