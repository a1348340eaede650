from starhouse.plans.source_store import load_source_tables
from starhouse.quality.source_checks import (
    check_foreign_keys,
    check_primary_keys,
    check_unique_email,
)
from starhouse.sources import tables
from starhouse.sources.store import Store
from tests.support.compare import assert_matches_sql_definition, to_sorted_rows


def test_rerun_overwrites_store_and_satisfies_constraints(
    spark, newsroom_dir, awkward_dir, warehouse_dir
):
    load_source_tables(spark, newsroom_dir, warehouse_dir)
    counts_df = load_source_tables(spark, awkward_dir, warehouse_dir)
    assert_matches_sql_definition(counts_df, load_source_tables, awkward_dir)
    for check in (check_primary_keys, check_foreign_keys, check_unique_email):
        assert check(spark, warehouse_dir).isEmpty()


def test_rejections_cascade_and_record_reason(spark, exports, warehouse_dir):
    source_dir = exports(
        # Synthetic email addresses.
        staff_users=[
            {"user_id": 1, "email": "a@example.org"},
            {"user_id": 2, "email": "A@example.org "},
        ],
        articles=[
            {"article_id": 1},
            {"article_id": 2, "user_id": 2},
            {"article_id": 3, "title": None},
        ],
        view_log=[
            {"view_id": 1},
            {"view_id": 1},
            {"view_id": 2, "article_id": 2},
            {"view_id": 3, "duration_sec": 5},
            {"view_id": 3, "duration_sec": 6},
        ],
    )
    counts_df = load_source_tables(spark, source_dir, warehouse_dir)
    assert ("view_log", 5, 1, 3, 1) in to_sorted_rows(counts_df)

    def read_rejected_rows(table):
        return to_sorted_rows(
            Store(spark, warehouse_dir).read(table.quarantine()), *table.key, "reason"
        )

    assert read_rejected_rows(tables.STAFF_USERS) == [(2, "duplicate_email")]
    assert read_rejected_rows(tables.ARTICLES) == [
        (2, "unknown_user_id"),
        (3, "missing_title"),
    ]
    assert read_rejected_rows(tables.VIEW_LOG) == [
        (2, "unknown_article_id"),
        (3, "conflicting_key"),
        (3, "conflicting_key"),
    ]
