from datetime import datetime

import pytest

from starhouse.operators.history import ScdType2, upsert_members
from starhouse.session import materialized
from tests.support.compare import to_sorted_rows

HISTORY = ScdType2("id", "sk", ("name", "level"))


def day(day_of_month):
    return day_of_month and datetime(2024, 1, day_of_month)


def make_versions(spark, *rows):
    """Build an SCD2 DataFrame from (surrogate key, id, name, level, valid_from day, valid_to day) tuples."""
    schema = "sk bigint, id bigint, name string, level int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    version_rows = [
        (*row[:4], day(row[4]), day(row[5]), row[5] is None) for row in rows
    ]
    return spark.createDataFrame(version_rows, f"{schema}, is_current boolean")


def make_changes(spark, *rows):
    """Build a change feed from (id, name, level, day) tuples, assigning sequence numbers in input order."""
    change_rows = [(*row[:3], day(row[3]), seq) for seq, row in enumerate(rows)]
    return spark.createDataFrame(
        change_rows,
        "id bigint, name string, level int, valid_from timestamp_ntz, seq bigint",
    )


def test_scd1_upsert_preserves_surrogate_keys_and_overwrites_with_null(spark):
    dimension_df = spark.createDataFrame(
        [(1, 10, "a"), (5, 20, "b")], "sk bigint, id bigint, name string"
    )
    updates_df = spark.createDataFrame(
        [(10, None), (7, "new")], "id bigint, name string"
    )
    assert to_sorted_rows(
        upsert_members(dimension_df, updates_df, "id", "sk"), "sk", "id", "name"
    ) == [
        (1, 10, None),
        (5, 20, "b"),
        (6, 7, "new"),
    ]


def test_scd2_merge_skips_no_op_changes_and_is_idempotent(spark):
    existing_df = make_versions(
        spark,
        (-1, -1, "Unknown", 0, 1, None),
        (1, 1, "Ann", 1, 1, None),
        (2, 2, "Bo", 1, 1, None),
    )
    changes_df = make_changes(
        spark,
        (1, "ANN ", 1, 2),  # Differs only in case and trailing whitespace
        (1, "Ann", 9, 3),  # Superseded by the next change, which has the same timestamp
        (1, "Ann", 3, 3),
        (1, "Ann", 1, 4),
        (3, "Cy", None, 5),
        (3, "Cy", None, 6),
        (-1, "Somebody", 5, 2),
    )
    merged_df = materialized(HISTORY.merge_changes(existing_df, changes_df, "seq"))
    assert to_sorted_rows(merged_df) == to_sorted_rows(
        make_versions(
            spark,
            (-1, -1, "Unknown", 0, 1, None),
            (1, 1, "Ann", 1, 1, 3),
            (2, 2, "Bo", 1, 1, None),
            (3, 1, "Ann", 3, 3, 4),
            (4, 1, "Ann", 1, 4, None),
            (5, 3, "Cy", None, 5, None),
        )
    )
    assert HISTORY.faults(merged_df).isEmpty()
    assert to_sorted_rows(
        HISTORY.merge_changes(merged_df, changes_df, "seq")
    ) == to_sorted_rows(merged_df)
    assert HISTORY.backdated(merged_df, changes_df, "seq").isEmpty()


def test_backdated_changes_are_reported_and_not_applied(spark):
    existing_df = make_versions(
        spark, (1, 1, "Ann", 1, 2, 5), (2, 1, "Ann", 3, 5, None)
    )
    changes_df = make_changes(
        spark, (1, "Ann", 1, 1), (1, "Ann", 1, 3), (1, "Ann", 8, 4), (1, "Ann", 8, 5)
    )
    assert to_sorted_rows(
        HISTORY.merge_changes(existing_df, changes_df, "seq")
    ) == to_sorted_rows(existing_df)
    assert to_sorted_rows(
        HISTORY.backdated(existing_df, changes_df, "seq"), "valid_from"
    ) == [(day(1),), (day(4),), (day(5),)]


def test_snapshot_merge_versions_only_changed_and_new_members(spark):
    existing_df = make_versions(
        spark,
        (1, 1, "Ann", 1, 1, None),
        (2, 2, "Bo", 1, 1, None),
        (3, 3, "Cy", 1, 20, None),
    )
    snapshot_df = spark.createDataFrame(
        [(1, "Ann", 2), (3, "Cy", 2), (4, "Di", 1)], "id bigint, name string, level int"
    )
    assert to_sorted_rows(
        HISTORY.merge_snapshot(existing_df, snapshot_df, day(9))
    ) == to_sorted_rows(
        make_versions(
            spark,
            (1, 1, "Ann", 1, 1, 9),
            (2, 2, "Bo", 1, 1, None),
            (3, 3, "Cy", 1, 20, None),
            (4, 1, "Ann", 2, 9, None),
            (5, 4, "Di", 1, 9, None),
        )
    )


@pytest.mark.parametrize(
    "periods",
    [
        [(1, 2), (3, None)],
        [(1, 3), (2, None)],
        [(1, None), (2, None)],
        [(1, 2)],
        [(2, 2), (1, None)],
        [(1, 3), (3, 1)],
    ],
    ids=["gap", "overlap", "two current", "no current", "empty period", "loop"],
)
def test_detects_invalid_scd2_history(spark, periods):
    invalid_versions = [(sk, 1, "Ann", 1, *period) for sk, period in enumerate(periods)]
    violations_df = HISTORY.faults(
        make_versions(
            spark, *invalid_versions, (8, 2, "Bo", 1, 1, 2), (9, 2, "Bo", 2, 2, None)
        )
    )
    assert set(to_sorted_rows(violations_df, "id")) == {(1,)}
