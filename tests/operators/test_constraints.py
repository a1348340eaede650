import pytest

from starhouse.operators.constraints import (
    has_repeated_keys,
    find_integrity_violations,
    get_rejected_rows,
    row_level_rules,
)
from starhouse.sources.schema import Field, Table
from tests.support.compare import to_sorted_rows

PARENT = Table("parent", (Field("id", "int"),))
CHILD = Table(
    "child",
    (
        Field("id"),
        Field("parent_id", "int", nullable=True, parent=PARENT),
        Field("name", "string", width=3),
        Field("level", "int", nullable=True, bounds=(0, 255)),
    ),
)


def test_rejection_reason_is_first_violated_rule(spark):
    rows = [
        (1, 1, "åäö  ", 255),
        (2, None, "", None),
        (3, 1, None, 256),
        (4, 1, "four", 0),
        (5, 1, "ok", -1),
    ]
    rejected_df = get_rejected_rows(
        spark.createDataFrame(rows, CHILD.ddl), row_level_rules(CHILD)
    )
    assert to_sorted_rows(rejected_df, "id", "reason") == [
        (3, "missing_name"),
        (4, "too_long_name"),
        (5, "out_of_range_level"),
    ]


@pytest.mark.parametrize(
    ("keys", "repeated"),
    [
        ([], False),
        ([-64, -1, 0, 31, 32, 63, 64, 2**62], False),
        ([63, 1, 63], True),
        ([-5, -5], True),
    ],
)
def test_detects_duplicate_keys_in_any_bit_position(spark, keys, repeated):
    assert (
        has_repeated_keys(
            spark.createDataFrame([(key,) for key in keys], "id bigint"), ["id"]
        )
        == repeated
    )


def test_integrity_violations_are_counted_per_rule(spark):
    child_rows = [
        (1, 1, "a", 0),
        (1, None, "b", 0),
        (1, 7, "c", 0),
        (2, 7, None, 0),
        (None, 8, "d", 0),
    ]
    tables = {
        PARENT: spark.createDataFrame([(1,)], PARENT.ddl),
        CHILD: spark.createDataFrame(child_rows, CHILD.ddl),
    }
    assert to_sorted_rows(find_integrity_violations(CHILD, tables.get)) == [
        ("child.parent_id", 3),
        ("child.primary_key", 2),
        ("child.required_columns", 2),
    ]
    assert find_integrity_violations(PARENT, tables.get).isEmpty()
