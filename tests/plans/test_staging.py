import itertools
from datetime import datetime

import pytest

from starhouse.plans.staging import (
    ARTICLE_STAGING,
    insert_rows,
    surrogate_keys,
    typed_text_ingest,
    conversion_quarantine_table,
)
from starhouse.sources.delimited import write_delimited
from starhouse.sources.schema import Field, Table
from starhouse.sources.store import Store
from tests.support.compare import to_sorted_rows

NOTES = Table(
    "notes",
    (
        Field("id", "int", bounds=(0, 10_000)),
        Field("at", "timestamp_ntz", nullable=True),
        Field("body", "string", nullable=True),
    ),
)


def test_omitted_columns_use_defaults_and_explicit_nulls_are_rejected(spark):
    load_time = datetime(2024, 5, 5)
    draft = Store(spark).draft()
    insert_rows(
        draft,
        ARTICLE_STAGING,
        spark.sql("SELECT 10 AS article_id, 1 AS change_id"),
        load_time,
    )
    insert_rows(
        draft,
        ARTICLE_STAGING,
        spark.sql("SELECT 2 change_id, 20 article_id, NULL status_code"),
        load_time,
    )
    assert to_sorted_rows(draft.read(ARTICLE_STAGING)) == [
        (1, 10, 0, 1, load_time, None)
    ]
    rejected_df = draft.read(ARTICLE_STAGING.quarantine())
    assert to_sorted_rows(rejected_df) == [
        (2, 20, None, 1, load_time, None, "missing_status_code")
    ]
    with pytest.raises(ValueError, match="colour"):
        insert_rows(draft, ARTICLE_STAGING, spark.sql("SELECT 1 AS colour"), load_time)


def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path):
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "é", "#", "\x00"]
    combinations = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    bodies = [None, "null", "\uffff\uffff", "x" * 2_000_000, *combinations]
    timestamps = itertools.cycle(
        [None, datetime(2024, 3, 31, 2, 30, 0, 1), datetime(1970, 1, 1)]
    )
    rows = [(row_id, next(timestamps), body) for row_id, body in enumerate(bodies)]
    write_delimited(spark.createDataFrame(rows, NOTES.ddl), str(tmp_path / "text"))
    assert (
        to_sorted_rows(typed_text_ingest(spark, str(tmp_path / "text"), table=NOTES))
        == rows
    )


def test_records_that_fail_conversion_are_quarantined_as_text(
    spark, tmp_path, warehouse_dir
):
    # Synthetic records, deliberately corrupted for this test.
    lines = [
        "id,at,body",
        "1,,fine",
        "n/a,,x",
        "2,soon,x",
        "10001,,x",
        ",,x",
        '"",,x',
        "3,,x,extra",
        "4",
        "1.5,,x",
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines) + "\n")
    assert to_sorted_rows(
        typed_text_ingest(spark, str(tmp_path / "notes.csv"), warehouse_dir, NOTES)
    ) == [(1, None, "fine")]
    assert to_sorted_rows(
        Store(spark, warehouse_dir).read(conversion_quarantine_table(NOTES)),
        "id",
        "at",
        "reason",
    ) == [
        (None, None, "missing_id"),
        ("", None, "unconvertible_id"),
        ("1.5", None, "unconvertible_id"),
        ("10001", None, "out_of_range_id"),
        ("2", "soon", "unconvertible_at"),
        ("3", None, "malformed_record"),
        ("4", None, "malformed_record"),
        ("n/a", None, "unconvertible_id"),
    ]


def test_surrogate_keys_are_stable_across_loads(spark, exports, warehouse_dir):
    surrogate_keys(
        spark,
        exports(articles=[{"article_id": 9}, {"article_id": 5}]),
        warehouse_dir,
        cutoffs=[],
    )
    later_dir = exports(articles=[{"article_id": 9}, {"article_id": 1}])
    keys_df = surrogate_keys(spark, later_dir, warehouse_dir, cutoffs=[])
    assert to_sorted_rows(keys_df, "article_id", "article_sk") == [
        (1, 3),
        (5, 1),
        (9, 2),
    ]
