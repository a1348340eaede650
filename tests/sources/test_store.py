import pytest
from pyspark.sql import functions as F

from starhouse.operators.constraints import with_rejection
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Store, publish
from tests.support.compare import to_sorted_rows

UNPARTITIONED_TABLE = Table("Plain", parse_ddl_fields("id bigint, part int"))
PARTITIONED_TABLE = Table(
    "Split", UNPARTITIONED_TABLE.fields, partition_by="part", sort_by=("id",)
)


@pytest.fixture
def store(spark, warehouse_dir):
    return Store(spark, warehouse_dir)


def rows(spark, start, end):
    return spark.range(start, end).selectExpr("CAST(id % 3 AS int) AS part", "id")


def test_draft_is_not_visible_until_committed(spark, store, warehouse_dir):
    original_df = publish(spark, warehouse_dir, UNPARTITIONED_TABLE, rows(spark, 0, 2))
    draft = store.draft()
    draft.replace_all(
        {UNPARTITIONED_TABLE: rows(spark, 5, 6), PARTITIONED_TABLE: rows(spark, 0, 3)}
    )
    assert to_sorted_rows(draft.read(UNPARTITIONED_TABLE)) == [(5, 2)]
    assert (
        to_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(0, 0), (1, 1)]
        and PARTITIONED_TABLE not in store.latest()
    )
    draft.commit()
    assert (
        to_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(5, 2)]
        and store.read(PARTITIONED_TABLE).count() == 3
    )
    assert (
        to_sorted_rows(original_df)
        == to_sorted_rows(store.release(1).read(UNPARTITIONED_TABLE))
        == [(0, 0), (1, 1)]
    )


def test_second_concurrent_writer_fails_to_commit(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_draft.commit(writer="second")
    assert store.latest().notes == {"writer": "first"}


def test_latest_returns_most_recent_release(store):
    for release_number in range(20):
        assert store.latest().number == release_number
        store.draft().commit()


def test_merge_rewrites_only_affected_partitions(spark, store):
    draft = store.draft()
    draft.replace(PARTITIONED_TABLE, rows(spark, 0, 6))
    unaffected_files = set(draft.read(PARTITIONED_TABLE, [0, 2]).inputFiles())
    changes_df = rows(spark, 7, 8)
    draft.merge(
        PARTITIONED_TABLE,
        changes_df,
        lambda existing_df: existing_df.where("id <> 1").unionByName(changes_df),
    )
    assert to_sorted_rows(draft.read(PARTITIONED_TABLE), "id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
    ]
    assert set(draft.read(PARTITIONED_TABLE, [0, 2]).inputFiles()) == unaffected_files
    with pytest.raises(ValueError, match="not being replaced"):
        draft.replace_partitions(PARTITIONED_TABLE, [0], changes_df)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["plain", "partitioned"]
)
def test_append_splits_valid_and_rejected_rows_in_one_write(spark, store, table):
    draft = store.draft()
    write_result = draft.append(
        table, with_rejection(rows(spark, 0, 4), {"odd": F.col("id") % 2 == 0}, ["id"])
    )
    assert to_sorted_rows(write_result.refused()) == [(1, "odd"), (3, "odd")]
    assert (
        draft.append(
            table, with_rejection(rows(spark, 4, 5), {"odd": F.lit(True)}, ["id"])
        )
        .refused()
        .isEmpty()
    )
    draft.append(table, rows(spark, 5, 6))
    assert to_sorted_rows(draft.commit().read(table)) == [
        (0, 0),
        (2, 2),
        (4, 1),
        (5, 2),
    ]
