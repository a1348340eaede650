import pytest
from pyspark.sql import functions as F

from starhouse.operators.constraints import IntegrityError
from starhouse.sources.compaction import (
    MAX_UNCOMPACTED_FOLDERS,
    compact,
    compact_recent_appends,
)
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Store
from starhouse.upkeep.folders import compact_warehouse
from tests.support.compare import to_sorted_rows

DAILY_TABLE = Table(
    "Daily",
    parse_ddl_fields("id bigint, day int, month int"),
    partition_by="month",
    sort_by=("day",),
)
TOTALS_TABLE = Table("Totals", parse_ddl_fields("id bigint, total bigint"))


@pytest.fixture
def draft(spark, warehouse_dir):
    return Store(spark, warehouse_dir).draft()


def append_daily_rows(draft, num_batches):
    """Append batches that each add about 17 kB to month 1 and a few rows to month 2. Month 3 gets one row in total."""
    month_expr = "CASE WHEN id = 1 THEN 3 WHEN id % 1000 = 0 THEN 2 ELSE 1 END AS month"
    for start in range(0, 2000 * num_batches, 2000):
        ids_df = draft.spark.range(start, start + 2000, 1, 1)
        draft.append(
            DAILY_TABLE,
            ids_df.selectExpr(month_expr, "id % 30 AS day", "xxhash64(id) AS id"),
        )


def test_compaction_writes_sorted_files_of_target_size_and_is_idempotent(draft):
    append_daily_rows(draft, 6)
    expected_rows = to_sorted_rows(draft.read(DAILY_TABLE))
    untouched_files = draft.read(DAILY_TABLE, [3]).inputFiles()
    compact(draft, DAILY_TABLE, target_bytes=50_000)
    assert (
        to_sorted_rows(draft.read(DAILY_TABLE)) == expected_rows
        and draft.read(DAILY_TABLE, [3]).inputFiles() == untouched_files
    )
    assert len(draft.read(DAILY_TABLE, [2]).inputFiles()) == 1
    day_ranges_df = (
        draft.read(DAILY_TABLE, [1])
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.min("day"), F.max("day"))
    )
    first_range, second_range = to_sorted_rows(day_ranges_df.drop("file"))
    assert first_range[1] <= second_range[0]

    compacted_folders = list(draft.folders[DAILY_TABLE.name])
    compact(draft, DAILY_TABLE, target_bytes=50_000)
    assert draft.folders[DAILY_TABLE.name] == compacted_folders


def test_compaction_raises_if_rows_change(draft, monkeypatch):
    def replace_with_corrupted_rows(
        draft, table, folders, df, original_replace=Draft.replace_folders
    ):
        return original_replace(draft, table, folders, df.withColumn("day", F.lit(0)))

    append_daily_rows(draft, 2)
    monkeypatch.setattr(Draft, "replace_folders", replace_with_corrupted_rows)
    with pytest.raises(IntegrityError, match="changed its rows"):
        compact(draft, DAILY_TABLE)


def test_compacting_recent_appends_does_not_rewrite_large_folder(spark, draft):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    (large_folder,) = draft.append(
        TOTALS_TABLE, spark.range(0, 50_000, 1, 1).withColumn("total", F.lit(1))
    ).folders
    for _ in range(MAX_UNCOMPACTED_FOLDERS):
        draft.append(TOTALS_TABLE, spark.sql("SELECT 7 AS id, 1 AS total"))
        compact_recent_appends(draft, TOTALS_TABLE, sum_by_id)
    assert draft.folders[TOTALS_TABLE.name][:-1] == [large_folder]
    assert to_sorted_rows(sum_by_id(draft.read(TOTALS_TABLE)).where("total > 1")) == [
        (7, 1 + MAX_UNCOMPACTED_FOLDERS)
    ]


def test_compact_warehouse_raises_if_path_is_not_a_warehouse(spark, warehouse_dir):
    with pytest.raises(LookupError):
        compact_warehouse(spark, warehouse_dir)
