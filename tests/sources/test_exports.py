from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse.plans.build import build_warehouse, warehouse_row_counts
from starhouse.plans.dimensions import dim_category
from starhouse.plans.source_store import load_source_tables
from starhouse.quality.warehouse_checks import check_warehouse
from starhouse.reports.workflow.summary import workflow_summary
from starhouse.sources.exports import SchemaError


@pytest.mark.parametrize("load", [load_source_tables, build_warehouse, dim_category])
def test_schema_mismatch_fails_load_before_writing(spark, exports, warehouse_dir, load):
    source_dir = exports()
    pq.write_table(
        pa.table({"category_id": ["one"]}), Path(source_dir, "categories.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="category_id should be bigint but is string.*category_name .* is missing",
    ):
        load(spark, source_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


@pytest.mark.parametrize(
    "job", [workflow_summary, warehouse_row_counts, check_warehouse]
)
def test_wrong_warehouse_dir_raises_instead_of_reading_as_empty(
    spark, newsroom_dir, warehouse_dir, job
):
    with pytest.raises(LookupError, match="Not published"):
        job(spark, newsroom_dir, warehouse_dir)
