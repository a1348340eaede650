"""Deduplication of redelivered log rows, at a cost that scales with the batch rather than the table's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import is_on_dates
from starhouse.operators.rows import get_new_rows
from starhouse.sources.schema import Table
from starhouse.sources.store import Release


def filter_new_rows(
    release: Release,
    table: Table,
    df: DataFrame,
    source_batch: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the deduplicated rows of ``df`` whose id is not yet in ``table``.

    Both ``df`` and ``table`` must have ``export_date`` and the table's partition column.

    A redelivered row is identical to the original, so only the partitions present in ``df`` are read, and within
    them the scan skips files from other export dates. Pass ``source_batch``, the batch that ``df`` derives from,
    if it is cheaper to scan for those dates. For a large batch, ``tasks`` sets the parallelism of the comparison.
    """
    (id_col,) = table.key
    distinct_value_aggs = [
        F.collect_set(name) for name in ("export_date", table.partition_by) if name
    ]
    export_dates, *partitions = (
        (df if source_batch is None else source_batch).agg(*distinct_value_aggs).first()
    )
    existing_df = release.read(table, *partitions).where(
        is_on_dates("export_date", export_dates)
    )
    if tasks:
        df = df.repartition(tasks, id_col)
        existing_df = existing_df.repartition(tasks, id_col)
    return get_new_rows(df, existing_df, id_col)
