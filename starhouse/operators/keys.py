"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.slices import RangeSlicer
from starhouse.session import materialized

UNKNOWN_KEY = -1  # Surrogate and natural key of a dimension's unknown member


def with_surrogate_keys(
    df: DataFrame, surrogate_key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add consecutive surrogate keys from ``start``, ordered by ``order_by``, which must be unique per row.

    Rows are range-partitioned and numbered in parallel. The keys are deterministic: they depend only
    on the data, not on file layout or task retries.
    """
    slicer = RangeSlicer(df, [], order_by)
    if not slicer.most_cuts and df.isEmpty():
        return df.withColumn(surrogate_key, F.lit(start).cast("bigint"))
    sliced = slicer.assign(df)
    slice_sizes = dict(
        sliced.groupBy(slicer.column).count().collect()
    )  # Safe to collect: one row per slice
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(slicer.most_cuts)),
            initial=start - 1,
        )
    )
    offset = F.expr(
        f"array({', '.join(f'{count}L' for count in offsets)})[{slicer.column}]"
    )
    row_number = F.row_number().over(
        Window.partitionBy(slicer.column).orderBy(*order_by)
    )
    return sliced.withColumn(surrogate_key, offset + row_number).drop(
        slicer.column, slicer.is_cut
    )


def get_next_surrogate_key(dimension: DataFrame, surrogate_key: str) -> int:
    """Return the highest assigned surrogate key plus one, or 1 if none has been assigned."""
    return max(dimension.agg(F.max(surrogate_key)).first()[0] or 0, 0) + 1


def assign_new_surrogate_keys(
    dimension: DataFrame, incoming: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the incoming natural keys not yet in the dimension, each with a new surrogate key."""
    new_keys = materialized(
        incoming.select(natural_key).join(
            dimension.select(natural_key), natural_key, "left_anti"
        )
    )
    return with_surrogate_keys(
        new_keys,
        surrogate_key,
        [natural_key],
        get_next_surrogate_key(dimension, surrogate_key),
    )
