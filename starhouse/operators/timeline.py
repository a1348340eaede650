"""Ordered window operations that stay parallel under heavy key skew.

A window partitioned by a key sorts all rows of that key in one task. :class:`Timeline` splits keys
that are too large for one task into consecutive slices. Windows then run per key and slice, and one
summary row per slice carries state across slice boundaries. Other keys incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starhouse.operators.slices import RangeSlicer


class Timeline:
    """Skew-safe window functions over the totally ordered rows of each key.

    ``like`` is sampled to compute slice boundaries; see :class:`RangeSlicer`. Methods may leave a helper
    column in their result so that chained calls can share one shuffle.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._slices = RangeSlicer(like, keys, order)

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's last non-null value among the key's strictly preceding rows."""
        return self._nearest(df, values, descending=False)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's first non-null value among the key's strictly following rows."""
        return self._nearest(df, values, descending=True)

    def sum_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's running sum over the key's strictly preceding rows, or 0 if there are none."""

        def null_safe_add(first: Column, *others: Column) -> Column:
            return sum(map(F.zeroifnull, others), F.zeroifnull(first))

        return self._scan(
            df, values, False, running=F.sum, summary=F.sum, combine=null_safe_add
        )

    def _nearest(
        self, df: DataFrame, values: Mapping[str, Column], descending: bool
    ) -> DataFrame:
        def last_non_null(value: Column) -> Column:
            return F.last(value, ignorenulls=True)

        def summarize_slice(value: Column) -> Column:
            return (F.min_by if descending else F.max_by)(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            )

        return self._scan(
            df, values, descending, last_non_null, summarize_slice, combine=F.coalesce
        )

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        descending: bool,
        running: Callable[[Column], Column],
        summary: Callable[[Column], Column],
        combine: Callable[..., Column],
    ) -> DataFrame:
        """Aggregate over the preceding rows in each row's slice, then combine with the preceding slices."""

        def preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(F.desc if descending else F.asc, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if not self._slices.most_cuts:
            key_window = preceding_window(self.keys, self.order)
            return df.withColumns(
                {
                    name: combine(running(value).over(key_window))
                    for name, value in values.items()
                }
            )

        slice_col = self._slices.column
        df = df if slice_col in df.columns else self._slices.assign(df)
        group_cols = [*self.keys, slice_col]
        carry_window = preceding_window(self.keys, [slice_col])
        slice_window = preceding_window(group_cols, self.order)
        carry_df = (
            df.where(self._slices.is_cut)
            .groupBy(*group_cols)
            .agg(*[summary(value).alias(name) for name, value in values.items()])
            .select(
                *[F.col(name).alias(f"_of_{name}") for name in group_cols],
                *[
                    running(F.col(name)).over(carry_window).alias(f"_carried_{name}")
                    for name in values
                ],
            )
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _of_{name}" for name in group_cols)
        )
        return (
            df.withColumns(
                {
                    name: running(value).over(slice_window)
                    for name, value in values.items()
                }
            )
            .join(
                F.broadcast(carry_df), join_condition, "left"
            )  # One row per slice, and the slice count is bounded
            .withColumns(
                {
                    name: combine(F.col(name), F.col(f"_carried_{name}"))
                    for name in values
                }
            )
            .drop(*carry_df.columns)
        )
