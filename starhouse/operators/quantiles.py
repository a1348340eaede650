"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.operators.timeline import Timeline


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``row_count`` and, for each quantile q, the value at rank ceil(q * row_count).

    Values are pre-aggregated into counts and then ranked with a ``Timeline``, so no task has to hold
    an entire group. Keys and values must not be null.
    """
    value_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("_tally"))
    ranked = Timeline(df, keys, [value_column]).sum_before(
        value_counts, _smaller=F.col("_tally")
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_tally").alias("row_count"))
    quantile_exprs = [
        F.expr(
            f"max({value_column}) FILTER (WHERE _smaller * {q.denominator} < row_count * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    ]
    return (
        lookup_join(ranked, group_sizes, keys)
        .groupBy(*keys, "row_count")
        .agg(*quantile_exprs)
    )
