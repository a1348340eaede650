"""Skew-tolerant many-to-one joins, by key and by time."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starhouse.operators.timeline import Timeline
from starhouse.session import materialized


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key.

    No broadcast hint is set: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    shuffles both sides and splits skewed partitions. Skew join optimization only applies when neither
    side shares its shuffle with an adjacent aggregation or join. To force dedicated shuffles, each lookup
    also joins on a copy of the first key, transformed with its own seed. The original key stays in the
    join condition, so filters on it are still pushed down to the scans of both sides.

    If the rows of a hot key are narrow and similar, use :func:`starhouse.operators.skew.salted_lookup`.
    If the keys cannot be skewed, use a plain join, which can reuse an existing partitioning.

    ``spread_by`` names an integer column used to distribute rows with a null key across tasks.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_found_{key}" for key in (first_key, *other_keys)}
    seed = zlib.crc32(repr([*df.columns, *lookup_df.columns]).encode())
    is_string_key = isinstance(lookup_df.schema[first_key].dataType, StringType)
    left_key, right_key = (
        f"{key} || '{seed}'" if is_string_key else f"{key} ^ {seed}L"
        for key in (first_key, key_aliases[first_key])
    )
    if spread_by:
        left_key = f"coalesce({left_key}, CAST({spread_by} AS {'string' if is_string_key else 'bigint'}))"
    conditions = [
        f"{left_key} = {right_key}",
        *[f"{key} = {alias}" for key, alias in key_aliases.items()],
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def find_missing_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that are missing from ``lookup_df``.

    The result is usually small enough to broadcast even when the lookup table is not, which avoids
    shuffling ``df``.
    """
    referenced_keys = df.selectExpr(key, "false AS known")
    known_keys = lookup_df.selectExpr(key, "true AS known")
    all_keys = (
        referenced_keys.union(known_keys)
        .groupBy(key)
        .agg(F.bool_or("known").alias("known"))
    )
    return materialized(all_keys.where(f"{key} IS NOT NULL AND NOT known").select(key))


def as_of_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    row_time: str,
    row_id: str,
    mark_time: str,
    forward: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest lookup row for its key whose ``mark_time`` is at or before ``row_time``.

    With ``forward``, match the earliest lookup row at or after ``row_time`` instead. A null lookup value is
    filled from the previous lookup row, and lookup rows with the same key and time must not conflict.
    Both sides are unioned and sorted into one timeline rather than joined pairwise, so the cost is linear
    even for a key with many rows on both sides. ``lookup_df`` is scanned several times. If given, ``like``
    is sampled instead of ``df`` to partition the timeline.
    """
    value_aliases = {
        name: f"_mark_{name}" for name in lookup_df.columns if name not in on
    }

    def with_sort_keys(
        side_df: DataFrame,
        time_column: str,
        side_order: int,
        tiebreaker: str,
        *columns: str,
    ) -> DataFrame:
        return side_df.selectExpr(
            *columns,
            f"{time_column} AS _time",
            f"{side_order} AS _side",
            f"CAST({tiebreaker} AS bigint) AS _tie",
        )

    # On equal timestamps, sort the lookup row on the side being searched so that the match is inclusive.
    lookup_rows = with_sort_keys(
        lookup_df, mark_time, 1 if forward else -1, "0", "*"
    ).withColumnsRenamed(value_aliases)
    combined = with_sort_keys(df, row_time, 0, row_id, "*").unionByName(
        lookup_rows, allowMissingColumns=True
    )
    sample_source = with_sort_keys(
        df if like is None else like, row_time, 0, row_id, *on
    )
    timeline = Timeline(
        sample_source.unionByName(lookup_rows, allowMissingColumns=True),
        on,
        ["_time", "_side", "_tie"],
    )
    fill_nearest = timeline.following if forward else timeline.previous
    filled = fill_nearest(
        combined, **{name: F.col(alias) for name, alias in value_aliases.items()}
    )
    return filled.where("_side = 0").selectExpr(*df.columns, *value_aliases)


def sum_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    *,
    start: str,
    end: str,
    point_time: str,
    point_id: str,
    amounts: Mapping[str, Column],
    first: str,
) -> DataFrame:
    """For each distinct interval, sum ``amounts`` over the points with the same key in ``[start, end)``.

    ``first`` names the output column for the earliest matching point's time. Each sum is the difference
    between the running totals at the interval's endpoints, so overlapping intervals do not duplicate points.
    """
    endpoints = intervals.selectExpr(
        *on,
        "struct(*) AS _interval",
        f"stack(2, {start}, -1, {end}, 1) AS (_time, _sign)",
        "0 AS _side",
        "xxhash64(*) AS _tie",
    )
    point_rows = points.selectExpr(
        "*", f"{point_time} AS _time", "1 AS _side", f"{point_id} AS _tie"
    ).select(
        *on,
        "_time",
        "_side",
        "_tie",
        *[amount.alias(f"_own_{name}") for name, amount in amounts.items()],
    )
    combined = endpoints.unionByName(point_rows, allowMissingColumns=True)
    timeline = Timeline(combined, on, ["_time", "_side", "_tie"])
    running_totals = timeline.sum_before(
        combined, **{name: F.col(f"_own_{name}") for name in amounts}
    )
    return (
        timeline.following(running_totals, _next=F.expr("if(_side = 1, _time, NULL)"))
        .where("_side = 0")
        .groupBy("_interval")
        .agg(
            *[F.expr(f"sum(_sign * {name}) AS {name}") for name in amounts],
            F.expr(f"min(if(_next < _interval.{end}, _next, NULL)) AS {first}"),
        )
        .select("_interval.*", *amounts, first)
    )
