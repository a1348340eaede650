"""Many-to-one joins that salt hot keys based on their row counts.

Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows are narrow and similar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.session import (
    fits_broadcast,
    get_shuffle_task_count,
    estimate_task_count,
)

PARTS_PER_TASK = 4
MAX_SALT_BUCKETS = 4000


class KeySalter:
    """Splits each value of ``key``, including null, into salt buckets in proportion to its row count in ``like``.

    Rows are counted eagerly on construction. The bucket budget for the whole table is capped at
    ``MAX_SALT_BUCKETS``, so fewer keys than that are collected to the driver. ``columns`` holds the extra join key,
    and is empty if there are no hot keys. Buckets are sized for ``tasks``, which defaults to the session's shuffle
    task count.
    """

    def __init__(self, like: DataFrame, key: str, tasks: int | None = None):
        total_buckets = min(
            (tasks or get_shuffle_task_count(like.sparkSession)) * PARTS_PER_TASK,
            MAX_SALT_BUCKETS,
        )
        fraction = F.col("count") / like.agg(F.count("*")).scalar()
        counts = (
            like.groupBy(key)
            .count()
            .withColumn("parts", fraction * total_buckets)
            .where("parts > 1 AND count > 1")
        )
        hot_keys = {row[key]: math.ceil(row.parts) for row in counts.collect()}
        self.columns = ["_salt"] if hot_keys else []
        num_buckets = F.when(F.col(key).isNull(), hot_keys.pop(None, 1))
        if hot_keys:
            buckets_by_key = F.create_map(
                *[F.lit(item) for entry in hot_keys.items() for item in entry]
            )
            num_buckets = num_buckets.when(
                F.col(key).isin(*hot_keys), buckets_by_key[F.col(key)]
            )
        self._parts = num_buckets.otherwise(1)

    def dealt(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the ``spread_by`` column."""
        return (
            df.withColumn("_salt", F.pmod(F.hash(spread_by), self._parts))
            if self.columns
            else df
        )

    def repeated(self, table: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return (
            table.withColumn("_salt", F.explode(F.sequence(F.lit(0), self._parts - 1)))
            if self.columns
            else table
        )


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to keep tasks balanced.

    Only the first join key is salted. Its row counts affect load balancing only, so they can be computed from
    ``like``, a cheaper DataFrame with a similar key distribution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salter = KeySalter(df if like is None else like, keys[0])
    return (
        salter.dealt(df, spread_by)
        .join(salter.repeated(table), keys + salter.columns, how)
        .drop(*salter.columns)
    )


def skew_safe_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join a log to a stored lookup table with one row per key, broadcasting the table when it fits.

    It usually does. Otherwise the log has to be sorted, so the partition count scales with its row count and hot
    keys are salted, which keeps task size bounded as the log grows. See :func:`salted_lookup` for ``like``.
    """
    if fits_broadcast(table):
        return lookup_join(df, table, key, "left")
    like = df if like is None else like
    tasks = estimate_task_count(like)
    salter = KeySalter(like, key, tasks)
    keys = [key, *salter.columns]
    left, right = (
        side.repartition(tasks, *keys)
        for side in (salter.dealt(df, spread_by), salter.repeated(table))
    )
    return left.join(right, keys, "left").drop(*salter.columns)
