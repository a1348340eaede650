"""Range partitioning that splits the ordered rows of hot keys into task-sized slices."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import get_shuffle_task_count

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32

_column_id_counter = itertools.count()


class RangeSlicer:
    """Computes range boundaries over the ``order`` columns for each hot key.

    Without keys, the whole table is treated as one sequence. Boundaries come from a fixed-size sample of
    ``like``, taken eagerly on construction. They affect load balancing only, never results, so ``like`` can be
    any DataFrame with the key and order columns and a similar distribution, such as a raw log before cleaning.
    There are at most about ``SLICES_PER_TASK`` boundaries per shuffle task, regardless of table size.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self.column = f"_slice_{next(_column_id_counter)}"
        self.is_cut = f"{self.column}_is_cut"
        bounds = self._choose_cuts(like)
        collected = bounds.toArrow()
        self.most_cuts = max(map(len, collected["_cuts"]), default=0)
        self._cuts = (
            like.sparkSession.createDataFrame(collected, bounds.schema)
            if self.most_cuts
            else bounds.limit(0)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index (``column``) and a flag for whether its key is split (``is_cut``).

        The slice index is the number of boundaries at or before the row. Filter on ``is_cut`` only: a predicate
        on ``column`` would be pushed down through every step of the binary search, doubling in size each time.
        """
        if self.keys:
            df = df.join(
                F.broadcast(self._cuts), self._key_hash() == F.col("_key"), "left"
            )
        else:
            df = df.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        df = df.selectExpr(
            "*", f"_cuts IS NOT NULL AS {self.is_cut}", f"0 AS {self.column}"
        )
        for power in reversed(
            range(self.most_cuts.bit_length())
        ):  # Binary search over the boundaries
            reached_bound = f"get(_cuts, {self.column} + {2**power - 1}) <= struct({', '.join(self.order)})"
            df = df.withColumn(
                self.column,
                F.expr(f"{self.column} + if({reached_bound}, {2**power}, 0)"),
            )
        return df.drop("_key", "_cuts")

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _choose_cuts(self, like: DataFrame) -> DataFrame:
        """Return a sorted array of range boundaries for each key that needs splitting."""
        sample_size = (
            get_shuffle_task_count(like.sparkSession)
            * SLICES_PER_TASK
            * SAMPLES_PER_SLICE
        )
        sample_interval = max(round(like.count() / sample_size), 1)
        # Hash-based sampling is deterministic across retries and treats duplicate rows as one.
        sample = like.where(
            F.pmod(F.xxhash64(*self.keys, *self.order), F.lit(sample_interval)) == 0
        )
        min_slices = 1 if self.keys else 2
        return (
            sample.groupBy(self._key_hash().alias("_key"))
            .agg(F.sort_array(F.collect_set(F.struct(*self.order))).alias("drawn"))
            .withColumn(
                "slices",
                F.expr(f"greatest(size(drawn) div {SAMPLES_PER_SLICE}, {min_slices})"),
            )
            .where("slices > 1")
            .selectExpr(
                "_key",
                "transform(sequence(1, slices - 1), n -> drawn[n * size(drawn) div slices]) AS _cuts",
            )
        )
