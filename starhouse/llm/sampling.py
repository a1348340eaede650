"""Deterministic hash-based sampling, unaffected by partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, draw: Column, one_in: int) -> DataFrame:
    """Keep the rows for roughly ``1 / one_in`` of the values of the hash column ``draw``."""
    return df.where(F.pmod(draw, F.lit(max(one_in, 1))) == 0)


def bounded_sample(df: DataFrame, draw: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, using the hash column ``draw``.

    Downsample first; otherwise every partition would send its ``max_rows`` lowest-hash rows to a single task.
    """
    return (
        sample_by_hash(df, draw, df.count() // (2 * max_rows))
        .distinct()
        .orderBy(draw)
        .limit(max_rows)
    )
