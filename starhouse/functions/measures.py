"""Flags and aggregates with the warehouse's integer semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escalation_flag(actor_level: str, required_level: str) -> Column:
    """Return true if the actor's clearance is strictly below the required level, and false if either is null."""
    return F.coalesce(F.col(actor_level) < F.col(required_level), F.lit(False))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def integer_mean(total: Column | str, count: Column | str) -> Column:
    """Return the exact ``total / count`` truncated toward zero, or null if ``count`` is zero.

    Sums and counts are additive and can be re-aggregated, so reports keep both and divide in the final step.
    """
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def integer_avg(value: Column | str) -> Column:
    """Aggregate non-null integers to their exact mean, truncated toward zero."""
    return integer_mean(F.sum(value), F.count(value))


def sum_aggregates(*columns: str) -> list[Column]:
    """Build sum expressions that roll up partial aggregates, preserving the column names."""
    return [F.sum(column).alias(column) for column in columns]
