"""Calendar keys and date/time arithmetic on TIMESTAMP_NTZ values.

No expression here converts a time of day to a timezone-aware timestamp, so results are independent of
the session time zone, including across daylight saving transitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TIMESTAMP = datetime.min


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def is_on_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``. Ranges allow Parquet data skipping; a long IN list does not."""
    ordinals = {day.toordinal() for day in dates}
    starts, ends = (
        sorted(date.fromordinal(day) for day in ordinals if day + step not in ordinals)
        for step in (-1, 1)
    )
    predicates = [
        f"{column} >= DATE '{start}' AND {column} <= DATE '{end}'"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def is_in_date_range(ts: Column | str, start_date: date, end_date: date) -> Column:
    """Check whether ``ts`` is in the inclusive date range. Supports Parquet predicate pushdown and is never null."""
    ts = _to_column(ts)
    return (
        ts.isNotNull()
        & (ts >= timestamp_ntz_lit(start_date))
        & (ts < timestamp_ntz_lit(end_date) + F.expr("INTERVAL 1 DAY"))
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymm integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def week_key(date_col: Column | str) -> Column:
    """Return the ISO week-based year times 100 plus the ISO week, e.g. 202501 for 2024-12-30."""
    return F.extract(F.lit("YEAROFWEEK"), date_col) * 100 + F.weekofyear(date_col)


def month_key_to_index(month_id: Column | str) -> Column:
    """Convert a yyyymm key to a sequential month index, so that months can be subtracted."""
    month_id = _to_column(month_id)
    return (month_id / 100).cast("int") * 12 + month_id % 100 - 1


def month_index_to_key(month_index: Column | str) -> Column:
    """Convert a month index to a yyyymm key. Inverse of :func:`month_key_to_index`."""
    month_index = _to_column(month_index)
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def date_key_to_date(date_id: Column | str) -> Column:
    """Convert a yyyymmdd key to a date."""
    date_id = _to_column(date_id)
    return F.make_date(
        (date_id / 10000).cast("int"), (date_id / 100).cast("int") % 100, date_id % 100
    )


def timestamp_to_date(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(ts).cast("date")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts)
    )


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract the calendar year, month, day of month and quarter."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
    }


def date_names(date_col: Column | str) -> dict[str, Column]:
    """Return the full English month and weekday names."""
    date_col = timestamp_to_date(date_col)
    return {
        "month_name": F.date_format(date_col, "MMMM"),
        "weekday_name": F.date_format(date_col, "EEEE"),
    }


def to_whole_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return (_to_column(ts) - timestamp_ntz_lit(MIN_TIMESTAMP)).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of second boundaries between two timestamps, e.g. 1 for 00:00.9 to 00:01.1."""
    return to_whole_seconds(end) - to_whole_seconds(start)
