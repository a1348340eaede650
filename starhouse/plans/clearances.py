"""User clearance and department history, derived from the user export and its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import get_latest_rows
from starhouse.operators.timeline import Timeline
from starhouse.plans.dimensions import with_clearance
from starhouse.sources.exports import Source
from starhouse.sources.tables import STAFF_USERS, USER_CHANGES

_ENTRY_COLUMNS = (
    "user_id",
    "valid_from",
    "change_id",
    "security_level",
    "department_id",
)


def with_reader_level(
    source: Source, reads: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add the exported clearance level for each ``reader_id``, defaulting to 0 for anonymous and unknown readers."""
    staff = with_clearance(source, source[STAFF_USERS])
    levels = staff.selectExpr(
        "user_id AS reader_id", "CAST(security_level AS int) AS reader_level"
    )
    return lookup_join(reads, levels, "reader_id", "left", spread_by).fillna(
        0, ["reader_level"]
    )


def build_initial_entries(source: Source, load_time: datetime) -> DataFrame:
    """Return one history entry, valid from ``load_time``, for each exported user with a known role."""
    users = with_clearance(source, source[STAFF_USERS])
    entries = users.withColumns(
        {
            "valid_from": timestamp_ntz_lit(load_time),
            "change_id": F.lit(0).cast("bigint"),
        }
    )
    return entries.select(*_ENTRY_COLUMNS)


def build_change_entries(
    source: Source, changes: DataFrame, load_time: datetime
) -> DataFrame:
    """Return one history entry for each change after ``load_time`` that has a known role."""
    valid_changes = with_clearance(
        source, changes.where(F.col("changed_at") > timestamp_ntz_lit(load_time))
    )
    return valid_changes.withColumnRenamed("changed_at", "valid_from").select(
        *_ENTRY_COLUMNS
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entry with the highest ``change_id`` for each user and ``valid_from``."""
    return get_latest_rows(entries, ["user_id", "valid_from"], ["change_id"])


def build_clearance_history(source: Source, load_time: datetime) -> DataFrame:
    """Return the history entries of all users. Each applies from its ``valid_from`` until the user's next entry."""
    changes = deduplicate_entries(
        build_change_entries(source, source[USER_CHANGES], load_time)
    )
    return build_initial_entries(source, load_time).unionByName(changes)


def build_clearance_versions(entries: DataFrame) -> DataFrame:
    """Keep the first of a user's consecutive entries at the same level, adding ``valid_to`` and ``is_current``."""
    timeline = Timeline(entries, ["user_id"], ["valid_from"])
    with_previous_level = timeline.previous(
        entries, level_before=F.col("security_level")
    )
    level_changes = with_previous_level.where(
        "security_level IS DISTINCT FROM level_before"
    )
    versions = timeline.following(level_changes, valid_to=F.col("valid_from"))
    return versions.selectExpr(
        *entries.columns, "valid_to", "valid_to IS NULL AS is_current"
    )
