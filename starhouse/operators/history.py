"""Slowly changing dimensions: Type 0 (fixed), Type 1 (overwritten) and Type 2 (versioned)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import MIN_TIMESTAMP, timestamp_ntz_lit
from starhouse.functions.text import normalize_text_key
from starhouse.operators.joins import as_of_join, lookup_join
from starhouse.operators.keys import (
    UNKNOWN_KEY,
    assign_new_surrogate_keys,
    get_next_surrogate_key,
    with_surrogate_keys,
)
from starhouse.operators.rows import get_latest_rows, union_all
from starhouse.operators.timeline import Timeline
from starhouse.session import materialized


def get_new_members(
    dimension: DataFrame, incoming: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the incoming members not yet in the dimension, with new surrogate keys (SCD Type 0)."""
    return incoming.join(
        assign_new_surrogate_keys(dimension, incoming, natural_key, surrogate_key),
        natural_key,
    )


def upsert_members(
    dimension: DataFrame, updates: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert ``updates``, which has one row per member, into the dimension (SCD Type 1).

    Existing members keep their surrogate keys, and members without an update are unchanged.
    """
    return union_all(
        [
            dimension.join(updates.select(natural_key), natural_key, "left_anti"),
            updates.join(dimension.select(natural_key, surrogate_key), natural_key),
            get_new_members(dimension, updates, natural_key, surrogate_key),
        ]
    )


def get_current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current version of each member of a Type 2 dimension."""
    return dimension.where("is_current")


def backdate_first_versions(versions: DataFrame, natural_key: str) -> DataFrame:
    """Set each member's earliest ``valid_from`` to ``MIN_TIMESTAMP``.

    The first version is stamped with its load time, but it also applies to events before that load.
    """
    first_versions = versions.groupBy(natural_key).agg(
        F.min("valid_from").alias("_first")
    )
    valid_from = F.when(
        F.col("valid_from") == F.col("_first"), timestamp_ntz_lit(MIN_TIMESTAMP)
    ).otherwise(F.col("valid_from"))
    return (
        lookup_join(versions, first_versions, natural_key)
        .withColumn("valid_from", valid_from)
        .drop("_first")
    )


@dataclass(frozen=True)
class ScdType2:
    """SCD Type 2 merge logic for one dimension.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while
    it ``is_current``. Only a change in a ``tracked`` column creates a new version; strings are compared
    ignoring case and trailing spaces. The unknown member is never versioned.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]

    def merge_changes(
        self, dimension: DataFrame, changes: DataFrame, sequence_column: str
    ) -> DataFrame:
        """Merge any number of changes per member and return the updated dimension.

        ``changes`` has the dimension's attributes, ``valid_from`` and a ``sequence_column`` that breaks
        ties between changes with the same timestamp. Facts already reference the stored versions, so
        late-arriving changes (dated at or before the start of the current version) are skipped.
        """
        deduplicated = self._against_current(
            dimension, self._decisive(changes, sequence_column)
        )
        state = self._state(changes)
        timeline = Timeline(changes, [self.key], ["valid_from"])
        with_previous = timeline.previous(
            deduplicated.where("_since IS NULL OR valid_from > _since"), _before=state
        )
        new_versions = with_previous.where(
            ~state.eqNullSafe(F.coalesce("_before", "_stored"))
        )
        return self._with_versions(
            dimension, timeline.following(new_versions, valid_to=F.col("valid_from"))
        )

    def splice(
        self,
        dimension: DataFrame,
        changes: DataFrame,
        sequence_column: str,
        keep_stored: bool,
    ) -> DataFrame:
        """Like :meth:`merge_changes`, but also insert late-arriving changes into the stored history.

        A surrogate key is preserved as long as a version still starts at its ``valid_from``. A stored version
        that no longer differs from its predecessor is dropped, unless ``keep_stored`` is set.
        """
        version_key = [self.key, "valid_from"]
        is_known_member = F.col(self.key) != UNKNOWN_KEY
        stored = dimension.withColumn(sequence_column, F.lit(-1)).select(
            *changes.columns
        )
        deduplicated = self._decisive(
            changes.union(stored).where(is_known_member), sequence_column
        )
        candidates = materialized(
            deduplicated.join(
                dimension.select(*version_key, self.surrogate), version_key, "left"
            )
        )
        state = self._state(candidates)
        has_surrogate_key = F.col(self.surrogate).isNotNull()
        timeline = Timeline(candidates, [self.key], ["valid_from"])
        starts_version = ~state.eqNullSafe(F.col("_before")) | (
            has_surrogate_key & keep_stored
        )
        version_starts = timeline.previous(candidates, _before=state).where(
            starts_version
        )
        periods = timeline.following(version_starts, valid_to=F.col("valid_from"))
        versions = materialized(
            periods.withColumn("is_current", F.isnull("valid_to")).select(
                *dimension.columns
            )
        )
        next_key = get_next_surrogate_key(dimension, self.surrogate)
        inserts = with_surrogate_keys(
            versions.where(~has_surrogate_key).drop(self.surrogate),
            self.surrogate,
            version_key,
            next_key,
        )
        return union_all(
            [
                dimension.where(~is_known_member),
                versions.where(has_surrogate_key),
                inserts,
            ]
        )

    def backdated(
        self, dimension: DataFrame, changes: DataFrame, sequence_column: str
    ) -> DataFrame:
        """Return the late-arriving changes that conflict with the version in effect at their timestamp.

        A matching change was either merged earlier or is a no-op, so rerunning a merge reports nothing new.
        """
        deduplicated = self._against_current(
            dimension, self._decisive(changes, sequence_column)
        )
        late_changes = materialized(
            deduplicated.where("valid_from <= _since").select(*changes.columns)
        )
        stored = self._starts(dimension)
        joined = as_of_join(
            late_changes,
            stored,
            [self.key],
            row_time="valid_from",
            row_id=sequence_column,
            mark_time="_since",
        )
        return joined.where(~self._state(changes).eqNullSafe(F.col("_stored"))).select(
            *changes.columns
        )

    def merge_snapshot(
        self, dimension: DataFrame, snapshot: DataFrame, load_time: datetime
    ) -> DataFrame:
        """Merge a full snapshot taken at ``load_time``, with one row per member, and return the updated dimension.

        Members missing from the snapshot, or whose current version starts at or after it, are unchanged.
        """
        is_changed = (F.col("_since") < timestamp_ntz_lit(load_time)) & ~self._state(
            snapshot
        ).eqNullSafe(F.col("_stored"))
        new_versions = self._against_current(dimension, snapshot).where(
            F.col("_since").isNull() | is_changed
        )
        validity_columns = {
            "valid_from": timestamp_ntz_lit(load_time),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
        return self._with_versions(
            dimension, new_versions.withColumns(validity_columns)
        )

    def faults(self, dimension: DataFrame) -> DataFrame:
        """Find members whose versions overlap, have gaps or do not end in exactly one current version.

        Each boundary is validated independently: at most one version may start and at most one may
        end there, and wherever one ends another must start.
        """
        boundaries = dimension.selectExpr(
            self.key,
            "coalesce(valid_from >= valid_to, false) OR NOT (is_current <=> (valid_to IS NULL)) AS malformed",
            "stack(2, valid_from, true, valid_to, false) AS (boundary, opens)",
        )
        start_count = F.count_if("opens")
        end_count = F.count_if(~F.col("opens"))
        is_invalid = (
            F.bool_or("malformed")
            | (start_count > 1)
            | (end_count > 1)
            | (F.col("boundary").isNotNull() & (end_count > start_count))
        )
        return (
            boundaries.groupBy(self.key, "boundary")
            .agg(is_invalid.alias("broken"))
            .where("broken")
            .drop("broken")
        )

    def _decisive(self, changes: DataFrame, sequence_column: str) -> DataFrame:
        return get_latest_rows(changes, [self.key, "valid_from"], [sequence_column])

    def _starts(self, versions: DataFrame) -> DataFrame:
        return versions.select(
            self.key,
            F.col("valid_from").alias("_since"),
            self._state(versions).alias("_stored"),
        )

    def _against_current(self, dimension: DataFrame, df: DataFrame) -> DataFrame:
        """Left join the start time and tracked values of each member's current version."""
        return lookup_join(
            df.where(F.col(self.key) != UNKNOWN_KEY),
            self._starts(get_current_rows(dimension)),
            self.key,
            "left",
        )

    def _state(self, df: DataFrame) -> Column:
        """Return a struct of the tracked columns, normalized for change detection."""
        dtypes = dict(df.dtypes)
        return F.struct(
            *[
                (
                    normalize_text_key(name).alias(name)
                    if dtypes[name] == "string"
                    else name
                )
                for name in self.tracked
            ]
        )

    def _with_versions(
        self, dimension: DataFrame, new_versions: DataFrame
    ) -> DataFrame:
        """Expire the superseded current versions and insert ``new_versions`` with new surrogate keys."""
        new_versions = materialized(
            new_versions.select(*dimension.drop(self.surrogate, "is_current").columns)
        )
        successors = new_versions.groupBy(self.key).agg(
            F.min("valid_from").alias("_next")
        )
        stored = lookup_join(dimension, successors, self.key, "left").withColumn(
            "valid_to", F.coalesce("valid_to", "_next")
        )
        next_key = get_next_surrogate_key(dimension, self.surrogate)
        inserts = with_surrogate_keys(
            new_versions, self.surrogate, [self.key, "valid_from"], next_key
        )
        return union_all(
            df.withColumn("is_current", F.col("valid_to").isNull()).selectExpr(
                *dimension.columns
            )
            for df in (stored, inserts)
        )
