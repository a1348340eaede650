"""Point-in-time loads and repairs, which look up dimensions by event time rather than load time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.functions.text import word_count
from starhouse.operators.history import backdate_first_versions
from starhouse.operators.joins import as_of_join, lookup_join
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.operators.rows import get_latest_rows
from starhouse.operators.timeline import Timeline
from starhouse.plans import model
from starhouse.plans.clearances import build_clearance_history
from starhouse.plans.dimensions import get_history_start
from starhouse.plans.fact_loads import (
    ensure_read_fact,
    prepare_read_dimensions,
    prepare_workflow_dimensions,
    get_reads_with_natural_keys,
    replace_fact,
)
from starhouse.plans.facts import FactLoader, reader_columns
from starhouse.plans.merges import merge_late_changes
from starhouse.plans.star import PublishedStarSchema
from starhouse.reports.workflow.summary import summarize_workflow
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources.exports import Source
from starhouse.sources.store import Draft, Release, Store
from starhouse.sources.tables import (
    ARTICLES,
    AUDIT_LOG,
    CATALOG_CHANGES,
    DEPARTMENTS,
    USER_CHANGES,
)


class PointInTimeLoader(FactLoader):
    """A fact loader that looks up the user version, clearance and department version as of each event's time.

    The user dimension does not track departments, so a user's department comes from their exported record and
    change feed. Each member's first version is backdated to cover earlier events. ``like`` is the raw log, which
    is cheap to sample for skew on ``user_id``.
    """

    def __init__(self, source: Source, dimensions: Release, like: DataFrame):
        super().__init__(source, dimensions)
        self._like = like.where("user_id IS NOT NULL")

    @cached_property
    def _users(self) -> DataFrame:
        """User history, with a row for each change of version or department."""
        history_start = get_history_start(self.dimensions, model.DIM_USER)
        versions = self.dimensions.read(model.DIM_USER).selectExpr(
            "user_id",
            "valid_from",
            "user_sk",
            "true AS is_staff",
            "security_level AS actor_level",
        )
        assignments = build_clearance_history(self.source, history_start).select(
            "user_id", "valid_from", "department_id"
        )
        purged_users = self.dimensions.read(model.USER_RECORDS).join(
            assignments, "user_id", "left_anti"
        )
        assignments = backdate_first_versions(
            assignments.union(
                purged_users.select(
                    "user_id", timestamp_ntz_lit(history_start), "department_id"
                )
            ),
            "user_id",
        )
        return materialized(
            backdate_first_versions(versions, "user_id").unionByName(
                assignments, allowMissingColumns=True
            )
        )

    @cached_property
    def _periods(self) -> DataFrame:
        versions = backdate_first_versions(
            self.dimensions.read(model.DIM_DEPARTMENT), "department_id"
        )
        periods = versions.select(
            "department_sk", "department_id", "valid_from", "valid_to"
        )
        return materialized(
            periods.toDF("department_sk", "_department", "_from", "_until")
        )

    def with_users(self, df: DataFrame, id_col: str, time_col: str) -> DataFrame:
        """Add point-in-time user columns. A department with no version keeps its id and gets ``UNKNOWN_KEY``."""
        return self._as_things_stood(df, id_col, time_col, self._periods)

    def with_readers(self, reads: DataFrame) -> DataFrame:
        """Add point-in-time reader columns, matching only departments that exist in the master table."""
        exported_departments = self.source[DEPARTMENTS].selectExpr(
            "department_id AS _department"
        )
        periods = self._periods.join(exported_departments, "_department", "left_semi")
        return self._as_things_stood(
            reads, "view_id", "viewed_at", periods
        ).withColumns(reader_columns())

    def _as_things_stood(
        self, df: DataFrame, id_col: str, time_col: str, periods: DataFrame
    ) -> DataFrame:
        signed_in = as_of_join(
            df.where("user_id IS NOT NULL"),
            self._users,
            ["user_id"],
            row_time=time_col,
            row_id=id_col,
            mark_time="valid_from",
            like=self._like,
        )
        join_condition = f"department_id = _department AND _from <= {time_col} AND (_until IS NULL OR {time_col} < _until)"
        return (
            signed_in.join(periods, F.expr(join_condition), "left")
            .withColumn(
                "department_sk",
                F.coalesce(
                    "department_sk", F.when(F.isnotnull("department_id"), UNKNOWN_KEY)
                ),
            )
            .drop("valid_from", "_department", "_from", "_until")
            .unionByName(df.where("user_id IS NULL"), allowMissingColumns=True)
        )


def load_as_of(
    draft: Draft,
    source: Source,
    feeds: Sequence[model.FactFeed],
    load_time: datetime | None,
) -> Release:
    """Update the user and department histories, reload the facts of ``feeds`` against them, and commit."""
    if model.EVENT_FEED in feeds:
        prepare_workflow_dimensions(draft, source, source[AUDIT_LOG], load_time)
    else:
        prepare_read_dimensions(draft, source, load_time)
    merge_late_changes(draft, source)

    def load_fact(feed: model.FactFeed) -> None:
        replace_fact(draft, PointInTimeLoader(source, draft, source[feed.log]), feed)

    run_concurrently(draft.spark, [partial(load_fact, feed) for feed in feeds])
    return draft.commit()


@leaves_no_rows
def fact_audit_log_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the workflow fact with point-in-time lookups, so escalation reflects the clearance at event time."""
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    fact_df = load_as_of(draft, source, [model.EVENT_FEED], load_time).read(
        model.FACT_AUDIT_LOG
    )
    return fact_df.select(
        "log_id",
        "user_id",
        "article_id",
        "date_id",
        "actor_level",
        "department_id",
        "is_escalated",
    )


@leaves_no_rows
def fact_article_view_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the read fact with each reader's clearance and department as of the time of the read."""
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    return get_reads_with_natural_keys(
        load_as_of(draft, source, [model.READ_FEED], load_time)
    )


@leaves_no_rows
def workflow_summary_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the workflow fact with point-in-time lookups and summarize it by department name at event time.

    Renaming a department does not affect earlier events. Events whose department has no version are excluded.
    """
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    return summarize_workflow(
        PublishedStarSchema(
            source, load_as_of(draft, source, [model.EVENT_FEED], load_time)
        )
    )


@leaves_no_rows
def rekey_late_readers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Rekey stored reads that reference the unknown user, once their reader has arrived in the change feed.

    The change feeds are merged into the user and department histories, and only the affected month partitions
    are rewritten. Returns the reads rekeyed by this run.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    ensure_read_fact(store, source, load_time)
    draft = store.draft()
    merge_late_changes(draft, source)

    fact = model.FACT_ARTICLE_VIEW
    is_unmatched = F.expr(f"user_sk = {UNKNOWN_KEY} AND NOT is_anonymous")
    unmatched = materialized(
        draft.read(fact).where(is_unmatched).drop(*reader_columns())
    )
    unmatched = unmatched.withColumn("user_id", F.col("reader_id"))
    enriched = PointInTimeLoader(source, draft, unmatched).with_readers(unmatched)
    rekeyed = materialized(enriched.where(F.col("user_sk") != UNKNOWN_KEY))

    def drop_rekeyed_rows(stored: DataFrame) -> DataFrame:
        return stored.where(~is_unmatched).union(
            stored.where(is_unmatched).join(rekeyed, "view_id", "left_anti")
        )

    draft.merge(fact, rekeyed, drop_rekeyed_rows)
    write_result = draft.append(fact, rekeyed)
    draft.commit()
    return write_result.rows().select(
        "view_id", "user_id", "date_id", "security_level", "department_id"
    )


def word_count_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the article's word count as of each workflow event.

    ``change_id`` identifies the edit in effect at event time, and ``word_count_change`` is relative to the exported text.
    """
    source = Source(spark, source_dir)
    log = source[AUDIT_LOG].select("log_id", "article_id", "acted_at")
    edits = (
        source[CATALOG_CHANGES]
        .where("article_id IS NOT NULL AND content_text IS NOT NULL")
        .select(
            "article_id",
            "changed_at",
            "change_id",
            word_count("content_text").alias("edited_words"),
        )
    )
    edits = materialized(
        get_latest_rows(edits, ["article_id", "changed_at"], ["change_id"])
    )
    events = as_of_join(
        log.distinct(),
        edits,
        ["article_id"],
        row_time="acted_at",
        row_id="log_id",
        mark_time="changed_at",
        like=log,
    )
    exported_counts = source[ARTICLES].select(
        "article_id", word_count("content_text").alias("exported_words")
    )
    return lookup_join(events, exported_counts, "article_id").selectExpr(
        "log_id",
        "article_id",
        "change_id",
        "coalesce(edited_words, exported_words) AS article_word_count",
        "coalesce(edited_words - exported_words, 0) AS word_count_change",
    )


def _prior_exports_window(*keys: str) -> WindowSpec:
    """Return a window over earlier exports. Expects one row per key and export date, which bounds partition size."""
    return (
        Window.partitionBy(*keys)
        .orderBy("export_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_previously_exported_events(
    log: DataFrame, period_starts: DataFrame, late_changes: DataFrame
) -> DataFrame:
    """Count the events in each late change's validity period that were exported before the change."""
    log = log.select("log_id", "user_id", "acted_at", "export_date")
    period_keys = period_starts.columns
    events = as_of_join(
        log.distinct(),
        period_starts,
        ["user_id"],
        row_time="acted_at",
        row_id="log_id",
        mark_time="changed_at",
        like=log,
    )
    return (
        events.where("changed_at IS NOT NULL")
        .selectExpr(*period_keys, "export_date", "1 AS events")
        .unionByName(
            late_changes.selectExpr(*period_keys, "export_date", "0 AS events")
        )
        .groupBy(*period_keys, "export_date")
        .agg(F.sum("events").alias("events"))
        .withColumn(
            "affected_events",
            F.zeroifnull(F.sum("events").over(_prior_exports_window(*period_keys))),
        )
    )


def late_user_changes(
    spark: SparkSession, source_dir: str, load_time: datetime = model.INITIAL_LOAD_TIME
) -> DataFrame:
    """Find user changes that arrived too late to append to history, and count the events they would restate.

    A change is late if it is dated at or before the ``known_until`` watermark: the later of the initial
    load and that user's latest change in an earlier export. ``affected_events`` counts the events that
    were exported before the change and fall within its validity period.
    """
    source = Source(spark, source_dir)
    period_keys = ["user_id", "changed_at"]
    feed = source[USER_CHANGES].select("change_id", *period_keys, "export_date")
    watermarks = (
        feed.groupBy("user_id", "export_date")
        .agg(F.max("changed_at").alias("latest"))
        .withColumn(
            "known_until",
            F.greatest(
                F.max("latest").over(_prior_exports_window("user_id")),
                timestamp_ntz_lit(load_time),
            ),
        )
    )
    late_changes = materialized(
        lookup_join(feed, watermarks, ["user_id", "export_date"])
        .where("changed_at <= known_until")
        .distinct()
    )

    change_times = materialized(feed.select(*period_keys).distinct())
    timeline = Timeline(change_times, ["user_id"], ["changed_at"])
    periods = timeline.following(change_times, holds_until=F.col("changed_at"))
    affected_counts = _count_previously_exported_events(
        source[AUDIT_LOG], change_times, late_changes
    )
    return lookup_join(
        lookup_join(late_changes, periods, period_keys),
        affected_counts,
        [*period_keys, "export_date"],
    ).select("change_id", *period_keys, "known_until", "holds_until", "affected_events")
