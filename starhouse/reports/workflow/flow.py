"""Workflow bottleneck, transition, funnel and backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import (
    date_key,
    timestamp_to_date,
    elapsed_seconds,
    to_whole_seconds,
)
from starhouse.functions.measures import integer_avg
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import union_all
from starhouse.operators.timeline import Timeline
from starhouse.plans import model
from starhouse.plans.actions import DECISION_ACTIONS, get_logged_actions
from starhouse.plans.star import open_star_schema
from starhouse.session import materialized
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES

FUNNEL_STAGES = {
    "submitted": "submit",
    "reviewed": "review",
    "approved": "approve",
    "published": "publish",
}


def workflow_bottlenecks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the mean and maximum wait per action, measured from the article's previous event or its creation."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    event_second = to_whole_seconds("acted_at")
    timeline = Timeline(
        star.rough(model.EVENT_FEED).withColumn("second", event_second),
        ["article_id"],
        ["second", "log_id"],
    )
    return (
        timeline.previous(
            star.events().withColumn("second", event_second),
            time_before=F.col("process_time"),
        )
        .withColumn("wait", F.expr("process_time - coalesce(time_before, 0)"))
        .groupBy("action_key")
        .agg(
            F.count("*").alias("event_count"),
            integer_avg("wait").alias("avg_wait_sec"),
            F.max("wait").alias("max_wait_sec"),
        )
    )


def workflow_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count, share and mean time gap of transitions between consecutive actions on the same article."""
    events = get_logged_actions(Source(spark, source_dir)).drop("user_id")
    timeline = Timeline(events, ["article_id"], ["acted_at", "log_id"])
    transitions = (
        timeline.previous(events.distinct(), before=F.struct("action_key", "acted_at"))
        .where("before IS NOT NULL")
        .groupBy(
            F.col("before.action_key").alias("from_action"),
            F.col("action_key").alias("to_action"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            integer_avg(elapsed_seconds("before.acted_at", "acted_at")).alias(
                "avg_gap_sec"
            ),
        )
    )
    share = F.col("transition_count") / F.sum("transition_count").over(
        Window.partitionBy("from_action")
    )
    return transitions.select(
        "from_action",
        "to_action",
        "transition_count",
        share.alias("from_share"),
        "avg_gap_sec",
    )


def workflow_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the articles per category that reach submission, review, approval and publication in that order.

    An article reaches a stage at its first matching event after reaching the previous stage. This is a
    ``min`` aggregate per article, so its events do not need to be sorted.
    """
    source = Source(spark, source_dir)
    stage_dfs: dict[str, DataFrame] = {}
    previous_stage_df = None
    for stage, action in FUNNEL_STAGES.items():
        events = get_logged_actions(source, action).select(
            "article_id", F.struct("acted_at", "log_id").alias("position")
        )
        if previous_stage_df is not None:
            events = lookup_join(events, previous_stage_df, "article_id").where(
                "position > reached_at"
            )
        stage_dfs[stage] = previous_stage_df = events.groupBy("article_id").agg(
            F.min("position").alias("reached_at")
        )

    articles = source[ARTICLES].select("article_id", "category_id")
    article_stages = union_all(
        stage_df.where("reached_at IS NOT NULL").selectExpr(
            "article_id", f"'{stage}' AS stage"
        )
        for stage, stage_df in stage_dfs.items()
    )
    return (
        article_stages.join(articles, "article_id")
        .unionByName(articles.withColumn("stage", F.lit("article_count")))
        .groupBy("category_id")
        .agg(
            *[
                F.count_if(F.col("stage") == stage).alias(stage)
                for stage in ("article_count", *FUNNEL_STAGES)
            ]
        )
    )


def _count_pending_intervals(source: Source) -> DataFrame:
    """Count pending articles per department, submission date and ``[starts_on, ends_on)`` interval."""
    next_event_day = F.lead("day").over(
        Window.partitionBy("article_id").orderBy("day")
    )  # one row per article per day
    intervals = (
        get_logged_actions(source, "submit", "publish", *DECISION_ACTIONS)
        .groupBy("article_id", timestamp_to_date("acted_at").alias("day"))
        .agg(F.expr("max_by(action_key = 'submit', struct(acted_at, log_id)) AS waits"))
        .select(
            "article_id",
            "waits",
            F.col("day").alias("submitted_on"),
            F.least(next_event_day, F.date_add(F.lit(model.CALENDAR_END), 1)).alias(
                "ends_on"
            ),
            F.greatest("day", F.lit(model.CALENDAR_START)).alias("starts_on"),
        )
        .where("waits AND starts_on < ends_on")
    )
    # At most one interval per article per day means no hot keys, so the join can reuse the window's shuffle.
    with_department = intervals.join(
        source[ARTICLES].select("article_id", "department_id"), "article_id"
    )
    return with_department.groupBy(
        "department_id", "submitted_on", "starts_on", "ends_on"
    ).agg(F.count("*").alias("articles"))


def review_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of articles awaiting a decision and the longest wait, per day and owning department.

    Individual articles are never exploded into days. The backlog is a running sum of interval starts and ends,
    and an interval is the oldest once all earlier ones have ended. Both windows run over rows aggregated
    by date, so their size does not grow with data volume.
    """
    intervals = materialized(_count_pending_intervals(Source(spark, source_dir)))
    department_window = Window.partitionBy("department_id")
    preceding_window = department_window.orderBy("submitted_on", "ends_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_pending = (
        intervals.withColumn(
            "oldest_from",
            F.greatest("starts_on", F.max("ends_on").over(preceding_window)),
        )
        .where("oldest_from < ends_on")
        .selectExpr(
            "department_id",
            "submitted_on",
            "explode(sequence(oldest_from, ends_on - 1)) AS day",
        )
    )
    backlog_deltas = intervals.selectExpr(
        "department_id",
        "stack(2, starts_on, articles, ends_on, -articles) AS (day, change)",
    )
    return (
        oldest_pending.unionByName(backlog_deltas, allowMissingColumns=True)
        .groupBy("department_id", "day")
        .agg(
            F.sum("change").alias("change"), F.min("submitted_on").alias("submitted_on")
        )
        .select(
            date_key("day").alias("date_id"),
            "department_id",
            F.sum("change")
            .over(department_window.orderBy("day"))
            .alias("waiting_articles"),
            F.datediff("day", "submitted_on").alias("oldest_wait_days"),
        )
        .where("waiting_articles > 0")
    )
