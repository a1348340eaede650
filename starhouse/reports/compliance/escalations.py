"""Reports on workflow events performed without the clearance required by the article or action."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.measures import escalation_flag
from starhouse.operators.joins import as_of_join, lookup_join
from starhouse.plans import model
from starhouse.plans.actions import action_level
from starhouse.plans.clearances import build_change_entries, deduplicate_entries
from starhouse.plans.dimensions import with_clearance
from starhouse.plans.star import open_star_schema
from starhouse.session import leaves_only_its_result, materialized
from starhouse.sources.tables import DEPARTMENTS, STAFF_USERS, USER_CHANGES


def compliance_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the workflow event count, escalation count and escalation rate per department and user."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    counts_per_user = (
        star.events()
        .groupBy("department_sk", "user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_escalated").alias("escalated_events"),
        )
    )
    return lookup_join(
        counts_per_user, star.dimension(model.DIM_DEPARTMENT), "department_sk"
    ).selectExpr(
        "department_id",
        "department",
        "user_id",
        "event_count",
        "escalated_events",
        "escalated_events / event_count AS escalated_share",
    )


def action_level_violations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find events where the user's clearance is below the level required by the action."""
    return (
        open_star_schema(spark, source_dir, warehouse_dir)
        .events()
        .select(
            "log_id", "user_id", "article_id", "date_id", "action_key", "actor_level"
        )
        .withColumn("required_level", action_level("action_key"))
        .where("actor_level < required_level")
    )


@leaves_only_its_result
def escalation_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Compare escalation flags based on event-time clearance with those based on load-time clearance, per month.

    Both flags are derived from the exported users, so they do not depend on how the warehouse was loaded.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    changes = deduplicate_entries(
        build_change_entries(star.source, star.source[USER_CHANGES], load_time)
    )
    staff = lookup_join(
        star.source[STAFF_USERS], star.source[DEPARTMENTS], "department_id", "left_semi"
    )
    load_time_levels = with_clearance(star.source, staff).selectExpr(
        "user_id", "security_level AS actor_level"
    )
    events = as_of_join(
        lookup_join(
            star.events().select(
                "log_id", "user_id", "article_id", "acted_at", "month_id"
            ),
            load_time_levels,
            "user_id",
        ),
        materialized(changes.select("user_id", "valid_from", "security_level")),
        ["user_id"],
        row_time="acted_at",
        row_id="log_id",
        mark_time="valid_from",
        like=star.rough(model.EVENT_FEED),
    )
    return (
        star.with_article(events, "security_level AS required_level")
        .withColumn("is_escalated", escalation_flag("actor_level", "required_level"))
        .withColumn("level_then", F.coalesce("security_level", "actor_level"))
        .withColumn("was_escalated", escalation_flag("level_then", "required_level"))
        .groupBy("month_id")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(is_escalated) AS escalated_at_load"),
            F.expr("count_if(was_escalated) AS escalated_at_event"),
            F.expr("count_if(was_escalated AND NOT is_escalated) AS newly_flagged"),
            F.expr("count_if(is_escalated AND NOT was_escalated) AS cleared"),
        )
    )


def escalation_audit_sample(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    sample_size: int = 25,
    seed: int = 42,
) -> DataFrame:
    """Take a random sample of escalated events, stratified by department, for manual audit.

    Events are ordered by a seeded hash of their ID, so the sample is reproducible under any file
    layout. Each task shuffles only its top ``sample_size`` events per department.
    """
    events = open_star_schema(spark, source_dir, warehouse_dir).events()
    escalated_events = events.where("is_escalated").select("department_id", "log_id")
    sample_window = Window.partitionBy("department_id").orderBy(
        F.xxhash64(F.lit(seed), "log_id"), "log_id"
    )
    sampled_events = escalated_events.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).where(F.col("sample_no") <= sample_size)
    population_sizes = escalated_events.groupBy("department_id").agg(
        F.count("log_id").alias("population")
    )
    return sampled_events.join(population_sizes, "department_id").select(
        "department_id", "sample_no", "population", "log_id"
    )
