"""Aggregate reports over the workflow fact table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import integer_mean, sum_aggregates
from starhouse.functions.text import label_sort_key, normalize_text_key
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.plans import model
from starhouse.plans.star import StarSchema, open_star_schema
from starhouse.sources.schema import Table, parse_ddl_fields

WORKFLOW_SUMMARY = Table(
    "WorkflowSummary",
    parse_ddl_fields(
        "department_key string, action_key string, department string, action string,"
        "event_count bigint, avg_process_time_sec bigint, escalated_events bigint"
    ),
    key_size=2,
)


def _partial_aggregates() -> list[Column]:
    return [
        F.count("*").alias("event_count"),
        F.sum("process_time").alias("process_time"),
        F.count_if("is_escalated").alias("escalated_events"),
    ]


def _mean_process_time() -> Column:
    return integer_mean(F.sum("process_time"), F.sum("event_count")).alias(
        "avg_process_time_sec"
    )


def summarize_workflow(star: StarSchema) -> DataFrame:
    """Aggregate events by department name and action, pre-aggregating so labels are joined and compared once per group."""
    return (
        star.events()
        .where(F.col("department_sk") != UNKNOWN_KEY)
        .groupBy("department_sk", "action_sk")
        .agg(*_partial_aggregates())
        .join(
            star.dimension(model.DIM_DEPARTMENT).select("department_sk", "department"),
            "department_sk",
        )
        .join(
            star.dimension(model.DIM_ACTION).select(
                "action_sk", "action_key", "action"
            ),
            "action_sk",
        )
        .groupBy(normalize_text_key("department").alias("department_key"), "action_key")
        .agg(
            F.max("department").alias("department"),
            F.max("action").alias("action"),
            *sum_aggregates("event_count", "escalated_events"),
            _mean_process_time(),
        )
        .select(*WORKFLOW_SUMMARY.columns)
        .orderBy(
            label_sort_key("department_key"),
            "department_key",
            label_sort_key("action_key"),
            "action_key",
        )
    )


def workflow_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return event count, mean process time and escalations per department name and action, sorted by both."""
    return summarize_workflow(open_star_schema(spark, source_dir, warehouse_dir))


def workflow_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a cube of workflow measures by department, action and year, using 0 or 'ALL' for rolled-up keys.

    Each article's pre-aggregated rows, bounded by the size of the cube, are rolled up within one task.
    An article is then counted once per subtotal, and only the aggregated subtotals are shuffled.
    """
    dimensions = {
        "department_id": F.lit(0).cast("bigint"),
        "action_key": F.lit("ALL"),
        "year": F.lit(0),
    }
    grouping_options = [
        (F.col(name), placeholder.alias(name))
        for name, placeholder in dimensions.items()
    ]
    grouping_sets = [F.struct(*group_cols) for group_cols in product(*grouping_options)]
    measure_cols = ("event_count", "process_time", "escalated_events")
    return (
        open_star_schema(spark, source_dir, warehouse_dir)
        .events()
        .withColumn("year", F.year("acted_at"))
        .groupBy(*dimensions, "article_id")
        .agg(*_partial_aggregates())
        .repartition("article_id")
        .select("article_id", *measure_cols, F.inline(F.array(*grouping_sets)))
        .groupBy(*dimensions, "article_id")
        .agg(*sum_aggregates(*measure_cols))
        .groupBy(*dimensions)
        .agg(
            *sum_aggregates("event_count"),
            F.count("*").alias("article_count"),
            *sum_aggregates("escalated_events"),
            _mean_process_time(),
        )
    )
