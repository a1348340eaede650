"""Reports on missing notifications and notification response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import elapsed_seconds
from starhouse.functions.measures import integer_avg
from starhouse.functions.text import normalize_text_key
from starhouse.operators.joins import as_of_join
from starhouse.plans.actions import DECISION_ACTIONS, get_logged_actions
from starhouse.session import leaves_only_its_result, materialized
from starhouse.sources.exports import Source
from starhouse.sources.tables import NOTIFICATIONS


@leaves_only_its_result
def missing_notifications(
    spark: SparkSession, source_dir: str, within_sec: int = 300
) -> DataFrame:
    """Return status changes not followed by a notification of the same article and type within ``within_sec``.

    ``notified_at`` is the timestamp of the first late notification, or null if there was none.
    """
    source = Source(spark, source_dir)
    status_changes = get_logged_actions(
        source, "submit", "publish", *DECISION_ACTIONS
    ).select("log_id", "article_id", "action_key", "acted_at")
    notifications = source[NOTIFICATIONS].select(
        "article_id",
        normalize_text_key("notice_type").alias("action_key"),
        F.col("created_at").alias("notified_at"),
    )
    with_next_notification = as_of_join(
        status_changes.distinct(),
        materialized(notifications.distinct()),
        ["article_id", "action_key"],
        row_time="acted_at",
        row_id="log_id",
        mark_time="notified_at",
        forward=True,
        like=status_changes,
    )
    deadline = F.col("acted_at") + F.make_dt_interval(secs=F.lit(within_sec))
    return with_next_notification.where(
        F.col("notified_at").isNull() | (F.col("notified_at") > deadline)
    )


@leaves_only_its_result
def notification_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many submission notifications each recipient followed with a review, and their response times."""
    source = Source(spark, source_dir)
    notifications = (
        source[NOTIFICATIONS]
        .where(normalize_text_key("notice_type") == "submit")
        .drop("notice_type")
    )
    with_next_review = as_of_join(
        notifications.distinct(),
        materialized(
            get_logged_actions(source, "review")
            .select("article_id", "user_id", "acted_at")
            .distinct()
        ),
        ["article_id", "user_id"],
        row_time="created_at",
        row_id="notification_id",
        mark_time="acted_at",
        forward=True,
        like=notifications,
    )
    return (
        with_next_review.withColumn("wait", elapsed_seconds("created_at", "acted_at"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("notice_count"),
            F.count("wait").alias("answered_count"),
            integer_avg("wait").alias("avg_wait_sec"),
            F.max("wait").alias("max_wait_sec"),
        )
    )
