"""Reading, creating and writing tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.operators.rows import (
    conform_to_schema,
    create_literal_df,
    union_all,
    with_defaults,
)
from starhouse.plans import model
from starhouse.plans.staging import insert_rows
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Store, publish
from starhouse.sources.tables import (
    ARTICLES,
    AUDIT_LOG,
    CATALOG_CHANGES,
    CHANGE_FEEDS,
    NOTIFICATIONS,
    SOURCE_TABLES,
    STAFF_USERS,
)

STATUSES = Table("Statuses", parse_ddl_fields("status_code smallint, status string"))
STATUS_NAMES = (
    "Draft",
    "Submitted",
    "Approved",
    "Rejected",
    "Changes requested",
)  # Indexed by status code (0 to 4)

PUBLISHED_ARTICLES = Table(
    "PublishedArticles",
    tuple(map(ARTICLES.field, ["article_id", "title", "published_at"])),
)
NOTIFICATION_COPY = replace(NOTIFICATIONS, name="NotificationCopy")


def source_table(
    spark: SparkSession, source_dir: str, name: str = "audit_log"
) -> DataFrame:
    """Read a raw source table after validating its columns and types against the declared schema."""
    tables_by_name = {table.name: table for table in SOURCE_TABLES + CHANGE_FEEDS}
    return Source(spark, source_dir, strict=True)[tables_by_name[name]]


def articles_per_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count articles per status, with status names from a static lookup table."""
    status_rows = [
        {"status_code": code, "status": name} for code, name in enumerate(STATUS_NAMES)
    ]
    counts = (
        Source(spark, source_dir)[ARTICLES]
        .groupBy("status_code")
        .agg(F.count("*").alias("article_count"))
    )
    return counts.join(
        create_literal_df(spark, STATUSES, status_rows), "status_code", "left"
    )


def append_published_articles(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append published articles that are not yet in the target table, matching columns by name."""
    draft = Store(spark, store_dir).draft()
    published_articles = Source(spark, source_dir)[ARTICLES].where(
        "published_at IS NOT NULL"
    )
    new_articles = published_articles.join(
        draft.read(PUBLISHED_ARTICLES), "article_id", "left_anti"
    )
    insert_rows(
        draft,
        PUBLISHED_ARTICLES,
        new_articles.select("published_at", "title", "article_id"),
        model.INITIAL_LOAD_TIME,
    )
    return draft.commit().read(PUBLISHED_ARTICLES)


def refresh_notification_copy(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored copy of the notifications, so that reruns are idempotent."""
    return publish(
        spark,
        store_dir,
        NOTIFICATION_COPY,
        Source(spark, source_dir)[NOTIFICATIONS].distinct(),
    )


def edits_as_article_rows(
    spark: SparkSession, source_dir: str, load_time: datetime = model.INITIAL_LOAD_TIME
) -> DataFrame:
    """Return article edits with defaults for missing columns. Nulls in existing columns are preserved."""
    edits = Source(spark, source_dir)[CATALOG_CHANGES].where("article_id IS NOT NULL")
    projected_edits = edits.selectExpr(
        "change_id", "article_id", "new_name AS title", "status_code", "security_level"
    )
    return with_defaults(projected_edits.distinct(), ARTICLES, load_time)


def user_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project users onto a contact list schema using renamed columns, a literal and a typed null."""
    return Source(spark, source_dir)[STAFF_USERS].select(
        F.col("user_id").alias("contact_id"),
        F.col("email").alias("address"),
        F.lit("staff").alias("origin"),
        F.lit(None).cast("timestamp_ntz").alias("unsubscribed_at"),
    )


def stamped_users(
    spark: SparkSession, source_dir: str, load_time: datetime = model.INITIAL_LOAD_TIME
) -> DataFrame:
    """Return each user with the load timestamp, which is constant for the whole run."""
    return Source(spark, source_dir)[STAFF_USERS].select(
        "user_id", timestamp_ntz_lit(load_time).alias("loaded_at")
    )


def article_export_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast article attributes to the schema of an external system."""
    target_table = Table(
        "ArticleExport",
        parse_ddl_fields(
            "article_id string, security_level int, created_at date, is_published int"
        ),
    )
    articles = Source(spark, source_dir)[ARTICLES]
    return conform_to_schema(
        articles.withColumn("is_published", F.col("published_at").isNotNull()),
        target_table,
    )


def article_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union workflow events and notifications into one feed without deduplicating."""
    source = Source(spark, source_dir)
    return union_all(
        source[table].selectExpr(
            f"'{table.name}' AS source_table",
            "article_id",
            "user_id",
            f"{activity_col} AS activity",
            f"{time_col} AS happened_at",
        )
        for table, activity_col, time_col in (
            (AUDIT_LOG, "action_name", "acted_at"),
            (NOTIFICATIONS, "notice_type", "created_at"),
        )
    )
