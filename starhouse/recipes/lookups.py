"""Lookup joins against master data and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import fill_null
from starhouse.functions.text import normalize_text_key
from starhouse.operators.history import get_current_rows, backdate_first_versions
from starhouse.operators.joins import as_of_join, lookup_join
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.plans import model
from starhouse.plans.clearances import build_clearance_history, build_clearance_versions
from starhouse.plans.dimensions import first_load, members
from starhouse.plans.star import open_star_schema
from starhouse.session import materialized
from starhouse.sources.exports import Source
from starhouse.sources.tables import (
    ARTICLES,
    DEPARTMENTS,
    NOTIFICATIONS,
    SECURITY_ROLES,
    STAFF_USERS,
    TOPIC_TAGS,
)


def staff_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with their role and department names, dropping users where either lookup has no match."""
    source = Source(spark, source_dir)
    users_with_roles = lookup_join(
        source[STAFF_USERS], source[SECURITY_ROLES], "role_id"
    )
    return lookup_join(users_with_roles, source[DEPARTMENTS], "department_id").select(
        "user_id", "role_name", "security_level", "department_name"
    )


def main_tag_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every article with its main tag name, which is null if the tag is missing or unknown."""
    source = Source(spark, source_dir)
    articles_with_tags = lookup_join(
        source[ARTICLES], source[TOPIC_TAGS], "tag_id", "left", spread_by="article_id"
    )
    return articles_with_tags.select("article_id", "tag_id", "tag_name")


def current_clearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's current clearance and the time it took effect."""
    versions = build_clearance_versions(
        materialized(
            build_clearance_history(Source(spark, source_dir), model.INITIAL_LOAD_TIME)
        )
    )
    return get_current_rows(versions).select("user_id", "security_level", "valid_from")


def current_author_clearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each article to its author's current clearance, dropping articles whose author has none."""
    articles = Source(spark, source_dir)[ARTICLES].select("article_id", "user_id")
    return lookup_join(
        articles, current_clearances(spark, source_dir).drop("valid_from"), "user_id"
    )


def author_clearances_at_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each article to its author's clearance as of creation, falling back to the author's earliest clearance."""
    source = Source(spark, source_dir)
    history = build_clearance_history(source, model.INITIAL_LOAD_TIME).select(
        "user_id", "valid_from", "security_level"
    )
    return as_of_join(
        source[ARTICLES].select("article_id", "user_id", "created_at"),
        materialized(backdate_first_versions(history, "user_id")),
        ["user_id"],
        row_time="created_at",
        row_id="article_id",
        mark_time="valid_from",
    ).drop("valid_from")


def notice_action_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return notifications whose normalized type matches a logged action, with that action's security level."""
    source = Source(spark, source_dir)
    notifications = (
        source[NOTIFICATIONS]
        .select(
            "notification_id", normalize_text_key("notice_type").alias("action_key")
        )
        .distinct()
    )
    actions = members(source, model.DIM_ACTION)
    return notifications.join(actions, "action_key").select(
        "notification_id", "action_key", "security_level"
    )


def _with_recipient_keys(source: Source, users: DataFrame) -> DataFrame:
    notifications = (
        source[NOTIFICATIONS].select("notification_id", "user_id").distinct()
    )
    joined_df = lookup_join(
        notifications,
        get_current_rows(users).select("user_id", "user_sk"),
        "user_id",
        "left",
    )
    return joined_df.select(
        "notification_id", fill_null("user_sk", UNKNOWN_KEY).alias("user_sk")
    )


def notice_recipient_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each notification recipient's surrogate key, defaulting to the unknown member."""
    source = Source(spark, source_dir)
    return _with_recipient_keys(
        source, first_load(source, model.DIM_USER, model.INITIAL_LOAD_TIME)
    )


def notices_per_recipient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count notifications per user. Unmatched recipients map to the unknown member, so the inner join drops none."""
    source = Source(spark, source_dir)
    users = materialized(first_load(source, model.DIM_USER, model.INITIAL_LOAD_TIME))
    counts = (
        _with_recipient_keys(source, users)
        .groupBy("user_sk")
        .agg(F.count("*").alias("notice_count"))
    )
    return counts.join(users, "user_sk").select(
        "user_id", "first_name", "last_name", "valid_from", "notice_count"
    )


def labelled_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich the workflow fact with a label from each of four dimensions, joined on surrogate key."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    label_cols = {
        model.DIM_DATE: "weekday_name",
        model.DIM_DEPARTMENT: "department",
        model.DIM_USER: "email",
        model.DIM_ARTICLE: "title",
    }
    events = star.events()
    for dimension, label_col in label_cols.items():
        events = lookup_join(
            events,
            star.dimension(dimension).select(*dimension.key, label_col),
            dimension.key,
        )
    return events.select("log_id", *label_cols.values(), "process_time")
