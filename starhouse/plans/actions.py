"""Business rules for editorial workflow actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import map_values, normalize_text_key
from starhouse.operators.joins import lookup_join
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, AUDIT_LOG

# Clearance level required by each standard action, and the default for all other actions.
ACTION_LEVELS = {
    "Draft": 1,
    "Submit": 1,
    "Review": 3,
    "Approve": 3,
    "Reject": 3,
    "RequestChange": 3,
    "Publish": 8,
}
DEFAULT_ACTION_LEVEL = 1

# Article status after each action. Other actions leave the status unchanged.
ACTION_STATUSES = {
    "draft": 0,
    "submit": 1,
    "approve": 2,
    "publish": 2,
    "reject": 3,
    "requestchange": 4,
}
INITIAL_STATUS = 0

DECISION_ACTIONS = ("approve", "reject", "requestchange")


def action_level(action: Column | str) -> Column:
    """Return the clearance level that an action requires."""
    return map_values(action, ACTION_LEVELS, DEFAULT_ACTION_LEVEL).cast("smallint")


def action_status(action: Column | str) -> Column:
    """Return the article status that an action sets, or null if it sets none."""
    return map_values(action, ACTION_STATUSES).cast("smallint")


def get_logged_actions(source: Source, *actions: str) -> DataFrame:
    """Return the workflow log with an ``action_key``, filtered to ``actions`` if any are given.

    Unlike the workflow fact, this includes events for any date, user and article. Rows are not deduplicated,
    since many callers are unaffected by duplicates; the others call ``distinct``.
    """
    log = source[AUDIT_LOG].select(
        "log_id",
        "article_id",
        "user_id",
        "acted_at",
        normalize_text_key("action_name").alias("action_key"),
    )
    return log.where(F.col("action_key").isin(*actions)) if actions else log


def get_non_author_actions(source: Source, *actions: str) -> DataFrame:
    """Return logged actions on existing articles by users other than the author, with ``author_id`` added."""
    authors = source[ARTICLES].selectExpr("article_id", "user_id AS author_id")
    return lookup_join(
        get_logged_actions(source, *actions), authors, "article_id"
    ).where("user_id <> author_id")
