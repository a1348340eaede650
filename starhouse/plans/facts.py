"""Transform log rows into fact rows.

Article and user attributes are first pre-joined into narrow lookup tables, so a log is joined to only
two large tables and article text is never shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import (
    date_key,
    elapsed_seconds,
    month_key,
    is_in_date_range,
)
from starhouse.functions.measures import escalation_flag, fill_null
from starhouse.functions.text import normalize_text_key, word_count
from starhouse.operators.constraints import Rules, passes_all_rules, get_rejected_rows
from starhouse.operators.history import get_current_rows
from starhouse.operators.joins import lookup_join, find_missing_keys
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.operators.skew import skew_safe_lookup
from starhouse.plans import model
from starhouse.plans.dimensions import with_clearance
from starhouse.session import run_concurrently, materialized
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table
from starhouse.sources.store import Release
from starhouse.sources.tables import ARTICLES, DEPARTMENTS, STAFF_USERS


def in_calendar(timestamp_col: str) -> Column:
    """Check whether ``timestamp_col`` falls within the range of the date dimension."""
    return is_in_date_range(timestamp_col, model.CALENDAR_START, model.CALENDAR_END)


def event_rules() -> Rules:
    """Return the validation rules that an enriched workflow event must pass to be loaded."""
    return {
        "unknown_article": F.expr("article_sk IS NOT NULL"),
        "unknown_user": F.expr(
            "is_staff IS NOT NULL AND (user_sk IS NOT NULL OR actor_level IS NULL)"
        ),
        "unknown_role": F.expr("actor_level IS NOT NULL"),
        "unknown_department": F.expr("department_sk IS NOT NULL"),
        "outside_calendar": in_calendar("acted_at"),
    }


def read_fact_rules() -> Rules:
    """Return the validation rules for an enriched article view. An unknown reader never causes a rejection."""
    return {
        "unknown_article": F.expr("article_sk IS NOT NULL"),
        "outside_calendar": in_calendar("viewed_at"),
    }


def with_read_columns(log_df: DataFrame) -> DataFrame:
    """Add the view fact columns that do not require a dimension lookup."""
    return log_df.withColumns(
        {
            "reader_id": F.col("user_id"),
            "is_anonymous": F.col("user_id").isNull(),
            "view_duration": F.col("duration_sec"),
            "date_id": date_key("viewed_at"),
            "month_id": month_key("viewed_at"),
        }
    )


def reader_columns() -> dict[str, Column]:
    """Return the view fact's reader columns, defaulting to the unknown member when a lookup has no match."""
    return {
        "user_id": F.expr(f"if(user_sk <> {UNKNOWN_KEY}, user_id, {UNKNOWN_KEY})"),
        "department_id": F.expr(
            f"if(department_sk <> {UNKNOWN_KEY}, department_id, {UNKNOWN_KEY})"
        ),
        "user_sk": fill_null("user_sk", UNKNOWN_KEY),
        "department_sk": fill_null("department_sk", UNKNOWN_KEY),
        "security_level": fill_null("actor_level", 0).cast("smallint"),
    }


def get_stored_articles(release: Release) -> DataFrame:
    """Return every article ever exported, with its most recently merged source columns and ``article_sk``."""
    return release.read(model.DIM_ARTICLE).join(
        release.read(model.ARTICLE_DETAILS), "article_id"
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. When the other side is no larger, broadcasting through the driver gains nothing."""
    return df.hint("merge")


def _with_word_count(articles: DataFrame) -> DataFrame:
    return articles.withColumn("article_word_count", word_count("content_text"))


def _select_event_lookup_columns(articles: DataFrame) -> DataFrame:
    return articles.select(
        "article_id",
        "article_sk",
        "created_at",
        "category_id",
        "tag_id",
        F.col("security_level").alias("required_level"),
        "article_word_count",
    )


def _with_event_columns(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.withColumns(
        {
            "action_key": normalize_text_key("action_name"),
            "date_id": date_key("acted_at"),
            "month_id": month_key("acted_at"),
            "process_time": elapsed_seconds("created_at", "acted_at"),
            "is_escalated": escalation_flag("actor_level", "required_level"),
        }
    )


class LogMatcher:
    """Join any subset of a log to the master tables and validate the resulting rows.

    No warehouse is required: natural keys are used in place of surrogate keys, which is sufficient for
    data quality checks and for reports on fresh exports.
    """

    def __init__(self, source: Source):
        self.source = source

    def match_events(self, log_df: DataFrame) -> DataFrame:
        """Left join a workflow log to the article and user lookup tables."""
        return self.with_users(
            lookup_join(log_df, self._event_articles, "article_id", "left"),
            "log_id",
            "acted_at",
        )

    def match_reads(self, log_df: DataFrame) -> DataFrame:
        """Left join a view log to the article lookup table to add ``article_sk``."""
        return lookup_join(log_df, self._read_articles, "article_id", "left")

    def with_users(self, df: DataFrame, id_col: str, timestamp_col: str) -> DataFrame:
        """Add ``is_staff``, ``actor_level``, ``department_id`` and both surrogate keys; all null if unmatched.

        This implementation has a single record per user, so ``timestamp_col`` is unused.
        """
        return lookup_join(df, self._users, "user_id", "left", spread_by=id_col)

    def events(self, log_df: DataFrame) -> DataFrame:
        """Return the valid, deduplicated events in ``log_df`` with the workflow fact's measures."""
        return self._measured_events(log_df.distinct())

    def _measured_events(self, log_df: DataFrame) -> DataFrame:
        return self._keyed(
            _with_event_columns(self.loadable(model.EVENT_FEED, log_df)),
            model.DIM_ACTION,
        )

    def loadable(self, feed: model.FactFeed, log_df: DataFrame) -> DataFrame:
        """Return the enriched rows of ``log_df`` that pass the feed's validation rules."""
        enriched_df, rules = self._matched(feed, log_df)
        return enriched_df.where(passes_all_rules(rules))

    def refused(self, feed: model.FactFeed, log_df: DataFrame) -> DataFrame:
        """Return the deduplicated rows of ``log_df`` that fail validation, with a rejection reason."""
        df_and_rules = (
            self._matched(feed, log_df)
            if feed is model.EVENT_FEED
            else (self._screen_reads(log_df), read_fact_rules())
        )
        return (
            get_rejected_rows(*df_and_rules)
            .select(*log_df.columns, "reason")
            .distinct()
        )

    def _screen_reads(self, log_df: DataFrame) -> DataFrame:
        """Return every row of a view log with an ``article_sk`` that is null for unknown articles."""
        return self.match_reads(log_df)

    def _matched(
        self, feed: model.FactFeed, log_df: DataFrame
    ) -> tuple[DataFrame, Rules]:
        if feed is model.EVENT_FEED:
            return self.match_events(log_df), event_rules()
        return self.match_reads(log_df), read_fact_rules()

    @cached_property
    def _event_articles(self) -> DataFrame:
        return _select_event_lookup_columns(
            self._keyed(_with_word_count(self.source[ARTICLES]), model.DIM_ARTICLE)
        )

    @cached_property
    def _read_articles(self) -> DataFrame:
        return self._keyed(
            self.source[ARTICLES].select("article_id"), model.DIM_ARTICLE
        )

    @cached_property
    def _users(self) -> DataFrame:
        staff = with_clearance(
            self.source, self.source[STAFF_USERS], "left"
        ).selectExpr(
            "user_id",
            "true AS is_staff",
            "security_level AS actor_level",
            "department_id",
        )
        departments = self._keyed(
            self.source[DEPARTMENTS].select("department_id"), model.DIM_DEPARTMENT
        )
        return lookup_join(
            self._keyed(staff, model.DIM_USER), departments, "department_id", "left"
        )

    def _keyed(self, df: DataFrame, dimension: Table) -> DataFrame:
        surrogate_key, natural_key = model.get_dimension_keys(dimension)
        return df.withColumn(surrogate_key, F.col(natural_key))


class FactLoader(LogMatcher):
    """Build complete fact rows from the current state of the stored ``dimensions``.

    A row's clearance is read from the dimension version it references, so the two are always consistent. The
    lookup tables are materialized once, concurrently; otherwise Spark would have to shuffle the log before it
    could detect that they are small.
    """

    def __init__(self, source: Source, dimensions: Release, run_no: int = 0):
        super().__init__(source)
        self.dimensions, self.run_no = dimensions, run_no

    def fact_rows(
        self, feed: model.FactFeed, log_df: DataFrame, is_distinct: bool = False
    ) -> DataFrame:
        """Convert the valid, deduplicated rows of ``log_df`` to rows of the feed's fact table.

        Set ``is_distinct`` to skip the deduplication shuffle when the log is known to have no duplicates.
        """
        if not is_distinct:
            log_df = log_df.distinct()
        if feed is model.EVENT_FEED:
            run_concurrently(
                self.source.spark, [lambda: self._event_articles, lambda: self._users]
            )
            return self._measured_events(log_df).withColumn(
                "run_no", F.lit(self.run_no)
            )
        run_concurrently(
            self.source.spark, [lambda: self._read_articles, lambda: self._users]
        )
        return self.with_readers(with_read_columns(self.loadable(feed, log_df)))

    def with_readers(self, views: DataFrame) -> DataFrame:
        """Add :func:`reader_columns` to ``views``, whose ``user_id`` must be the original logged value."""
        return self.with_users(views, "view_id", "viewed_at").withColumns(
            reader_columns()
        )

    def _screen_reads(self, log_df: DataFrame) -> DataFrame:
        missing_keys = find_missing_keys(
            log_df, self._read_articles, "article_id"
        ).withColumn("is_unknown", F.lit(True))
        flagged_df = skew_safe_lookup(
            log_df, missing_keys, "article_id", spread_by="view_id"
        )
        return flagged_df.withColumn(
            "article_sk", F.when(F.isnull("is_unknown"), F.col("article_id"))
        )

    @cached_property
    def _event_articles(self) -> DataFrame:
        word_counts = _with_word_count(self.dimensions.read(model.DIM_ARTICLE))
        articles = _select_event_lookup_columns(
            word_counts.join(self.dimensions.read(model.ARTICLE_DETAILS), "article_id")
        )
        for dimension in (model.DIM_CATEGORY, model.DIM_TAG):
            surrogate_key, natural_key = model.get_dimension_keys(dimension)
            key_if_matched = F.when(
                F.col(surrogate_key).isNotNull(), F.col(natural_key)
            )
            articles = self._keyed(articles, dimension).withColumn(
                natural_key, key_if_matched
            )
        return materialized(articles)

    @cached_property
    def _read_articles(self) -> DataFrame:
        article_keys = self.dimensions.read(model.DIM_ARTICLE).select(
            "article_id", "article_sk"
        )
        ids_with_details = _disable_broadcast(
            self.dimensions.read(model.ARTICLE_DETAILS).select("article_id")
        )
        return materialized(article_keys.join(ids_with_details, "article_id"))

    @cached_property
    def _users(self) -> DataFrame:
        stored_users = self.dimensions.read(model.USER_RECORDS).select(
            "user_id", "department_id"
        )
        source_users = self.source[STAFF_USERS].select(*stored_users.columns)
        users_without_role = source_users.join(
            _disable_broadcast(stored_users), "user_id", "left_anti"
        )
        staff = stored_users.unionByName(users_without_role).withColumn(
            "is_staff", F.lit(True)
        )
        current_versions = get_current_rows(self.dimensions.read(model.DIM_USER))
        clearances = current_versions.selectExpr(
            "user_id", "user_sk", "security_level AS actor_level"
        )
        staff_with_clearance = staff.join(
            _disable_broadcast(clearances), "user_id", "left"
        )
        return materialized(self._keyed(staff_with_clearance, model.DIM_DEPARTMENT))

    def _keyed(self, df: DataFrame, dimension: Table) -> DataFrame:
        surrogate_key, natural_key = model.get_dimension_keys(dimension)
        dim_df = self.dimensions.read(dimension)
        key_lookup = (
            get_current_rows(dim_df) if dimension in model.HISTORIES else dim_df
        ).select(surrogate_key, natural_key)
        return lookup_join(df, key_lookup, natural_key, "left")
