"""The star schema interface for reports, backed by a published warehouse or derived from the exports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key, month_key, is_in_date_range
from starhouse.functions.measures import sum_aggregates
from starhouse.operators.joins import lookup_join, find_missing_keys
from starhouse.operators.skew import skew_safe_lookup, salted_lookup
from starhouse.plans import model
from starhouse.plans.dimensions import members
from starhouse.plans.facts import (
    LogMatcher,
    in_calendar,
    get_stored_articles,
    with_read_columns,
)
from starhouse.session import estimate_task_count
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table
from starhouse.sources.store import Release, Store
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, VIEW_LOG


def _aggregate_reads(reads: DataFrame, *group_cols: str) -> DataFrame:
    return reads.groupBy(*group_cols).agg(
        F.count("*").alias("total_views"),
        F.sum("view_duration").alias("total_duration"),
    )


class StarSchema(ABC):
    """Access to the facts and dimensions, with ``source`` for tables outside the dimensional model."""

    def __init__(self, source: Source):
        self.source = source

    @abstractmethod
    def dimension(self, table: Table) -> DataFrame:
        """Return a dimension, which joins to the facts on its surrogate key."""

    @abstractmethod
    def articles(self) -> DataFrame:
        """Return every article that the facts can reference, with the source table's columns."""

    @abstractmethod
    def rough(self, feed: model.FactFeed) -> DataFrame:
        """Return a cheap approximation of a fact, for estimating its distribution over keys and time."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the workflow fact."""

    @abstractmethod
    def reads(self, *columns: str) -> DataFrame:
        """Return the given columns of the read fact. Columns that need a reader lookup are not supported."""

    @abstractmethod
    def daily_reads(self, first_day: date, last_day: date) -> DataFrame:
        """Return ``total_views`` and ``total_duration`` per ``date_id``. The inclusive date range limits the scan."""

    def unchecked_reads(self, *columns: str) -> DataFrame:
        """Like :meth:`reads`, but may include reads of unknown articles.

        Intended for reports that join to the articles anyway. That join drops such reads, often after
        an aggregation has greatly reduced the row count.
        """
        return self.reads(*columns)

    @cached_property
    def read_tasks(self) -> int:
        """The task count for a stage that processes up to one row per read."""
        return estimate_task_count(self.rough(model.READ_FEED))

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition data that scales with the read fact, ahead of an aggregation, window or join on ``keys``."""
        return df.repartition(self.read_tasks, *keys)

    def article_views(self, *columns: str) -> DataFrame:
        """Return ``total_views`` grouped by ``article_id`` and the given columns. May include unknown articles."""
        group_cols = ["article_id", *columns]
        return (
            self.unchecked_reads(*group_cols)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("total_views"))
        )

    def with_article(self, df: DataFrame, *attributes: Column | str) -> DataFrame:
        """Inner join to the articles on ``article_id``, adding attributes given as columns or SQL expressions."""
        return lookup_join(df, self._article_attributes(attributes), "article_id")

    def reads_with_article(
        self, reads: DataFrame, *attributes: Column | str
    ) -> DataFrame:
        """Like :meth:`with_article`, for unaggregated reads. Popular articles are salted by ``view_id`` to avoid skew."""
        articles = self._article_attributes(attributes)
        return salted_lookup(
            reads,
            articles,
            "article_id",
            spread_by="view_id",
            like=self.rough(model.READ_FEED),
        )

    def _article_attributes(self, attributes: tuple[Column | str, ...]) -> DataFrame:
        columns = [
            F.expr(attribute) if isinstance(attribute, str) else attribute
            for attribute in attributes
        ]
        return self.articles().select("article_id", *columns)


class PublishedStarSchema(StarSchema):
    """A star schema backed by stored tables, with cleaning and lookups already applied at load time."""

    def __init__(self, source: Source, release: Release):
        super().__init__(source)
        self.release = release

    def _stored(self, table: Table) -> DataFrame:
        return self.release.require(table).read(table)

    def dimension(self, table: Table) -> DataFrame:
        return self._stored(table)

    def articles(self) -> DataFrame:
        return get_stored_articles(
            self.release.require(model.DIM_ARTICLE, model.ARTICLE_DETAILS)
        ).select(*ARTICLES.columns)

    def rough(self, feed: model.FactFeed) -> DataFrame:
        return self._stored(feed.fact)

    def events(self) -> DataFrame:
        return self._stored(model.FACT_AUDIT_LOG)

    def reads(self, *columns: str) -> DataFrame:
        return self._stored(model.FACT_ARTICLE_VIEW).select(*columns)

    def daily_reads(self, first_day: date, last_day: date) -> DataFrame:
        start, end = F.lit(first_day), F.lit(last_day)
        partition_filter = F.col("month_id").between(month_key(start), month_key(end))
        date_filter = F.col("date_id").between(date_key(start), date_key(end))
        return _aggregate_reads(
            self._stored(model.FACT_ARTICLE_VIEW).where(partition_filter & date_filter),
            "date_id",
        )


class DerivedStarSchema(StarSchema):
    """Views over the exports that mirror an initial load, using natural keys as surrogate keys."""

    def dimension(self, table: Table) -> DataFrame:
        df = members(self.source, table)
        if table is model.DIM_DATE:
            return df
        surrogate_key, natural_key = model.get_dimension_keys(table)
        return df.withColumn(surrogate_key, F.col(natural_key))

    def articles(self) -> DataFrame:
        return self.source[ARTICLES]

    def rough(self, feed: model.FactFeed) -> DataFrame:
        return (
            with_read_columns(self.source[VIEW_LOG])
            if feed is model.READ_FEED
            else self.source[feed.log]
        )

    def events(self) -> DataFrame:
        log = self.source[AUDIT_LOG].drop("export_date")
        return LogMatcher(self.source).events(
            log.repartition(estimate_task_count(log), "log_id")
        )

    def reads(self, *columns: str) -> DataFrame:
        log = self.source[VIEW_LOG].where("article_id IS NOT NULL")
        missing_keys = find_missing_keys(log, self.articles(), "article_id").withColumn(
            "is_unknown", F.lit(True)
        )
        flagged = skew_safe_lookup(log, missing_keys, "article_id", spread_by="view_id")
        return self._each_once(flagged.where("is_unknown IS NULL"), columns)

    def daily_reads(self, first_day: date, last_day: date) -> DataFrame:
        log = self.source[VIEW_LOG].where(
            is_in_date_range("viewed_at", first_day, last_day)
        )
        article_totals = _aggregate_reads(
            self._each_once(log, ("article_id", "date_id", "view_duration")),
            "article_id",
            "date_id",
        )
        return (
            self.with_article(article_totals)
            .groupBy("date_id")
            .agg(*sum_aggregates("total_views", "total_duration"))
        )

    def unchecked_reads(self, *columns: str) -> DataFrame:
        return self._each_once(self.source[VIEW_LOG], columns)

    def _each_once(self, log: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        reads = with_read_columns(log.where(in_calendar("viewed_at"))).withColumn(
            "article_sk", F.col("article_id")
        )
        return (
            self.dealt(reads.select(*dict.fromkeys(("view_id", *columns))), "view_id")
            .distinct()
            .select(*columns)
        )


def open_star_schema(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> StarSchema:
    """Open the published star schema in ``warehouse_dir`` if given, otherwise derive one from the exports."""
    source = Source(spark, source_dir)
    return (
        PublishedStarSchema(source, Store(spark, warehouse_dir).latest())
        if warehouse_dir
        else DerivedStarSchema(source)
    )


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run Spark SQL against a published warehouse, registering its nine tables as temp views of the same names.

    String columns use a collation that ignores case and trailing spaces when comparing, grouping and sorting, as the
    reports do. To match the reports' integer averages, use ``sum(x) div count(x)``.
    """
    release = Store(spark, warehouse_dir).latest()
    for table in model.WAREHOUSE_TABLES:
        if table in release:
            string_columns = [
                field.name for field in table.fields if field.type == "string"
            ]
            view = release.read(table).withColumns(
                {name: F.collate(name, "UNICODE_CI_RTRIM") for name in string_columns}
            )
            view.createOrReplaceTempView(table.name)
        else:
            spark.catalog.dropTempView(table.name)
    return spark.sql(statement)
