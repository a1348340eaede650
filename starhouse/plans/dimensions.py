"""Initial loads of the dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key, date_names, date_parts, utc_now
from starhouse.operators.constraints import IntegrityError, find_oversized_values
from starhouse.operators.history import get_new_members
from starhouse.operators.joins import lookup_join
from starhouse.operators.keys import with_surrogate_keys
from starhouse.operators.rows import (
    conform_to_schema,
    date_series,
    get_distinct_members,
    get_latest_rows,
    create_literal_df,
    union_all,
    with_constants,
    with_defaults,
)
from starhouse.plans import model
from starhouse.plans.actions import action_level
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources import tables
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store

logger = logging.getLogger(__name__)

# Data quality findings: values loaded untruncated despite exceeding their declared limits, and excluded members.
LOAD_FINDINGS = Table(
    "LoadFindings",
    parse_ddl_fields(
        "table_name string, column_name string, member string, finding string, measured int, allowed int"
    ),
    key_size=3,
)

_MASTER_TABLES = {
    model.DIM_CATEGORY: [tables.CATEGORIES],
    model.DIM_TAG: [tables.TOPIC_TAGS],
    model.DIM_ARTICLE: [tables.ARTICLES],
    model.DIM_USER: [tables.STAFF_USERS, tables.SECURITY_ROLES],
    model.DIM_DEPARTMENT: [tables.DEPARTMENTS],
}


def build_date_dimension(
    spark: SparkSession,
    start_date: date = model.CALENDAR_START,
    end_date: date = model.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per day."""
    days = date_series(spark, start_date, end_date).withColumns(
        {
            "date_id": date_key("date"),
            "week": F.weekofyear("date"),
            **date_parts("date"),
            **date_names("date"),
        }
    )
    return days.select(*model.DIM_DATE.columns)


def with_clearance(source: Source, users: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``security_level`` of each row's role. An inner join drops rows with an unknown role."""
    return lookup_join(
        users,
        source[tables.SECURITY_ROLES].select("role_id", "security_level"),
        "role_id",
        how,
    )


def build_action_members(log: DataFrame) -> DataFrame:
    """Return one row per action in a workflow log, deduplicated by normalized name."""
    actions = get_distinct_members(
        log.select(F.col("action_name").alias("action")), "action", "action_key"
    )
    return actions.withColumn("security_level", action_level("action_key"))


def members(source: Source, dimension: Table) -> DataFrame:
    """Extract the natural key and attributes of a dimension's members from the source."""
    match dimension:
        case model.DIM_DATE:
            return build_date_dimension(source.spark)
        case model.DIM_ACTION:
            return build_action_members(source[tables.AUDIT_LOG])
        case model.DIM_CATEGORY:
            return source[tables.CATEGORIES].withColumnRenamed(
                "category_name", "category"
            )
        case model.DIM_TAG:
            return source[tables.TOPIC_TAGS].withColumnRenamed("tag_name", "tag")
        case model.DIM_ARTICLE:
            return source[tables.ARTICLES].select(*dimension.columns[1:])
        case model.DIM_USER:
            return with_clearance(source, source[tables.STAFF_USERS]).drop(
                "department_id", "role_id"
            )
        case model.DIM_DEPARTMENT:
            return source[tables.DEPARTMENTS].withColumnRenamed(
                "department_name", "department"
            )
    raise ValueError(f"{dimension.name} is not a dimension.")


def build_unknown_member(spark: SparkSession, dimension: Table) -> DataFrame:
    """Build the placeholder row that facts reference when they have no matching dimension member."""
    row = model.UNKNOWN_MEMBERS[dimension]
    return with_defaults(
        create_literal_df(spark, dimension, [row]), dimension, row["valid_from"]
    )


def _to_initial_rows(
    keyed_df: DataFrame, dimension: Table, load_time: datetime
) -> DataFrame:
    df = (
        with_constants(keyed_df, model.INITIAL_VERSION_METADATA)
        if dimension in model.HISTORIES
        else keyed_df
    )
    return with_defaults(df, dimension, load_time)


def first_load(source: Source, dimension: Table, load_time: datetime) -> DataFrame:
    """Build all rows for a dimension's initial load, assigning surrogate keys in natural key order."""
    df = members(source, dimension)
    if dimension is model.DIM_DATE:
        return df
    if dimension is model.DIM_ACTION:
        df = materialized(
            df
        )  # Key assignment reads its input more than once, which would rescan the whole log
    surrogate_key, natural_key = model.get_dimension_keys(dimension)
    df = _to_initial_rows(
        with_surrogate_keys(df, surrogate_key, [natural_key]), dimension, load_time
    )
    return (
        df.unionByName(build_unknown_member(source.spark, dimension))
        if dimension in model.UNKNOWN_MEMBERS
        else df
    )


def collect_load_findings(source: Source, dimensions: Sequence[Table]) -> DataFrame:
    """Return findings for values that exceed their column limits and for users excluded due to an unknown role."""
    findings = []
    for dimension in dimensions:
        df = members(source, dimension)
        constrained = {
            field.name: field
            for field in map(dimension.field, df.columns)
            if field.width or field.bounds
        }
        oversized = find_oversized_values(
            df, df.columns[0], constrained
        ).withColumnRenamed("row_id", "member")
        findings.append(
            with_constants(
                oversized, {"table_name": dimension.name, "finding": "too_wide"}
            )
        )
    if model.DIM_USER in dimensions:
        users = with_clearance(
            source, source[tables.STAFF_USERS], "left_anti"
        ).withColumnRenamed("user_id", "member")
        finding = {
            "table_name": model.DIM_USER.name,
            "column_name": "security_level",
            "finding": "unknown_role",
        }
        findings.append(
            with_constants(users, {**finding, "measured": None, "allowed": None})
        )
    return union_all(conform_to_schema(df, LOAD_FINDINGS) for df in findings)


def report_findings(draft: Draft, source: Source, dimensions: Sequence[Table]) -> None:
    """Replace the stored findings for the given dimensions and log their counts."""
    in_dimensions = F.col("table_name").isin(
        [dimension.name for dimension in dimensions]
    )
    findings = (
        draft.read(LOAD_FINDINGS)
        .where(~in_dimensions)
        .unionByName(collect_load_findings(source, dimensions))
    )
    stored = (
        draft.replace(LOAD_FINDINGS, findings.hint("rebalance"))
        .rows()
        .where(in_dimensions)
    )
    for row in stored.groupBy("table_name", "column_name", "finding").count().collect():
        logger.warning("%s.%s: %s for %d members; see %s", *row, LOAD_FINDINGS.name)


def upsert_latest_records(draft: Draft, table: Table, df: DataFrame) -> DataFrame:
    """Upsert ``df`` into the table, keeping the latest record per key, and return the updated table.

    Change records take precedence over master rows. Between two master rows, the incoming one wins.
    """
    incoming = df.select(
        *[name for name in table.columns if name in df.columns],
        F.lit(True).alias("is_given"),
    )
    combined = draft.read(table).unionByName(incoming, allowMissingColumns=True)
    return draft.replace(
        table,
        get_latest_rows(combined, table.key, ["changed_at", "change_id", "is_given"]),
    ).rows()


def record_exports(draft: Draft, source: Source, dimension: Table) -> None:
    """Upsert the source's master rows into the dimension's companion table, if it has one."""
    if dimension is model.DIM_USER:
        users = with_clearance(source, source[tables.STAFF_USERS])
        upsert_latest_records(
            draft,
            model.USER_RECORDS,
            with_constants(users, model.INITIAL_VERSION_METADATA),
        )
    elif dimension is model.DIM_ARTICLE:
        exported = source[tables.ARTICLES].select(*model.ARTICLE_DETAILS.columns)
        purged = draft.read(model.ARTICLE_DETAILS).join(
            exported, "article_id", "left_anti"
        )
        draft.replace(model.ARTICLE_DETAILS, exported.unionByName(purged))


def record_initial_load_time(
    draft: Draft, dimensions: Sequence[Table], load_time: datetime
) -> None:
    for dimension in set(dimensions) & set(model.HISTORIES):
        draft.notes[f"{dimension.name}_start"] = load_time.isoformat()


def get_history_start(release: Release, dimension: Table) -> datetime:
    """Return an SCD Type 2 dimension's initial load time. Changes up to then are part of its initial versions."""
    return datetime.fromisoformat(
        release.notes.get(
            f"{dimension.name}_start", model.INITIAL_LOAD_TIME.isoformat()
        )
    )


def load_dimensions(
    draft: Draft, source: Source, dimensions: Sequence[Table], load_time: datetime
) -> None:
    """Overwrite the dimensions and their load findings.

    This reassigns surrogate keys, so it raises :class:`IntegrityError` if a stored fact references the dimensions.
    """
    for fact in model.FACTS:
        if fact in draft and set(dimensions) & set(model.get_fact_dimensions(fact)):
            raise IntegrityError(
                f"{fact.name} uses the stored keys. Merge the changes or rebuild the warehouse."
            )

    def load_dimension(dimension: Table) -> None:
        draft.replace(dimension, first_load(source, dimension, load_time))

    def reload_companion(dimension: Table) -> None:
        draft.folders.pop(model.COMPANION_TABLES[dimension].name, None)
        record_exports(draft, source, dimension)

    if dimensions:
        steps = [partial(load_dimension, dimension) for dimension in dimensions]
        steps += [
            partial(reload_companion, dimension)
            for dimension in dimensions
            if dimension in model.COMPANION_TABLES
        ]
        run_concurrently(
            source.spark, [*steps, partial(report_findings, draft, source, dimensions)]
        )
        record_initial_load_time(draft, dimensions, load_time)


def add_new_members(
    draft: Draft,
    source: Source,
    dimensions: Sequence[Table],
    load_time: datetime | None,
) -> None:
    """Create any missing dimensions and append new members from their master tables.

    New members are valid from ``load_time``, which defaults to the current time for an existing dimension and to
    the time of the first export for an initial load. Existing members are not updated, and a master table is not
    read again unless its fingerprint has changed.
    """
    valid_from = load_time or utc_now()
    for dimension in dimensions:
        if dimension in _MASTER_TABLES:
            metadata_key = f"{dimension.name}_delivery"
            fingerprint = source.fingerprint(_MASTER_TABLES[dimension])
            if dimension in draft and draft.notes.get(metadata_key) != fingerprint:
                surrogate_key, natural_key = model.get_dimension_keys(dimension)
                new_df = get_new_members(
                    draft.read(dimension),
                    members(source, dimension),
                    natural_key,
                    surrogate_key,
                )
                draft.append(dimension, _to_initial_rows(new_df, dimension, valid_from))
                record_exports(draft, source, dimension)
            elif (
                dimension in draft
                and model.COMPANION_TABLES.get(dimension, dimension) not in draft
            ):
                record_exports(draft, source, dimension)
            draft.notes[metadata_key] = fingerprint
    missing = [dimension for dimension in dimensions if dimension not in draft]
    load_dimensions(draft, source, missing, load_time or model.INITIAL_LOAD_TIME)


def add_new_actions(draft: Draft, log: DataFrame) -> DataFrame:
    """Append the actions in ``log`` that are missing from the action dimension, and return the new members."""
    new_df = get_new_members(
        draft.read(model.DIM_ACTION),
        materialized(build_action_members(log)),
        "action_key",
        "action_sk",
    )
    return draft.append(model.DIM_ACTION, new_df).rows()


@leaves_no_rows
def _reload_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: Table,
    load_time: datetime,
) -> DataFrame:
    draft = Store(spark, warehouse_dir).draft()
    load_dimensions(
        draft, Source(spark, source_dir, strict=True), [dimension], load_time
    )
    return draft.commit().read(dimension)


def dim_action(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the action dimension: every action in the workflow log, with its required clearance level."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_ACTION, model.INITIAL_LOAD_TIME
    )


def dim_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the category dimension. Categories are not deduplicated by name."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_CATEGORY, model.INITIAL_LOAD_TIME
    )


def dim_tag(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the tag dimension. Tags are not deduplicated by name."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_TAG, model.INITIAL_LOAD_TIME
    )


def dim_article(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the article dimension, including each article's full text."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_ARTICLE, model.INITIAL_LOAD_TIME
    )


def dim_user(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Load the user dimension: one current version per user with a known role, plus the unknown member."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_USER, load_time
    )


def dim_department(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Load the department dimension: one current version per department, plus the unknown member."""
    return _reload_dimension(
        spark, source_dir, warehouse_dir, model.DIM_DEPARTMENT, load_time
    )
