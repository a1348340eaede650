"""Jobs that merge change feeds into slowly changing dimensions (SCDs).

Each job is idempotent. It runs an initial load if its dimension does not exist, preserves the
surrogate keys referenced by facts, and quarantines invalid changes.
Feeds are cumulative, so a late-arriving change cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.operators.constraints import (
    IntegrityError,
    Rules,
    passes_all_rules,
    get_rejected_rows,
    required,
    is_within_bounds,
)
from starhouse.operators.history import get_current_rows, upsert_members
from starhouse.operators.keys import UNKNOWN_KEY, get_next_surrogate_key
from starhouse.operators.rows import (
    get_latest_rows,
    create_literal_df,
    union_all,
    with_constants,
)
from starhouse.plans import model
from starhouse.plans.actions import ACTION_LEVELS
from starhouse.plans.dimensions import (
    add_new_actions,
    add_new_members,
    get_history_start,
    upsert_latest_records,
    build_unknown_member,
    with_clearance,
)
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources import tables
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table
from starhouse.sources.store import Draft, Release, Store

REJECTED_CHANGES = {
    model.DIM_ARTICLE: tables.CATALOG_CHANGES.quarantine("RejectedArticleEdits"),
    model.DIM_CATEGORY: tables.CATALOG_CHANGES.quarantine("RejectedCategoryEdits"),
    model.DIM_TAG: tables.CATALOG_CHANGES.quarantine("RejectedTagEdits"),
    model.DIM_DEPARTMENT: tables.CATALOG_CHANGES.quarantine(
        "RejectedDepartmentChanges"
    ),
    model.DIM_USER: tables.USER_CHANGES.quarantine("RejectedUserChanges"),
}

# Audit column values for versions created by comparing a full extract with the dimension.
EXTRACT_VERSION_METADATA = {
    "created_by": "ETL_Extract_Merge",
    "change_reason": "Full extract",
}


def _prepare_base_release(
    store: Store,
    source: Source,
    dimensions: Sequence[Table],
    load_time: datetime | None,
) -> Release:
    """Commit any source members missing from the dimensions and return the latest release."""
    latest_release = store.latest()
    draft = store.draft()
    add_new_members(draft, source, dimensions, load_time)
    return latest_release if draft.folders == latest_release.folders else draft.commit()


def read_change_feed(source: Source, dimension: Table) -> DataFrame:
    """Read a dimension's change feed and add columns that map its values to the dimension's schema."""
    if dimension is model.DIM_USER:
        feed = with_clearance(source, source[tables.USER_CHANGES], "left")
    else:
        _, natural_key, label_col = dimension.columns[:3]
        feed = (
            source[tables.CATALOG_CHANGES]
            .where(F.col(natural_key).isNotNull())
            .withColumn(label_col, F.col("new_name"))
        )
    return feed.withColumn("created_by", F.col("changed_by"))


def change_rules(dimension: Table, changes_after: datetime | None = None) -> Rules:
    """Return the validation rules for changes. Type 2 changes must be dated after ``changes_after``, if given."""
    if dimension is model.DIM_USER:
        rules = {"unknown_role": F.col("security_level").isNotNull()}
    elif dimension is model.DIM_ARTICLE:
        rules = required(dimension.columns[2:]) | {
            f"out_of_range_{name}": is_within_bounds(
                F.col(name), tables.ARTICLES.field(name).bounds
            )
            for name in ("status_code", "security_level")
        }
    else:
        rules = required(["new_name", "security_level"])
    if changes_after and dimension in model.HISTORIES:
        rules["backdated"] = F.col("changed_at") > timestamp_ntz_lit(changes_after)
    return rules


def _apply_type1_changes(draft: Draft, source: Source, dimension: Table) -> None:
    """Upsert the latest valid change for each member and quarantine invalid changes."""
    surrogate_key, natural_key = model.get_dimension_keys(dimension)
    feed = read_change_feed(source, dimension)
    rules = change_rules(dimension)
    order_cols = ["changed_at", "change_id"]
    valid_changes = feed.where(passes_all_rules(rules)).select(
        *dimension.columns[1:], *order_cols
    )
    latest_changes = materialized(
        get_latest_rows(valid_changes, [natural_key], order_cols).drop(*order_cols)
    )
    draft.replace_all(
        {
            dimension: upsert_members(
                draft.read(dimension), latest_changes, natural_key, surrogate_key
            ),
            REJECTED_CHANGES[dimension]: get_rejected_rows(feed, rules).distinct(),
        }
    )


def replace_history(draft: Draft, dimension: Table, versions: DataFrame) -> None:
    """Overwrite a Type 2 dimension and raise unless each member's versions form a contiguous timeline."""
    draft.replace(dimension, versions)
    if violation := model.HISTORIES[dimension].faults(draft.read(dimension)).first():
        raise IntegrityError(
            f"{dimension.name} has a broken history, for example at {violation.asDict()}."
        )


def _changes_to_versions(changes: DataFrame, dimension: Table) -> DataFrame:
    scd = model.HISTORIES[dimension]
    metadata_exprs = [
        "changed_at AS valid_from",
        "created_by",
        "change_reason",
        "change_id",
    ]
    return changes.selectExpr(scd.key, *scd.tracked, *metadata_exprs)


def _record_changes(draft: Draft, dimension: Table, usable: DataFrame) -> None:
    if dimension is model.DIM_USER:
        upsert_latest_records(draft, model.USER_RECORDS, usable)


def _apply_type2_changes(draft: Draft, source: Source, dimension: Table) -> None:
    """Merge a change feed into a Type 2 dimension and quarantine invalid or backdated changes."""
    scd = model.HISTORIES[dimension]
    dim_df = draft.read(dimension)
    feed = read_change_feed(source, dimension)
    rules = change_rules(dimension, get_history_start(draft, dimension))
    valid_changes = feed.where(passes_all_rules(rules))
    changes = _changes_to_versions(valid_changes, dimension)

    def merge_versions() -> None:
        replace_history(
            draft, dimension, scd.merge_changes(dim_df, changes, "change_id")
        )

    def update_quarantine() -> None:
        backdated_changes = feed.join(
            scd.backdated(dim_df, changes, "change_id"), "change_id", "left_semi"
        )
        rejected_changes = get_rejected_rows(feed, rules).unionByName(
            backdated_changes.withColumn("reason", F.lit("backdated"))
        )
        draft.replace(REJECTED_CHANGES[dimension], rejected_changes.distinct())

    run_concurrently(
        draft.spark,
        [
            merge_versions,
            update_quarantine,
            partial(_record_changes, draft, dimension, valid_changes),
        ],
    )


def merge_late_changes(draft: Draft, source: Source, keep_stored: bool = True) -> None:
    """Insert all valid user and department changes into history by effective time, including late arrivals.

    If ``keep_stored`` is false, versions that no longer differ from their predecessor are dropped, and the caller
    must re-key the facts that reference them.
    """

    def splice_history(dimension: Table, usable: DataFrame) -> None:
        scd = model.HISTORIES[dimension]
        changes = _changes_to_versions(usable, dimension)
        replace_history(
            draft,
            dimension,
            scd.splice(draft.read(dimension), changes, "change_id", keep_stored),
        )

    steps = []
    for dimension in model.HISTORIES:
        feed = read_change_feed(source, dimension)
        rules = change_rules(dimension, get_history_start(draft, dimension))
        valid_changes = feed.where(passes_all_rules(rules))
        rejected_changes = get_rejected_rows(feed, rules).distinct()
        steps += [
            partial(splice_history, dimension, valid_changes),
            partial(_record_changes, draft, dimension, valid_changes),
            partial(draft.replace, REJECTED_CHANGES[dimension], rejected_changes),
        ]
    run_concurrently(draft.spark, steps)


def merge_user_changes(draft: Draft, feed: DataFrame) -> None:
    """Merge a batch of the user change feed so that each user's current version reflects their latest change.

    Versions take effect at their change time. If a user's latest change is dated at or before the start of the
    current version, it takes effect at its arrival time instead.
    """
    dim_df = draft.read(model.DIM_USER)
    valid_changes = feed.where(passes_all_rules(change_rules(model.DIM_USER)))
    latest_records = upsert_latest_records(
        draft, model.USER_RECORDS, valid_changes
    ).join(valid_changes.select("user_id").distinct(), "user_id")
    version_starts = get_current_rows(dim_df).selectExpr(
        "user_id", "valid_from AS since"
    )
    arrival_time_sql = (
        "greatest(CAST(export_date AS timestamp_ntz), since + INTERVAL 1 MICROSECOND)"
    )
    effective_time = F.expr(f"if(changed_at <= since, {arrival_time_sql}, changed_at)")
    adjusted_records = latest_records.join(
        version_starts, "user_id", "left"
    ).withColumn("changed_at", effective_time)
    in_range_changes = valid_changes.where(
        F.col("changed_at")
        > timestamp_ntz_lit(get_history_start(draft, model.DIM_USER))
    )
    changes = materialized(
        union_all(
            _changes_to_versions(df, model.DIM_USER)
            for df in (in_range_changes, adjusted_records)
        )
    )
    replace_history(
        draft,
        model.DIM_USER,
        model.USER_HISTORY.merge_changes(dim_df, changes, "change_id"),
    )


def _merge_user_extract(
    draft: Draft, source: Source, extract: DataFrame, load_time: datetime
) -> None:
    """Create a new version for each user whose row in a full extract differs from their current version."""
    change_metadata = {
        **EXTRACT_VERSION_METADATA,
        "changed_at": load_time,
        "change_id": 0,
    }
    snapshot = with_constants(with_clearance(source, extract), change_metadata)
    versions = model.USER_HISTORY.merge_snapshot(
        draft.read(model.DIM_USER), snapshot, load_time
    )
    replace_history(draft, model.DIM_USER, versions)
    upsert_latest_records(draft, model.USER_RECORDS, snapshot)


def _read_known_members(release: Release, dimension: Table) -> DataFrame:
    return release.read(dimension).where(F.col(dimension.key[0]) != UNKNOWN_KEY)


@leaves_no_rows
def scd0_action_insert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert newly logged actions into the action dimension without updating existing members (SCD Type 0).

    A new dimension is seeded with the standard actions. ``is_new`` flags the logged actions this run inserted.
    """
    store = Store(spark, warehouse_dir)
    draft = store.draft()
    if model.DIM_ACTION not in draft:
        standard_actions = [
            {
                "action_sk": action_sk,
                "action_key": action.lower(),
                "action": action,
                "security_level": level,
            }
            for action_sk, (action, level) in enumerate(ACTION_LEVELS.items(), start=1)
        ]
        draft.replace(
            model.DIM_ACTION,
            create_literal_df(spark, model.DIM_ACTION, standard_actions),
        )
    existing_actions = draft.read(model.DIM_ACTION)
    new_actions = add_new_actions(
        draft, Source(spark, source_dir, strict=True)[tables.AUDIT_LOG]
    )
    draft.commit()
    return existing_actions.withColumn("is_new", F.lit(False)).unionByName(
        new_actions.withColumn("is_new", F.lit(True))
    )


@leaves_no_rows
def scd1_article_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert articles using their latest complete and valid change (SCD Type 1).

    Returns the dimension with each article's ``previous_sk`` and its ``outcome``: inserted, updated
    or unchanged.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    base_df = _prepare_base_release(store, source, [model.DIM_ARTICLE], None).read(
        model.DIM_ARTICLE
    )
    attribute_cols = model.DIM_ARTICLE.columns[2:]
    draft = store.draft()
    _apply_type1_changes(draft, source, model.DIM_ARTICLE)
    merged_df = draft.commit().read(model.DIM_ARTICLE)

    row_hash = F.xxhash64(
        *attribute_cols
    )  # Compare hashes to avoid shuffling the previous article text
    previous_df = base_df.select(
        "article_id",
        F.col("article_sk").alias("previous_sk"),
        row_hash.alias("previous_digest"),
    )
    compared_df = merged_df.join(previous_df, "article_id", "left").withColumn(
        "altered", row_hash != F.col("previous_digest")
    )
    return compared_df.selectExpr(
        "article_sk",
        "previous_sk",
        "article_id",
        *attribute_cols,
        "CASE WHEN previous_sk IS NULL THEN 'inserted' WHEN altered THEN 'updated' ELSE 'unchanged' END AS outcome",
    )


@leaves_no_rows
def scd1_category_tag_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert categories and tags with their latest name and security level (SCD Type 1)."""
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    dimensions = [model.DIM_CATEGORY, model.DIM_TAG]
    base_release = _prepare_base_release(store, source, dimensions, None)
    draft = store.draft()

    def merge_dimension(dimension: Table) -> DataFrame:
        surrogate_key, natural_key, label_col = dimension.columns[:3]
        _apply_type1_changes(draft, source, dimension)
        return draft.read(dimension).selectExpr(
            f"'{label_col}' AS dimension_name",
            f"{natural_key} AS member_id",
            f"{surrogate_key} AS member_sk",
            f"{label_col} AS member_name",
            "security_level",
            f"{surrogate_key} >= {get_next_surrogate_key(base_release.read(dimension), surrogate_key)} AS is_new",
        )

    merged_dfs = run_concurrently(
        spark, [partial(merge_dimension, dimension) for dimension in dimensions]
    )
    draft.commit()
    return union_all(merged_dfs)


@leaves_no_rows
def scd2_user_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Track all changes to user names, email and clearance since the initial load (SCD Type 2)."""
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    _prepare_base_release(store, source, [model.DIM_USER], load_time)
    draft = store.draft()
    _apply_type2_changes(draft, source, model.DIM_USER)
    return _read_known_members(draft.commit(), model.DIM_USER)


@leaves_no_rows
def scd2_department_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Track all changes to department names and security levels since the initial load (SCD Type 2)."""
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    _prepare_base_release(store, source, [model.DIM_DEPARTMENT], load_time)
    draft = store.draft()
    _apply_type2_changes(draft, source, model.DIM_DEPARTMENT)
    return _read_known_members(draft.commit(), model.DIM_DEPARTMENT)


@leaves_no_rows
def scd2_user_snapshot_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    load_time: datetime,
    extract: DataFrame | None = None,
) -> DataFrame:
    """Track user history without a change feed by comparing a full extract with the dimension (SCD Type 2).

    ``extract`` defaults to the source's user table. New and changed users get a version effective from
    ``load_time``. Users who are missing from the extract or have an unknown role are left unchanged.
    """
    source = Source(spark, source_dir, strict=True)
    draft = Store(spark, warehouse_dir).draft()
    if model.DIM_USER not in draft:
        draft.replace(model.DIM_USER, build_unknown_member(spark, model.DIM_USER))
    _merge_user_extract(
        draft,
        source,
        source[tables.STAFF_USERS] if extract is None else extract,
        load_time,
    )
    return _read_known_members(draft.commit(), model.DIM_USER).drop(
        *EXTRACT_VERSION_METADATA
    )
