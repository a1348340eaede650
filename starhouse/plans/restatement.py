"""Restatement of dimension history and dependent facts after late-arriving changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.measures import escalation_flag
from starhouse.functions.text import normalize_text_key
from starhouse.operators.joins import lookup_join
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.operators.rows import create_empty_df, union_all
from starhouse.plans import model
from starhouse.plans.build import verify_warehouse
from starhouse.plans.incremental import append_new_rows
from starhouse.plans.merges import merge_late_changes
from starhouse.plans.point_in_time import PointInTimeLoader
from starhouse.plans.star import PublishedStarSchema
from starhouse.reports.workflow.summary import WORKFLOW_SUMMARY, summarize_workflow
from starhouse.session import run_concurrently, leaves_no_rows, materialized
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store

RESTATED_ROWS = Table(
    "RestatedRows",
    parse_ddl_fields(
        "fact_name string, event_id bigint, old_level smallint, new_level smallint, old_department_id bigint,"
        "new_department_id bigint, old_department_key string, new_department_key string"
    ),
    key_size=2,
)

_KEY_COLUMNS = ("user_id", "user_sk", "department_id", "department_sk")


def _get_department_keys(release: Release) -> DataFrame:
    versions = release.read(model.DIM_DEPARTMENT).where(
        F.col("department_sk") != UNKNOWN_KEY
    )
    return versions.select("department_sk", normalize_text_key("department"))


def _read_fact_with_rename_flag(draft: Draft, fact: Table) -> DataFrame:
    """Read a fact, flagging rows whose department version was ``renamed`` by a late change with the same timestamp."""
    current_keys, previous_keys = (
        _get_department_keys(release) for release in (draft, draft.store.latest())
    )
    renamed = materialized(
        current_keys.subtract(previous_keys).selectExpr(
            "department_sk", "true AS renamed"
        )
    )
    return lookup_join(draft.read(fact), renamed, "department_sk", "left")


def _find_event_corrections(draft: Draft, loader: PointInTimeLoader) -> DataFrame:
    """Return the ``old`` and ``new`` values of workflow events that no longer match the dimension history."""
    tracked_values = F.struct(*_KEY_COLUMNS, "actor_level")
    columns = ["log_id", "month_id", "acted_at", "user_id", "article_sk", "renamed"]
    stored = _read_fact_with_rename_flag(draft, model.FACT_AUDIT_LOG).select(
        *columns, tracked_values.alias("old")
    )
    changed = loader.with_users(stored, "log_id", "acted_at").where(
        (F.col("old") != tracked_values) | F.col("renamed")
    )
    required_levels = draft.read(model.DIM_ARTICLE).selectExpr(
        "article_sk", "security_level AS required_level"
    )
    is_escalated = F.when(
        F.col("actor_level") != F.col("old.actor_level"),
        escalation_flag("actor_level", "required_level"),
    )
    new_values = tracked_values.withField("is_escalated", is_escalated).alias("new")
    return lookup_join(changed, required_levels, "article_sk").select(
        "log_id", "month_id", "old", new_values
    )


def _find_read_corrections(draft: Draft, loader: PointInTimeLoader) -> DataFrame:
    """Return the ``old`` and ``new`` values of reads that no longer match the dimension history."""
    tracked_values = F.struct(*_KEY_COLUMNS, "security_level")
    signed_in = _read_fact_with_rename_flag(draft, model.FACT_ARTICLE_VIEW).where(
        "reader_id IS NOT NULL"
    )
    columns = [
        "view_id",
        "month_id",
        "viewed_at",
        F.col("reader_id").alias("user_id"),
        "renamed",
    ]
    compared = loader.with_readers(
        signed_in.select(*columns, tracked_values.alias("old"))
    ).withColumn("new", tracked_values)
    return compared.where("old <> new OR renamed").select(
        "view_id", "month_id", "old", "new"
    )


def _apply_corrections(
    draft: Draft, fact: Table, corrections: DataFrame, level_col: str
) -> DataFrame:
    """Rewrite the affected month partitions and return the corrected rows. A null in ``new`` keeps the stored value."""
    (id_col,), corrections = fact.key, materialized(corrections)
    updated_columns = {
        name: F.coalesce(f"new.{name}", name)
        for name in corrections.schema["new"].dataType.names
    }
    changes = corrections.select(id_col, "new")
    draft.merge(
        fact,
        corrections,
        lambda stored: stored.join(changes, id_col, "left").withColumns(
            updated_columns
        ),
    )
    return corrections.selectExpr(
        f"'{fact.name}' AS fact_name",
        f"{id_col} AS event_id",
        *[f"{prefix}.{level_col} AS {prefix}_level" for prefix in ("old", "new")],
        *[
            f"{prefix}.{key} AS {prefix}_{key}"
            for prefix in ("old", "new")
            for key in ("department_id", "department_sk")
        ],
    )


def _restate_events(draft: Draft, source: Source) -> DataFrame:
    fact = model.FACT_AUDIT_LOG
    loader = PointInTimeLoader(source, draft, draft.read(fact))
    corrected = _apply_corrections(
        draft, fact, _find_event_corrections(draft, loader), "actor_level"
    )
    reprocessed = append_new_rows(
        draft,
        loader,
        model.EVENT_FEED,
        create_empty_df(draft.spark, model.EVENT_FEED.log),
    ).rows()
    inserted = reprocessed.selectExpr(
        f"'{fact.name}' AS fact_name",
        "log_id AS event_id",
        "actor_level AS new_level",
        "department_id AS new_department_id",
        "department_sk AS new_department_sk",
    )
    return corrected.unionByName(inserted, allowMissingColumns=True)


def _restate_reads(draft: Draft, source: Source) -> DataFrame:
    fact = model.FACT_ARTICLE_VIEW
    loader = PointInTimeLoader(
        source, draft, draft.read(fact).withColumn("user_id", F.col("reader_id"))
    )
    return _apply_corrections(
        draft, fact, _find_read_corrections(draft, loader), "security_level"
    )


def _with_department_key(df: DataFrame, prefix: str, release: Release) -> DataFrame:
    join_key = f"{prefix}_department_sk"
    return lookup_join(
        df,
        _get_department_keys(release).toDF(join_key, f"{prefix}_department_key"),
        join_key,
        "left",
        "event_id",
    )


@leaves_no_rows
def restate_late_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Merge late-arriving user and department changes into history and restate both fact tables.

    Afterwards every fact row has the versions, clearance and department as of its event time, and events quarantined
    for a missing user are loaded if that user has arrived. Retained versions keep their surrogate keys, and only month
    partitions with corrections are rewritten. Returns the rows that are new or whose clearance, department or
    department name changed; RestatedRows accumulates these rows across runs.
    """
    source = Source(spark, source_dir, strict=True)
    store = Store(spark, warehouse_dir)
    previous_release = store.latest().require(*model.HISTORIES)
    draft = store.draft()
    merge_late_changes(draft, source, keep_stored=False)
    changes = union_all(
        run_concurrently(
            spark,
            [
                partial(step, draft, source)
                for step in (_restate_events, _restate_reads)
            ],
        )
    )
    enriched = _with_department_key(
        _with_department_key(changes, "old", previous_release), "new", draft
    )
    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}"
        for name in ("level", "department_id", "department_key")
    )
    steps = [
        partial(draft.append, RESTATED_ROWS, enriched.where(f"NOT ({is_unchanged})")),
        partial(verify_warehouse, draft),
    ]
    if WORKFLOW_SUMMARY in draft:
        steps.append(
            partial(
                draft.replace,
                WORKFLOW_SUMMARY,
                summarize_workflow(PublishedStarSchema(source, draft)),
            )
        )
    write_result, *_ = run_concurrently(spark, steps)
    draft.commit()
    return write_result.rows()
