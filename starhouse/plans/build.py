"""The full warehouse build: load, validate, then publish atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import IntegrityError, find_integrity_violations
from starhouse.operators.rows import count_table_rows, union_all
from starhouse.plans import model
from starhouse.plans.dimensions import (
    LOAD_FINDINGS,
    first_load,
    collect_load_findings,
    record_initial_load_time,
    record_exports,
    report_findings,
)
from starhouse.plans.fact_loads import replace_fact
from starhouse.plans.facts import FactLoader, LogMatcher, in_calendar
from starhouse.plans.star import DerivedStarSchema, PublishedStarSchema
from starhouse.reports.readership.summary import (
    READERSHIP_SUMMARY,
    summarize_readership,
)
from starhouse.reports.workflow.summary import WORKFLOW_SUMMARY, summarize_workflow
from starhouse.session import run_concurrently, leaves_no_rows
from starhouse.sources import tables
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Release, Store, publish

logger = logging.getLogger(__name__)

BUILD_INPUTS = tuple(
    table
    for table in tables.SOURCE_TABLES
    if table not in (tables.ARTICLE_TAGS, tables.NOTIFICATIONS)
)

VALIDATION_VIOLATIONS = Table(
    "GateViolations",
    parse_ddl_fields("rule_name string, row_id string, value string"),
    key_size=2,
)

# Pre-publish validation rules for columns that are narrower in the warehouse than in the source.
_WIDTH_RULES = {
    "action_width": (model.DIM_ACTION, "action"),
    "department_width": (model.DIM_DEPARTMENT, "department"),
    "user_level": (model.DIM_USER, "security_level"),
}


class WarehouseBuild:
    """A full warehouse rebuild that resumes from any earlier attempt on the same input.

    Each completed table is checkpointed in a journal alongside the warehouse. Output without a checkpoint
    is never read. A new source delivery or load time starts a new journal, so attempts never mix inputs.
    """

    def __init__(self, source: Source, store: Store, load_time: datetime):
        source.verify(BUILD_INPUTS)
        self.source = source
        self.store = store
        self.load_time = load_time
        self.build_id = (
            f"{source.fingerprint(BUILD_INPUTS)}-{load_time:%Y%m%dT%H%M%S%f}"
        )
        self.draft = store.draft(empty=True)
        self._loader = FactLoader(source, self.draft)

    def load_dimensions(self) -> None:
        load_steps = [
            partial(
                self._write_once,
                table,
                partial(first_load, self.source, table, self.load_time),
            )
            for table in model.DIMENSIONS
        ]
        load_steps += [
            partial(
                self._once,
                [companion],
                partial(record_exports, self.draft, self.source, dimension),
            )
            for dimension, companion in model.COMPANION_TABLES.items()
        ]
        report_step = partial(
            report_findings, self.draft, self.source, model.DIMENSIONS
        )
        run_concurrently(
            self.source.spark,
            [*load_steps, partial(self._once, [LOAD_FINDINGS], report_step)],
        )
        record_initial_load_time(self.draft, model.DIMENSIONS, self.load_time)

    def load_workflow_fact(self) -> None:
        self._load_fact(model.EVENT_FEED)

    def load_read_fact(self) -> None:
        self._load_fact(model.READ_FEED)

    def run(self) -> Release:
        """Complete the build and atomically replace the previous warehouse."""
        spark = self.source.spark
        star = PublishedStarSchema(self.source, self.draft)
        self.load_dimensions()
        run_concurrently(spark, [self.load_workflow_fact, self.load_read_fact])
        run_concurrently(
            spark,
            [
                partial(verify_warehouse, self.draft),
                partial(
                    self._write_once,
                    WORKFLOW_SUMMARY,
                    partial(summarize_workflow, star),
                ),
                partial(
                    self._write_once,
                    READERSHIP_SUMMARY,
                    partial(summarize_readership, star),
                ),
            ],
        )
        return self.draft.commit(build_id=self.build_id)

    def _load_fact(self, feed: model.FactFeed) -> None:
        self._once(
            [feed.fact, feed.quarantine],
            partial(replace_fact, self.draft, self._loader, feed),
        )

    def _write_once(self, table: Table, build_df: Callable[[], DataFrame]) -> None:
        self._once([table], lambda: self.draft.replace(table, build_df()))

    def _once(self, outputs: Sequence[Table], step: Callable[[], object]) -> None:
        """Restore a step's output tables from its checkpoint, or run the step and checkpoint them."""
        checkpoint = (
            f"_builds/{self.draft.number}-{self.build_id}/{outputs[0].name}.json"
        )
        if self.store.root.exists(checkpoint):
            logger.info("Keeping %s from an earlier attempt", outputs[0].name)
            self.draft.folders.update(self.store.root.read_json(checkpoint))
        else:
            step()
            self.store.root.create_json(
                checkpoint,
                {table.name: self.draft.folders[table.name] for table in outputs},
            )


def verify_warehouse(release: Release) -> None:
    """Raise :class:`IntegrityError` if any primary key, not-null or foreign key constraint is violated."""
    read = cache(release.read)
    if violations := union_all(
        find_integrity_violations(table, read) for table in model.WAREHOUSE_TABLES
    ).collect():
        raise IntegrityError(
            "; ".join(f"{rule}: {count} rows" for rule, count in sorted(violations))
        )


def _count_table_rows(release: Release) -> DataFrame:
    return count_table_rows(
        {table.name: release.read(table) for table in model.WAREHOUSE_TABLES}
    )


@leaves_no_rows
def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Rebuild and publish the whole star schema, and return the row counts of its nine tables.

    The release also includes the quarantined events, the load findings and both summary reports.
    """
    return _count_table_rows(
        WarehouseBuild(
            Source(spark, source_dir), Store(spark, warehouse_dir), load_time
        ).run()
    )


def warehouse_row_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows of the nine published tables, or the rows a build would load if ``warehouse_dir`` is unset."""
    if warehouse_dir:
        return _count_table_rows(
            Store(spark, warehouse_dir).latest().require(*model.WAREHOUSE_TABLES)
        )
    star = DerivedStarSchema(Source(spark, source_dir))
    table_dfs = {table.name: star.dimension(table) for table in model.DIMENSIONS}
    table_dfs |= {
        model.FACT_AUDIT_LOG.name: star.events(),
        model.FACT_ARTICLE_VIEW.name: star.reads("view_id"),
    }
    counts = count_table_rows(table_dfs)
    has_unknown_member = F.col("table_name").isin(
        [table.name for table in model.UNKNOWN_MEMBERS]
    )
    return counts.withColumn(
        "row_count", F.col("row_count") + has_unknown_member.cast("int")
    )


@leaves_no_rows
def resume_warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Resume an interrupted build, unless it is already published, and return monthly statistics per fact table."""
    store = Store(spark, warehouse_dir)
    build, release = (
        WarehouseBuild(Source(spark, source_dir), store, load_time),
        store.latest(),
    )
    if release.notes.get("build_id") != build.build_id:
        release = build.run()
    return union_all(
        release.read(fact)
        .groupBy(F.lit(fact.name).alias("fact_name"), "month_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("article_sk").alias("article_count"),
            F.count_if(flag_col).alias("flagged_rows"),
        )
        for fact, flag_col in (
            (model.FACT_AUDIT_LOG, "is_escalated"),
            (model.FACT_ARTICLE_VIEW, "is_anonymous"),
        )
    )


def find_rule_violations(source: Source) -> dict[str, DataFrame]:
    """Return the ``row_id`` and ``value`` of the violating rows for each strict-load validation rule."""
    violations = {
        rule: collect_load_findings(source, [dimension])
        .where((F.col("finding") == "too_wide") & (F.col("column_name") == column))
        .select("member", "measured")
        for rule, (dimension, column) in _WIDTH_RULES.items()
    }
    matcher = LogMatcher(source)
    is_outside_calendar = "reason = 'outside_calendar'"
    rejected_events = matcher.refused(
        model.EVENT_FEED, source[tables.AUDIT_LOG].where(~in_calendar("acted_at"))
    )
    rejected_reads = matcher.refused(
        model.READ_FEED, source[tables.VIEW_LOG].where(~in_calendar("viewed_at"))
    )
    violations["audit_date"] = rejected_events.where(is_outside_calendar).select(
        "log_id", "acted_at"
    )
    violations["view_date"] = rejected_reads.where(is_outside_calendar).select(
        "view_id", "viewed_at"
    )
    return {
        rule: df.toDF("row_id", "value").selectExpr(
            "CAST(row_id AS string)", "CAST(value AS string)"
        )
        for rule, df in violations.items()
    }


@leaves_no_rows
def warehouse_publish_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = model.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Rebuild the warehouse only if no value exceeds its column limit and no event falls outside the calendar.

    Returns the violation count per rule and whether the warehouse was published. Failed validation leaves the
    warehouse directory untouched; the violating rows are written to a sibling store, ``<warehouse_dir>_violations``.
    """
    source = Source(spark, source_dir)
    store = Store(spark, warehouse_dir)
    source.verify(BUILD_INPUTS)
    by_rule = find_rule_violations(source)
    all_violations = union_all(
        df.withColumn("rule_name", F.lit(rule)) for rule, df in by_rule.items()
    )
    report_dir = f"{store.root.path}_violations"
    violations = publish(spark, report_dir, VALIDATION_VIOLATIONS, all_violations)
    is_valid = violations.isEmpty()
    if is_valid:
        WarehouseBuild(source, store, load_time).run()
    else:
        logger.warning(
            "The warehouse was not published. The violating rows are in %s", report_dir
        )
    counts = violations.agg(
        *[F.count_if(F.col("rule_name") == rule).alias(rule) for rule in by_rule]
    )
    return counts.unpivot([], list(by_rule), "rule_name", "violations").withColumn(
        "published", F.lit(is_valid)
    )
