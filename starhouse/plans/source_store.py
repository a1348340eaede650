"""A validated copy of the source tables, with every declared constraint enforced."""

from __future__ import annotations

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import (
    Rules,
    has_repeated_keys,
    find_duplicate_keys,
    with_rejection,
    find_duplicate_values,
    row_level_rules,
)
from starhouse.operators.joins import lookup_join, find_missing_keys
from starhouse.operators.rows import create_values_df, union_all
from starhouse.operators.skew import skew_safe_lookup
from starhouse.session import run_concurrently, leaves_no_rows, estimate_task_count
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table
from starhouse.sources.store import Draft, Store
from starhouse.sources.tables import SOURCE_TABLES


def _prepare_constraint_checks(
    df: DataFrame, export: DataFrame, table: Table, draft: Draft
) -> tuple[DataFrame, Rules]:
    """Flag foreign-key and uniqueness violations and build their rules. Foreign keys must match a loaded parent row."""
    input_df, rules = df, {}
    for field in table.fields:
        flag_col = f"_{field.name}_mark"
        if field.parent:
            parent_keys = draft.read(field.parent).selectExpr(
                f"{field.parent.key[0]} AS {field.name}"
            )
            missing_keys = find_missing_keys(
                export, parent_keys, field.name
            ).withColumn(flag_col, F.lit(True))
            df = skew_safe_lookup(
                df, missing_keys, field.name, spread_by=table.key[0], like=export
            )
            rules[f"unknown_{field.name}"] = F.expr(f"{flag_col} IS NULL")
        if field.unique:
            (key,) = table.key
            duplicates = find_duplicate_values(input_df, field.name, key).where(
                f"{key} > first_id"
            )
            df = lookup_join(
                df,
                duplicates.selectExpr(key, f"true AS {flag_col}").distinct(),
                key,
                "left",
            )
            rules[f"duplicate_{field.name}"] = F.expr(f"{flag_col} IS NULL")
    return df, rules


def _quarantine_key_conflicts(draft: Draft, table: Table) -> None:
    """Quarantine all loaded rows that share a key but differ in value, since the correct one cannot be determined."""
    df = draft.read(table)
    with_counts = lookup_join(df, find_duplicate_keys(df, table.key), table.key, "left")
    write_result = draft.replace(
        table,
        with_rejection(
            with_counts, {"conflicting_key": F.col("copies").isNull()}, table.columns
        ),
    )
    draft.append(table.quarantine(), write_result.refused())


def _load_table(
    draft: Draft, table: Table, export: DataFrame, has_repeats: bool
) -> None:
    df = (
        export.repartition(estimate_task_count(export), *export.columns).distinct()
        if has_repeats
        else export
    )
    df, constraint_rules = _prepare_constraint_checks(df, export, table, draft)
    write_result = draft.replace(
        table,
        with_rejection(df, row_level_rules(table) | constraint_rules, table.columns),
    )
    draft.replace(table.quarantine(), write_result.refused())
    if has_repeats and has_repeated_keys(write_result.rows(), table.key):
        _quarantine_key_conflicts(draft, table)


@leaves_no_rows
def load_source_tables(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the ten exports into a store, quarantine constraint violations, and return row counts per table.

    Parent tables load first, so rejections cascade to child rows. Exact duplicates are dropped.
    The load replaces the store's previous contents, and the store can be the source directory of a warehouse build.
    """
    source = Source(spark, source_dir)
    draft = Store(spark, store_dir).draft(empty=True)
    source.verify(SOURCE_TABLES)
    duplicate_checks = [
        partial(has_repeated_keys, source[table], table.key) for table in SOURCE_TABLES
    ]
    has_duplicates = dict(zip(SOURCE_TABLES, run_concurrently(spark, duplicate_checks)))

    sorter = TopologicalSorter(
        {
            table: [field.parent for field in table.foreign_keys]
            for table in SOURCE_TABLES
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(
            spark,
            [
                partial(_load_table, draft, table, source[table], has_duplicates[table])
                for table in ready
            ],
        )
        sorter.done(*ready)
    release = draft.commit()

    outcomes = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", f"'{outcome}' AS outcome")
        for table in SOURCE_TABLES
        for outcome, df in (
            ("received", source[table]),
            ("rejected", release.read(table.quarantine())),
            ("loaded", release.read(table)),
        )
    )
    table_names = create_values_df(
        spark, "table_name", [table.name for table in SOURCE_TABLES]
    )
    placeholder_rows = table_names.withColumn("outcome", F.lit("none"))
    counts = [
        F.expr(f"count_if(outcome = '{name}') AS {name}_rows")
        for name in ("received", "rejected", "loaded")
    ]
    return (
        outcomes.unionByName(placeholder_rows)
        .groupBy("table_name")
        .agg(*counts)
        .selectExpr(
            "table_name",
            "received_rows",
            "received_rows - rejected_rows - loaded_rows AS repeated_rows",
            "rejected_rows",
            "loaded_rows",
        )
    )
