"""Integrity checks for a published warehouse, to run after any series of merges and incremental loads."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import (
    find_integrity_violations,
    find_oversized_values,
)
from starhouse.operators.rows import create_values_df, union_all
from starhouse.plans import model
from starhouse.plans.build import WarehouseBuild
from starhouse.session import leaves_only_its_result
from starhouse.sources.exports import Source
from starhouse.sources.store import Store


@leaves_only_its_result
def check_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations per rule across the nine tables of the given warehouse, or of a trial build.

    The rules cover each table's primary key, required columns, foreign keys, declared widths and
    ranges, and history continuity for each SCD Type 2 member. Only the width rules may fail in a
    valid warehouse, because loads do not truncate oversized values.
    """
    store = Store(spark, warehouse_dir)
    release = (
        store.latest()
        if warehouse_dir
        else WarehouseBuild(
            Source(spark, source_dir), store, model.INITIAL_LOAD_TIME
        ).run()
    )
    read_table = cache(release.require(*model.WAREHOUSE_TABLES).read)
    rule_names = []
    violation_dfs = []
    for table in model.WAREHOUSE_TABLES:
        violations_by_rule = {}
        if bounded_fields := {
            field.name: field for field in table.fields if field.width or field.bounds
        }:
            violations_by_rule["widths"] = find_oversized_values(
                read_table(table), table.key[0], bounded_fields
            )
        if table in model.HISTORIES:
            violations_by_rule["history"] = model.HISTORIES[table].faults(
                read_table(table)
            )
        rules = [
            "primary_key",
            "required_columns",
            *[field.name for field in table.foreign_keys],
            *violations_by_rule,
        ]
        rule_names += [f"{table.name}.{rule}" for rule in rules]
        violation_dfs.append(find_integrity_violations(table, read_table))
        for rule, df in violations_by_rule.items():
            violation_dfs.append(
                df.selectExpr(f"'{table.name}.{rule}' AS rule_name", "1L AS violations")
            )
    zero_counts = create_values_df(spark, "rule_name", rule_names).withColumn(
        "violations", F.lit(0)
    )
    return (
        union_all([zero_counts, *violation_dfs])
        .groupBy("rule_name")
        .agg(F.sum("violations").alias("violations"))
    )
