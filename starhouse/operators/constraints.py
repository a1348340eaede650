"""Integrity constraints as jobs. Parquet enforces none, so each one finds the rows that break it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import normalize_text_key, text_length
from starhouse.operators.joins import lookup_join
from starhouse.operators.rows import union_all
from starhouse.session import materialized
from starhouse.sources.schema import Field, Table

# What a row must meet, by the reason given when it does not, in order of precedence.
# A condition must be true or false, never null.
Rules = dict[str, Column]

REJECTION_COLUMN = "refusal"  # the column by which a store recognises screened rows


class IntegrityError(RuntimeError):
    """Tables break their constraints and were not published."""


def passes_all_rules(rules: Rules) -> Column:
    """Whether a row breaks no rule. As a plain conjunction, it is pushed into joins and scans."""
    return reduce(and_, rules.values())


def first_failed_rule(rules: Rules) -> Column:
    """The name of the first rule that a row breaks, or null."""
    return F.coalesce(*[F.when(~holds, reason) for reason, holds in rules.items()])


def get_rejected_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """The rows that break a rule, each with its ``reason``."""
    return rows.where(~passes_all_rules(rules)).withColumn(
        "reason", first_failed_rule(rules)
    )


def with_rejection(rows: DataFrame, rules: Rules, original: Sequence[str]) -> DataFrame:
    """Add ``refusal``: null for a good row, and else its ``original`` columns and the ``reason``."""
    return rows.withColumn(
        REJECTION_COLUMN,
        F.when(
            ~passes_all_rules(rules),
            F.struct(*original, first_failed_rule(rules).alias("reason")),
        ),
    )


def is_within_bounds(value: Column, bounds: tuple[int, int]) -> Column:
    """An inclusive range check that null passes."""
    return value.isNull() | value.between(*bounds)


def required(columns: Sequence[str]) -> Rules:
    """Rules that refuse a null in any of the columns."""
    return {f"missing_{name}": F.col(name).isNotNull() for name in columns}


def not_null_rules(table: Table) -> Rules:
    """The table's rules for required columns."""
    return required([field.name for field in table.fields if not field.nullable])


def row_level_rules(table: Table) -> Rules:
    """All of the table's rules that one row decides alone: required columns, widths and ranges."""
    rules = not_null_rules(table)
    for field in table.fields:
        if field.width:
            rules[f"too_long_{field.name}"] = is_within_bounds(
                text_length(field.name), (0, field.width)
            )
        if field.bounds:
            rules[f"out_of_range_{field.name}"] = is_within_bounds(
                F.col(field.name), field.bounds
            )
    return rules


def find_oversized_values(
    rows: DataFrame, row_id: str, targets: Mapping[str, Field]
) -> DataFrame:
    """One row for each value that does not fit the field it is headed for, found in one scan.

    ``measured`` is the length of a text or the number itself, and ``allowed`` the upper limit.
    """
    findings = []
    for name, target in targets.items():
        measured = text_length(name) if target.width else F.col(name).cast("int")
        bounds = target.bounds or (0, target.width)
        details = {
            "column_name": F.lit(name),
            "measured": measured,
            "allowed": F.lit(bounds[1]),
        }
        findings.append(
            F.when(
                ~measured.between(*bounds),
                F.struct(*[v.alias(k) for k, v in details.items()]),
            )
        )
    return (
        rows.select(
            F.col(row_id).alias("row_id"),
            F.explode(F.array(*findings)).alias("finding"),
        )
        .where("finding IS NOT NULL")
        .select("finding.column_name", "row_id", "finding.measured", "finding.allowed")
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values that several rows hold, with the number of ``copies``."""
    return rows.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")


def find_duplicate_values(rows: DataFrame, column: str, row_id: str) -> DataFrame:
    """The rows whose text another row also holds, ignoring case and trailing spaces.

    Adds the ``shared_key``, the number of ``sharing_rows`` and the lowest id among them, ``first_id``.
    """
    keyed = rows.withColumn("shared_key", normalize_text_key(column))
    groups = keyed.groupBy("shared_key").agg(
        F.count("*").alias("sharing_rows"), F.min(row_id).alias("first_id")
    )
    return lookup_join(keyed, groups.where("sharing_rows > 1"), "shared_key")


def _explode_foreign_keys(rows: DataFrame, table: Table, *kept: str) -> DataFrame:
    """One row per non-null foreign key value: the number of the ``link`` and its ``parent_id``."""
    values = ", ".join(f"CAST({field.name} AS bigint)" for field in table.foreign_keys)
    return rows.selectExpr(
        *kept, f"posexplode(array({values})) AS (link, parent_id)"
    ).where("parent_id IS NOT NULL")


def find_orphan_keys(
    table: Table, read: Callable[[Table], DataFrame], count_copies: bool = True
) -> DataFrame:
    """``child_column``, ``missing_id`` and ``orphan_rows`` for all foreign keys of a table. Nulls pass.

    The table is reduced to its distinct key values before it meets the parents. Without ``count_copies``
    a repeated row counts once; only the orphans are compared for that, in a second scan.
    """
    rows, link = read(table), ["parent_id", "link"]
    known = union_all(
        read(field.parent).selectExpr(
            f"{number} AS link", f"CAST({field.parent.key[0]} AS bigint) AS parent_id"
        )
        for number, field in enumerate(table.foreign_keys)
    )
    missing = (
        _explode_foreign_keys(rows, table)
        .groupBy(*link)
        .count()
        .join(known, link, "left_anti")
    )
    if not count_copies:
        strays = lookup_join(
            _explode_foreign_keys(rows, table, *table.key),
            materialized(missing),
            link,
            "left_semi",
        )
        missing = strays.distinct().groupBy(*link).count()
    child_column = F.lit([field.name for field in table.foreign_keys])[F.col("link")]
    return missing.select(child_column, "parent_id", "count").toDF(
        "child_column", "missing_id", "orphan_rows"
    )


def _aggregate_key_bitmaps(
    rows: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """The ``repeated`` keys in each run of 64, of which the last column must be an integer.

    Keys are recorded as bits of one word, which shrinks the shuffle by up to that factor.
    """
    *leading, last = key
    repeated = F.expr(
        f"count({last}) - bit_count(bit_or(shiftleft(1L, CAST({last} & 63 AS int)))) AS repeated"
    )
    return rows.groupBy(*leading, F.shiftright(last, 6)).agg(repeated, *measures)


def has_repeated_keys(rows: DataFrame, key: Sequence[str]) -> bool:
    """Whether any integer key comes twice. That is much cheaper to learn than which ones do."""
    return bool(_aggregate_key_bitmaps(rows, key).agg(F.sum("repeated")).first()[0])


def find_integrity_violations(
    table: Table, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """``rule_name`` and ``violations`` for each broken key or required column of a table with an integer key."""
    rows = read(table)
    words = _aggregate_key_bitmaps(
        rows,
        table.key,
        F.count_if(~passes_all_rules(not_null_rules(table))).alias("incomplete"),
    )
    faults = words.selectExpr(
        "stack(2, 'primary_key', repeated, 'required_columns', incomplete) AS (rule, violations)"
    )
    if table.foreign_keys:
        faults = faults.union(
            find_orphan_keys(table, read).select("child_column", "orphan_rows")
        )
    rule_name = F.concat(F.lit(f"{table.name}."), "rule").alias("rule_name")
    return (
        faults.where("violations > 0")
        .groupBy(rule_name)
        .agg(F.sum("violations").alias("violations"))
    )
