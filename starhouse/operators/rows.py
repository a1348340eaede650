"""Helpers for creating, conforming, combining, deduplicating and counting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.functions.text import normalize_text_key
from starhouse.sources.schema import Default, Table


def _to_literal(value: object) -> Column:
    return timestamp_ntz_lit(value) if isinstance(value, datetime) else F.lit(value)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to the schema's types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in table.fields
        ]
    )


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each entry in ``values``."""
    return df.withColumns({name: _to_literal(value) for name, value in values.items()})


def with_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add missing columns that have a default or are nullable. Nulls in existing columns are not replaced."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            field.name: _to_literal(
                load_time if field.default is Default.LOAD_TIME else field.default
            ).cast(field.type)
            for field in table.fields
            if field.name not in existing_columns
            and (field.nullable or field.default is not None)
        }
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognises as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows cast to the table's types. All rows must have the same columns."""
    structs = [
        F.struct(
            *[
                _to_literal(row[name]).cast(table.field(name).type).alias(name)
                for name in rows[0]
            ]
        )
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[object]
) -> DataFrame:
    """Create a small single-column DataFrame with one row per value."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(values))).alias(column))


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one row per ``date`` from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), 1, 1)
    return offsets.selectExpr(
        f"date_add(DATE '{start_date.isoformat()}', CAST(id AS int)) AS date"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def get_distinct_members(df: DataFrame, column: str, key: str) -> DataFrame:
    """Deduplicate a string column, ignoring case and trailing spaces and keeping the most frequent spelling."""
    spelling_counts = df.groupBy(column).agg(F.count("*").alias("uses"))
    most_frequent = F.max_by(column, F.struct("uses", column))
    return spelling_counts.groupBy(normalize_text_key(column).alias(key)).agg(
        most_frequent.alias(column)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation keeps hot keys from causing skew."""
    value_columns = [name for name in df.columns if name not in keys]
    if (
        len(order_by) == 1
    ):  # Avoiding structs lets Spark use a hash aggregate for fixed-width columns
        return df.groupBy(*keys).agg(
            *[
                F.expr(f"max_by({name}, {order_by[0]}) AS {name}")
                for name in value_columns
            ]
        )
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def get_new_rows(df: DataFrame, stored: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate by ``row_id`` and drop ids already in ``stored``. Both steps share one shuffle."""
    return df.dropDuplicates([row_id]).join(stored.select(row_id), row_id, "left_anti")
