"""Column expressions shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row, and add or replace a column for each of its fields."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of the leftmost non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, repl: F.concat_ws("", gap, repl),
    )
    return F.array_join(segments, "")


def _prefix_sums(amounts: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending to an array would copy it and take quadratic time."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    powers = F.sequence(F.lit(0), F.log2(F.size(amounts) + 1).cast("int"))
    return F.aggregate(
        F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int")),
        amounts,
        add_shifted,
    )


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Like :func:`extract_matches`, but return structs of ``start``, ``end`` and ``value``.

    Offsets are in code points, and ``end`` is exclusive.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def compute_spans(values: Column) -> Column:
        gaps = F.when(F.size(values) == 0, values).otherwise(
            F.slice(F.split(text, pattern), 1, F.size(values))
        )
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, let(segment_lengths, _prefix_sums), build_span)

    return let(extract_matches(text, pattern), compute_spans)
