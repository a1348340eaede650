"""Lossless CSV reading and writing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import Rules, is_within_bounds
from starhouse.sources.schema import Table

MALFORMED_RECORD_COLUMN = "malformed_record"

# RFC 4180. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # defaults to NUL, which would drop NUL characters from values
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as CSV, one file per partition."""
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    string_df.write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(
    spark: SparkSession, path: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read the table's columns as strings, plus the raw record for rows with the wrong number of fields.

    Values may contain line breaks, so files are not splittable: deliver a large export as many files.
    Setting ``line_sep`` explicitly stops the parser from normalizing line breaks inside values.
    """
    reader = spark.read.schema(
        f"{table.as_text().ddl}, {MALFORMED_RECORD_COLUMN} string"
    ).options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        enforceSchema=False,
        # The default null marker is the empty string, which would also read a pair of quotes as null.
        # A newly generated UUID cannot collide with a value in an existing file.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path)


def conversion_rules(table: Table) -> Rules:
    """Return the validation rules a row of strings must pass to be cast to the schema of ``table``."""
    rules = {MALFORMED_RECORD_COLUMN: F.col(MALFORMED_RECORD_COLUMN).isNull()}
    for field in table.fields:
        raw_value = F.col(field.name)
        if not field.nullable:
            rules[f"missing_{field.name}"] = raw_value.isNotNull()
        if field.type != "string":
            rules[f"unconvertible_{field.name}"] = (
                raw_value.isNull() | raw_value.try_cast(field.type).isNotNull()
            )
        if field.bounds:
            rules[f"out_of_range_{field.name}"] = is_within_bounds(
                raw_value.try_cast(field.type), field.bounds
            )
    return rules
