"""Staging loads: inserts with defaults, delimited text ingestion and surrogate key assignment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.operators.constraints import not_null_rules, with_rejection
from starhouse.operators.keys import assign_new_surrogate_keys
from starhouse.operators.rows import with_defaults
from starhouse.session import leaves_no_rows
from starhouse.sources.delimited import (
    MALFORMED_RECORD_COLUMN,
    conversion_rules,
    read_delimited,
)
from starhouse.sources.exports import Source
from starhouse.sources.schema import Field, Table, parse_ddl_fields
from starhouse.sources.store import Draft, Store
from starhouse.sources.tables import ARTICLES

ARTICLE_STAGING = Table(
    "ArticleStaging",
    (
        Field("change_id"),
        *map(
            ARTICLES.field,
            [
                "article_id",
                "status_code",
                "security_level",
                "created_at",
                "published_at",
            ],
        ),
    ),
)

ARTICLE_KEYS = Table(
    "ArticleKeys", parse_ddl_fields("article_id bigint, load_no int, article_sk bigint")
)

KEY_LOAD_CUTOFFS = (date(2025, 1, 1),)


def insert_rows(draft: Draft, table: Table, df: DataFrame, load_time: datetime) -> None:
    """Append ``df`` by column name, filling omitted columns with the table's defaults.

    An explicit null is never replaced with a default: if the column is required, the row is quarantined.
    """
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no columns named {sorted(unknown_columns)}."
        )
    write_result = draft.append(
        table,
        with_rejection(
            with_defaults(df, table, load_time), not_null_rules(table), table.columns
        ),
    )
    draft.append(table.quarantine(), write_result.refused())


def conversion_quarantine_table(table: Table) -> Table:
    """Define the quarantine table that stores records failing type conversion as raw text."""
    return Table(
        f"{table.name}_text",
        (*table.as_text().fields, Field(MALFORMED_RECORD_COLUMN, "string")),
    ).quarantine()


def typed_text_ingest(
    spark: SparkSession,
    text_dir: str,
    store_dir: str | None = None,
    table: Table = ARTICLES,
) -> DataFrame:
    """Load a table from CSV, casting its columns to the declared types.

    A row with a value that cannot be cast, or is out of range, is quarantined as raw text; such a value
    is never coerced to null.
    """
    raw_df = read_delimited(spark, text_dir, table)
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.type) for field in table.fields
    }
    draft = Store(spark, store_dir).draft()
    write_result = draft.replace(
        table,
        with_rejection(raw_df, conversion_rules(table), raw_df.columns).withColumns(
            typed_columns
        ),
    )
    draft.replace(conversion_quarantine_table(table), write_result.refused())
    return draft.commit().read(table)


@leaves_no_rows
def surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[date] = KEY_LOAD_CUTOFFS,
) -> DataFrame:
    """Assign dense, deterministic surrogate keys to articles, in ``article_id`` order within each load.

    Runs one load for the articles created before each of the ``cutoffs``, then a final load for all articles.
    Each load preserves the existing keys and continues their sequence.
    """
    articles = Source(spark, source_dir, strict=True)[ARTICLES]
    store = Store(spark, store_dir)
    batches = [
        *[
            articles.where(F.col("created_at") < timestamp_ntz_lit(cutoff))
            for cutoff in cutoffs
        ],
        articles,
    ]
    for load_no, batch in enumerate(batches, start=1):
        draft = store.draft()
        new_keys = assign_new_surrogate_keys(
            draft.read(ARTICLE_KEYS), batch, "article_id", "article_sk"
        )
        draft.append(ARTICLE_KEYS, new_keys.withColumn("load_no", F.lit(load_no)))
        draft.commit()
    return store.read(ARTICLE_KEYS)
