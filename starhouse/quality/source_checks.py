"""Data quality checks that report violations of the source tables' declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import (
    find_orphan_keys,
    find_oversized_values,
    find_duplicate_keys,
    find_duplicate_values,
    is_within_bounds,
)
from starhouse.operators.rows import count_table_rows, union_all
from starhouse.plans import model
from starhouse.session import run_concurrently, estimate_task_count
from starhouse.sources import tables
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows in each of the ten source tables, including duplicates and orphans."""
    source = Source(spark, source_dir)
    return count_table_rows(
        {table.name: source[table] for table in tables.SOURCE_TABLES}
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate primary key values. ``second_id`` is 0 for single-column keys."""
    source = Source(spark, source_dir)
    keys = union_all(
        source[table].selectExpr(
            f"{table_index} AS table_no",
            f"{table.key[0]} AS key_id",
            f"{table.key[1] if table.key_size > 1 else '0L'} AS second_id",
        )
        for table_index, table in enumerate(tables.SOURCE_TABLES)
    )
    table_name = F.lit([table.name for table in tables.SOURCE_TABLES])[
        F.col("table_no")
    ]
    partitioned_keys = keys.repartition(estimate_task_count(keys), *keys.columns)
    return find_duplicate_keys(partitioned_keys, keys.columns).select(
        table_name.alias("table_name"), "key_id", "second_id", "copies"
    )


def check_unique_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find users with duplicate email addresses, ignoring case and trailing spaces."""
    users = Source(spark, source_dir)[tables.STAFF_USERS].select("user_id", "email")
    return find_duplicate_values(users, "email", "user_id").selectExpr(
        "user_id", "email", "shared_key AS email_key", "sharing_rows AS sharing_users"
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphan values across all fourteen foreign keys and count the distinct child rows for each."""
    source = Source(spark, source_dir)

    def find_table_orphans(table: Table) -> DataFrame:
        return find_orphan_keys(
            table, source.__getitem__, count_copies=False
        ).selectExpr(f"'{table.name}' AS child_table", "*")

    child_tables = [table for table in tables.SOURCE_TABLES if table.foreign_keys]
    return union_all(
        run_concurrently(
            spark, [partial(find_table_orphans, table) for table in child_tables]
        )
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find nulls in submitted edits for columns that the target dimension requires.

    An edit that references no record is reported under the column name ``record_id``.
    """
    null_conditions = {
        "new_name": "new_name IS NULL",
        "security_level": "security_level IS NULL",
        "content_text": "article_id IS NOT NULL AND content_text IS NULL",
        "status_code": "article_id IS NOT NULL AND status_code IS NULL",
        "record_id": "coalesce(article_id, category_id, tag_id, department_id) IS NULL",
    }
    null_columns = F.array(
        *[
            F.when(F.expr(condition), column)
            for column, condition in null_conditions.items()
        ]
    )
    return (
        Source(spark, source_dir)[tables.CATALOG_CHANGES]
        .select("change_id", F.explode(null_columns).alias("column_name"), "changed_by")
        .where("column_name IS NOT NULL")
        .distinct()
    )


def check_status_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find articles and submitted edits with an out-of-range status code. A null status passes."""
    source = Source(spark, source_dir)
    return union_all(
        source[table]
        .where(~is_within_bounds(F.col("status_code"), tables.STATUS_BOUNDS))
        .selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS row_id", "status_code"
        )
        for table in (tables.ARTICLES, tables.CATALOG_CHANGES)
    ).distinct()


def check_fits_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strings and security levels that exceed the length or range of their target warehouse columns."""
    source = Source(spark, source_dir)
    title_field = model.DIM_ARTICLE.field("title")
    level_field = model.DIM_ARTICLE.field("security_level")
    name_field = model.DIM_DEPARTMENT.field("department")
    user_fields = {
        name: model.DIM_USER.field(name)
        for name in ("first_name", "last_name", "email")
    }
    column_mappings = [
        (tables.DEPARTMENTS, "true", {"department_name": name_field}),
        (
            tables.CATEGORIES,
            "true",
            {"category_name": model.DIM_CATEGORY.field("category")},
        ),
        (tables.TOPIC_TAGS, "true", {"tag_name": model.DIM_TAG.field("tag")}),
        (
            tables.SECURITY_ROLES,
            "true",
            {"security_level": model.DIM_USER.field("security_level")},
        ),
        (tables.AUDIT_LOG, "true", {"action_name": model.DIM_ACTION.field("action")}),
        (
            tables.ARTICLES,
            "true",
            {"title": title_field, "security_level": level_field},
        ),
        (tables.STAFF_USERS, "true", user_fields),
        (tables.USER_CHANGES, "true", user_fields),
        (
            tables.CATALOG_CHANGES,
            "article_id IS NOT NULL",
            {"new_name": title_field, "security_level": level_field},
        ),
        (
            tables.CATALOG_CHANGES,
            "article_id IS NULL",
            {"new_name": name_field, "security_level": level_field},
        ),
    ]
    return union_all(
        find_oversized_values(
            source[table].where(row_filter), table.key[0], target_fields
        ).selectExpr(f"'{table.name}' AS table_name", "*")
        for table, row_filter, target_fields in column_mappings
    ).distinct()
