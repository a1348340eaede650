"""Access to the source tables, each read with its declared schema."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.session import run_concurrently
from starhouse.sources.schema import Table
from starhouse.sources.store import Store


class SchemaError(ValueError):
    """Raised when an export is missing a declared column or has a column of the wrong type."""


class Source:
    """Reader for the source tables in a folder.

    The folder contains one ``<table>.parquet`` file or directory per table, or it is a validated
    store written by ``load_source_tables``. Logs are delivered at least once, so they may contain
    duplicates; rows with the same id are identical.

    Spark reads a missing column as null. A ``strict`` source, which every load uses, therefore
    validates each table's schema before reading it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, strict: bool = False):
        if not source_dir:
            raise ValueError("A source folder is required.")
        store = Store(spark, source_dir)
        self.spark = spark
        self._folder = store.root
        self._validated = store.latest()
        self._strict = strict
        self._verified: set[Table] = set()
        self._opened: dict[Table, DataFrame] = {}

    def path(self, table: Table) -> str:
        return self._folder / f"{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the table's rows as delivered, without deduplicating them."""
        if table not in self._opened:
            if self._strict:
                self.verify([table])
            self._opened[table] = (
                self._validated.read(table)
                if table in self._validated
                else self.spark.read.schema(table.ddl).parquet(self.path(table))
            )
        return self._opened[table]

    def verify(self, tables: Iterable[Table]) -> None:
        """Raise :class:`SchemaError` unless the exports have their declared columns and types."""
        unverified = [
            table
            for table in tables
            if table not in self._validated and table not in self._verified
        ]
        errors_per_table = run_concurrently(
            self.spark, [partial(self._schema_faults, table) for table in unverified]
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise SchemaError("; ".join(errors))
        self._verified.update(unverified)

    def _schema_faults(self, table: Table) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        if (
            self.spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled")
            == "false"
        ):
            actual_types = {
                name: "timestamp_ntz" if dtype == "timestamp" else dtype
                for name, dtype in actual_types.items()
            }
        return [
            f"{table.name}.{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
            for field in table.fields
            if actual_types.get(field.name) != field.type
        ]

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Return a short hash that changes when any of the tables is re-exported."""
        versions = [
            (
                self._validated.number
                if table in self._validated
                else self._folder.signature(f"{table.name}.parquet")
            )
            for table in tables
        ]
        return hashlib.sha256(repr((self._folder.path, versions)).encode()).hexdigest()[
            :16
        ]
