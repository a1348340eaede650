"""Helpers for writing small source datasets as Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starhouse.sources.schema import Field
from starhouse.sources.tables import CHANGE_FEEDS, SOURCE_TABLES

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_VALUES = {
    "string": "x",
    "date": date(2024, 6, 1),
    "timestamp_ntz": datetime(2024, 6, 1),
}


def _get_default_value(field: Field) -> object:
    return None if field.nullable else _DEFAULT_VALUES.get(field.type, 1)


def write_exports(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all twelve tables. Omitted tables are empty, and omitted columns get a valid default value."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES + CHANGE_FEEDS:
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
        )
        defaults = {field.name: _get_default_value(field) for field in table.fields}
        rows = [defaults | row for row in tables.get(table.name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def build_minimal_tables() -> Tables:
    """Return a minimal valid source dataset: one row with id 1 in each of the ten source tables."""
    return {table.name: [{}] for table in SOURCE_TABLES}
