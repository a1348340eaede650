"""Table definitions: the types, keys, constraints and defaults that Parquet files cannot express."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum


class Default(Enum):
    """Default values that are resolved at load time."""

    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str = "bigint"
    nullable: bool = False
    width: int | None = None  # maximum length in characters, excluding trailing spaces
    bounds: tuple[int, int] | None = None  # inclusive minimum and maximum
    default: object = None  # used when an insert omits the column
    parent: Table | None = None  # the table this foreign key references
    unique: bool = False  # unique constraint, ignoring case and trailing spaces


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, primary key and storage layout."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1  # number of leading columns that form the primary key
    partition_by: str | None = (
        None  # a low-cardinality int column; each value gets its own folder
    )
    sort_by: tuple[str, ...] = ()  # sort order within each file

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def quarantine(self, name: str | None = None) -> Table:
        """Return the quarantine table for this table's rejected rows, with an added ``reason`` column."""
        fields = tuple(
            Field(field.name, field.type, nullable=True) for field in self.fields
        )
        return Table(
            name or f"{self.name}_rejected",
            (*fields, Field("reason", "string")),
            self.key_size,
        )

    def as_text(self) -> Table:
        """Return a copy of this table with every column as a nullable string."""
        return replace(
            self,
            fields=tuple(Field(name, "string", nullable=True) for name in self.columns),
        )


def parse_ddl_fields(ddl: str) -> tuple[Field, ...]:
    """Fields without rules, from text such as ``"tag_id bigint, name string"``."""
    return tuple(Field(*column.split(), nullable=True) for column in ddl.split(","))
