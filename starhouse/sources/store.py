"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/load=<id>/``. A release is a small JSON manifest that
lists the folders of each table, and readers see only the latest release. As a result, a failed load
leaves the published tables unchanged, a merge never overwrites the files it is reading, and
nothing is ever deleted. Only one job should write to a store at a time.
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.constraints import REJECTION_COLUMN
from starhouse.operators.rows import conform_to_schema, create_empty_df
from starhouse.session import (
    run_concurrently,
    get_shuffle_parallelism,
    new_scratch_folder,
    estimate_task_count,
    write_parquet,
)
from starhouse.sources.files import Folder
from starhouse.sources.schema import Field, Table

logger = logging.getLogger(__name__)

_QUARANTINE_PARTITION = (
    -1
)  # partition value for a write's rejected rows; never published
COMPACTED_SUFFIX = (
    "-merged"  # marks a load folder that replaced other folders during compaction
)

_folder_list_lock = (
    threading.Lock()
)  # several partitions of one table may be replaced concurrently


def _release_file_path(number: int) -> str:
    return f"_releases/{number:010d}.json"


def partition_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def estimate_sort_tasks(like: DataFrame) -> int | None:
    """Estimate the number of tasks needed to sort a DataFrame the size of ``like`` in memory.

    Return None if Spark's shuffle parallelism is enough, since leaving it to Spark produces fewer files.
    """
    tasks = estimate_task_count(like)
    return tasks if tasks > get_shuffle_parallelism(like.sparkSession) else None


class Store:
    """A folder of published tables. ``root`` defaults to a new folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_folder(spark, "store"))

    def release(self, number: int) -> Release:
        """Return the release with the given number. Release 0 is the empty store."""
        return (
            Release(self, **self.root.read_json(_release_file_path(number)))
            if number
            else Release(self)
        )

    def latest(self) -> Release:
        """Return the latest committed release."""

        def is_unused(number: int) -> bool:
            return not self.root.exists(_release_file_path(number))

        # Release numbers are contiguous, so an exponential search avoids listing what may be thousands of files.
        upper_bound = next(
            2**power for power in itertools.count() if is_unused(2**power)
        )
        return self.release(
            bisect.bisect_left(range(1, upper_bound), True, key=is_unused)
        )

    def draft(self, empty: bool = False) -> Draft:
        """Start a draft of the next release, based on the latest one unless ``empty`` is set."""
        latest = self.latest()
        initial_state = ({}, {}) if empty else (latest.folders, latest.notes)
        return Draft(self, latest.number + 1, *initial_state)

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    def written_folders(self, until: int) -> Iterator[str]:
        """Yield every data folder, published or not, written for releases up to and including ``until``."""
        for load_folder in self.root.matching("*/load=*-*"):
            if int(load_folder.rpartition("=")[2].partition("-")[0]) <= until:
                yield from self.root.matching(f"{load_folder}/*=*") or [load_folder]

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        reader = self.spark.read.schema(table.ddl)
        if table.partition_by:
            reader = reader.option("basePath", self.root / table.name)
        return reader.parquet(*[self.root / folder for folder in folders]).selectExpr(
            *table.columns
        )


@dataclass
class Release:
    """A consistent snapshot of the tables, plus the metadata (``notes``) in which jobs record their progress."""

    store: Store
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, table: Table) -> bool:
        return table.name in self.folders

    def require(self, *tables: Table) -> Release:
        """Raise ``LookupError`` unless the tables exist, so that a wrong path is not mistaken for an empty store."""
        if missing := [table.name for table in tables if table not in self]:
            raise LookupError(
                f"Not published in {self.store.root.path}: {', '.join(missing)}"
            )
        return self

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted(
            {partition_of(folder) for folder in self.folders.get(table.name, [])}
        )

    def read(self, table: Table, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written reads as empty."""
        folders = self.folders.get(table.name, [])
        if partitions is not None:
            selected_partitions = set(partitions)
            folders = [
                folder
                for folder in folders
                if partition_of(folder) in selected_partitions
            ]
        return self.store.read_folders(table, folders)


@dataclass
class WriteResult:
    """The result of a single write."""

    folders: list[str]
    rows: Callable[[], DataFrame]  # reads back the rows written to the table
    refused: Callable[[], DataFrame] | None = (
        None  # for validated input: reads back rejected rows with their reasons
    )

    @property
    def partitions(self) -> list[int]:
        return sorted(map(partition_of, self.folders))


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until :meth:`commit`.

    Columns are matched by name. If the rows were validated using ``with_rejection``, rejected rows are written
    separately in the same pass, so the input is not recomputed for the quarantine table. ``tasks``, from
    :func:`estimate_sort_tasks`, is the number of tasks used to sort a large partitioned table.
    """

    def replace(
        self, table: Table, rows: DataFrame, tasks: int | None = None
    ) -> WriteResult:
        """Overwrite the table with ``rows``."""
        return self._write(table, rows, tasks, keep=[])

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self.replace, table, rows)
                for table, rows in dfs_by_table.items()
            ],
        )

    def append(
        self, table: Table, rows: DataFrame, tasks: int | None = None
    ) -> WriteResult:
        """Append ``rows`` to the table."""
        return self._write(table, rows, tasks, keep=self.folders.get(table.name, []))

    def replace_partitions(
        self,
        table: Table,
        partitions: Iterable[int],
        rows: DataFrame,
        tasks: int | None = None,
    ) -> WriteResult:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        target_partitions = set(partitions)
        retained_folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if partition_of(folder) not in target_partitions
        ]
        result = self._write(table, rows, tasks, keep=retained_folders)
        if unexpected_partitions := set(result.partitions) - target_partitions:
            raise ValueError(
                f"Rows for {table.name} fall in partitions that are not being replaced: {unexpected_partitions}"
            )
        return result

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions present in ``changes_df`` by applying ``update_fn`` to their existing rows."""
        if affected_partitions := [
            row[0] for row in changes_df.select(table.partition_by).distinct().collect()
        ]:
            existing_df = self.read(table, affected_partitions)
            self.replace_partitions(
                table,
                affected_partitions,
                update_fn(existing_df),
                estimate_sort_tasks(existing_df),
            )

    def replace_folders(
        self, table: Table, folders: list[str], rows: DataFrame
    ) -> WriteResult:
        """Replace the given folders of the table with ``rows``, which are written without repartitioning."""
        replaced_folders = set(folders)
        new_folders = self._write_as_dealt(
            table, conform_to_schema(rows, table), table.partition_by, COMPACTED_SUFFIX
        )
        with _folder_list_lock:
            retained_folders = [
                folder
                for folder in self.folders[table.name]
                if folder not in replaced_folders
            ]
            self.folders[table.name] = retained_folders + new_folders
        return WriteResult(
            new_folders, partial(self.store.read_folders, table, new_folders)
        )

    def commit(self, **notes: object) -> Release:
        """Publish the draft. Raises ``FileExistsError`` if another job has committed since the draft was started."""
        manifest = {
            "number": self.number,
            "folders": dict(self.folders),
            "notes": {**self.notes, **notes},
        }
        self.store.root.create_json(_release_file_path(self.number), manifest)
        logger.info("Published release %d of %s", self.number, self.store.root.path)
        return Release(self.store, **manifest)

    def _write(
        self, table: Table, rows: DataFrame, tasks: int | None, keep: list[str]
    ) -> WriteResult:
        rejection_type = dict(rows.dtypes).get(REJECTION_COLUMN)
        if rejection_type is None:
            folders = self._write_files(
                table, conform_to_schema(rows, table), table.partition_by, tasks
            )
            read_rejected = None
        else:
            folders, read_rejected = self._write_screened(
                table, rows, Field(REJECTION_COLUMN, rejection_type), tasks
            )
        self.folders[table.name] = keep + folders
        logger.info("Wrote %s for release %d", table.name, self.number)
        return WriteResult(
            folders, partial(self.store.read_folders, table, folders), read_rejected
        )

    def _write_screened(
        self, table: Table, rows: DataFrame, rejection_field: Field, tasks: int | None
    ) -> tuple[list[str], Callable]:
        partition_col = table.partition_by or "outcome"
        partition_expr = F.expr(
            f"if({REJECTION_COLUMN} IS NULL, {table.partition_by or 0}, {_QUARANTINE_PARTITION})"
        )
        rows = conform_to_schema(
            rows, dataclasses.replace(table, fields=(*table.fields, rejection_field))
        )
        folders = self._write_files(
            table, rows.withColumn(partition_col, partition_expr), partition_col, tasks
        )
        quarantine_folders = [
            folder
            for folder in folders
            if partition_of(folder) == _QUARANTINE_PARTITION
        ]

        def read_rejected() -> DataFrame:
            return self.store.read_folders(
                Table(table.name, (rejection_field,)), quarantine_folders
            ).select(f"{REJECTION_COLUMN}.*")

        return [
            folder for folder in folders if folder not in quarantine_folders
        ], read_rejected

    def _write_files(
        self, table: Table, rows: DataFrame, partition_by: str | None, tasks: int | None
    ) -> list[str]:
        if table.partition_by and table.sort_by:
            # Each file gets a contiguous sort range, which enables data skipping. The primary key splits skewed values.
            range_cols = [table.partition_by, *table.sort_by, *table.key]
            rows = (
                rows.repartitionByRange(tasks, *range_cols)
                if tasks
                else rows.repartitionByRange(*range_cols)
            )
        elif table.partition_by:
            # Unlike a repartition, a rebalance spreads a large partition over many tasks.
            rows = rows.hint("rebalance", table.partition_by)
        return self._write_as_dealt(table, rows, partition_by)

    def _write_as_dealt(
        self, table: Table, rows: DataFrame, partition_by: str | None, suffix: str = ""
    ) -> list[str]:
        folder = f"{table.name}/load={self.number}-{uuid.uuid4().hex[:12]}{suffix}"
        partition_cols = [partition_by] if partition_by else []
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        write_parquet(rows, self.store.root / folder, partition_cols)
        return (
            self.store.root.matching(f"{folder}/{partition_by}=*")
            if partition_cols
            else [folder]
        )


def publish(
    spark: SparkSession,
    root: str | None,
    table: Table,
    rows: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Overwrite one table in a store, commit, and return the table read back from storage."""
    draft = Store(spark, root).draft()
    draft.replace(table, rows, tasks)
    return draft.commit().read(table)
