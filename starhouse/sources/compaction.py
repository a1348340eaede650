"""Compaction of the small files produced by appends to a store."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starhouse.operators.constraints import IntegrityError
from starhouse.session import run_concurrently
from starhouse.sources.schema import Table
from starhouse.sources.store import COMPACTED_SUFFIX, Draft, Release, partition_of

TARGET_FILE_BYTES = 128 * 2**20
MAX_UNCOMPACTED_FOLDERS = 8


class FolderFiles(NamedTuple):
    """The count and total size in bytes of a folder's data files."""

    folder: str
    count: int
    size: int


def list_files_by_partition(
    release: Release, table: Table
) -> dict[int | None, list[FolderFiles]]:
    """Return file stats for a table's published folders by partition (None if unpartitioned), oldest first."""
    stats_by_partition = defaultdict(list)
    for folder in release.folders.get(table.name, []):
        file_count, size_bytes, _ = release.store.root.signature(folder)
        stats_by_partition[partition_of(folder) if table.partition_by else None].append(
            FolderFiles(folder, file_count, size_bytes)
        )
    return stats_by_partition


def _select_compaction_candidates(
    folder_stats: list[FolderFiles], target_bytes: int
) -> list[FolderFiles]:
    """Select folders whose mean file size is below half the target, skipping a lone file or lone compacted folder."""
    candidates = [
        stats for stats in folder_stats if 2 * stats.size < stats.count * target_bytes
    ]
    return (
        candidates
        if len(candidates) > 1
        or any(
            stats.count > 1 and COMPACTED_SUFFIX not in stats.folder
            for stats in candidates
        )
        else []
    )


def _compute_checksum(df: DataFrame) -> Row:
    row_hash = F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns])
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first()


def compact(draft: Draft, table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into files of about ``target_bytes``, in the table's sort order.

    Folders of large files are not rewritten. Raises :class:`IntegrityError` if the row count or checksum changes.
    """
    partitions = list_files_by_partition(draft, table).items()
    candidates_by_partition = {
        partition: candidates
        for partition, folder_stats in partitions
        if (candidates := _select_compaction_candidates(folder_stats, target_bytes))
    }
    if not candidates_by_partition:
        return
    original_folders = [
        stats.folder
        for candidates in candidates_by_partition.values()
        for stats in candidates
    ]
    original_df = draft.store.read_folders(table, original_folders)

    def compact_partition(candidates: list[FolderFiles]) -> list[str]:
        folders = [stats.folder for stats in candidates]
        partition_df = draft.store.read_folders(table, folders)
        num_files = round(sum(stats.size for stats in candidates) / target_bytes)
        # Coalesce when the data fits in one file, to avoid a shuffle.
        output_df = (
            partition_df.repartitionByRange(num_files, *table.sort_by, *table.key)
            if num_files > 1
            else partition_df.coalesce(1)
        )
        return draft.replace_folders(table, folders, output_df).folders

    actions = [
        partial(compact_partition, candidates)
        for candidates in candidates_by_partition.values()
    ]
    compacted_folders = [
        folder
        for written_folders in run_concurrently(draft.spark, actions)
        for folder in written_folders
    ]
    if _compute_checksum(
        draft.store.read_folders(table, compacted_folders)
    ) != _compute_checksum(original_df):
        raise IntegrityError(f"Merging the files of {table.name} changed its rows.")


def compact_recent_appends(
    draft: Draft, table: Table, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Keep a table of partial results small by merging its most recent appends with ``combine``.

    Compaction is size-tiered: an older folder is included only once the newer ones add up to its size. Each
    row is therefore rewritten a logarithmic number of times, and a small batch leaves most of the table untouched.
    """
    if len(draft.folders[table.name]) > MAX_UNCOMPACTED_FOLDERS:
        folders, _, sizes = zip(*list_files_by_partition(draft, table)[None])
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        recent_folders = list(folders[start_index:])
        draft.replace_folders(
            table,
            recent_folders,
            combine(draft.store.read_folders(table, recent_folders)),
        )
