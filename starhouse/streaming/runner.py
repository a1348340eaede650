"""Helpers for reading a log as a stream and committing its micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import date_key, timestamp_to_date, month_key
from starhouse.plans import model
from starhouse.session import materialized, temporary_rows
from starhouse.sources.redelivery import filter_new_rows
from starhouse.sources.schema import Table, parse_ddl_fields
from starhouse.sources.store import Draft, Release, Store

MAX_BYTES_PER_BATCH = 256 * 2**30
UNLIMITED_FILE_AGE = "36500d"  # by default, Spark would ignore a file moved in a week after it was written


def read_landing_stream(
    spark: SparkSession, table: Table, landing_dir: str
) -> DataFrame:
    """Stream the files that land in ``<landing_dir>/<table>.parquet``, using the declared schema."""
    reader = spark.readStream.schema(table.ddl).options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
    )
    # A glob pattern works whether the path is a directory, a single file or does not exist yet.
    return reader.parquet(f"{landing_dir}/{{{table.name}.parquet}}")


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None,
) -> Release:
    """Commit one release per micro-batch, resuming from the checkpoint recorded in the store.

    Without ``every``, process the available files and return. With a trigger interval such as
    ``"5 minutes"``, run until stopped.
    """
    # The checkpoint path is recorded in the release, so rebuilding the warehouse also resets the stream.
    release = store.latest()
    checkpoint_key = f"{name}_progress"
    checkpoint_path = release.notes.get(
        checkpoint_key, f"_streams/{name}-{release.number}"
    )

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        draft = store.draft()
        with temporary_rows(store.spark):
            process_batch(draft, batch)
        draft.commit(**{checkpoint_key: checkpoint_path})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    writer.start(checkpointLocation=store.root / checkpoint_path).awaitTermination()
    return store.latest()


def append_deduplicated(
    draft: Draft, table: Table, df: DataFrame, source_batch: DataFrame | None = None
) -> DataFrame:
    """Append and return the log rows that are not yet in ``table`` (see :func:`filter_new_rows`)."""
    return draft.append(
        table, filter_new_rows(draft, table, df.select(*table.columns), source_batch)
    ).rows()


def id_ledger_table(name: str, id_col: str) -> Table:
    """Define a table of the ids that a stream has processed, partitioned by export day."""
    return Table(
        name,
        parse_ddl_fields(f"{id_col} bigint, export_date date, export_day int"),
        partition_by="export_day",
    )


def deduplicate_batch(draft: Draft, ledger: Table, batch: DataFrame) -> DataFrame:
    """Return the batch's previously unseen rows and record their ids and export dates in ``ledger``."""
    new_rows = materialized(
        filter_new_rows(
            draft, ledger, batch.withColumn("export_day", date_key("export_date"))
        )
    )
    draft.append(ledger, new_rows)
    return new_rows


def month_partition(time_col: Column | str) -> Column:
    """Return the month key of ``time_col``, clamped to the calendar so bad timestamps cannot inflate the partition count."""
    return month_key(
        F.least(
            F.greatest(timestamp_to_date(time_col), F.lit(model.CALENDAR_START)),
            F.lit(model.CALENDAR_END),
        )
    )
