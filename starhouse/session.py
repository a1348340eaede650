"""Spark session setup, materialization to shared storage and concurrent actions."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.files import Folder

T = TypeVar("T")
Job = Callable[..., DataFrame]

# Performance tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 1_000_000

_checkpoint_lock = threading.Lock()
_rows_folder: ContextVar[str | None] = ContextVar("rows_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` is left to spark-submit."""
    builder = SparkSession.builder.appName("starhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(get_shuffle_task_count(spark), spark.sparkContext.defaultParallelism)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a partition count from the row count of ``rows``, which should be cheap to count.

    Adaptive query execution never splits an aggregate or a sort, and sizes partitions by compressed bytes,
    which greatly underestimates the memory footprint of narrow rows.
    """
    return max(
        get_shuffle_parallelism(rows.sparkSession),
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the auto-broadcast join threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder inside ``spark.checkpoint.dir``.

    A cluster must name shared storage there. Only a local session, where there is one machine,
    falls back to a temporary folder, which it removes on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            temp_dir = tempfile.mkdtemp(prefix="starhouse-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as Parquet to ``folder``, which must not already exist."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder, partitionBy=list(partition_by) or None)


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    This truncates lineage like a checkpoint. Storing Parquet also enables downstream column pruning
    and gives Spark accurate size statistics for broadcast decisions.
    """
    return _write_and_read_back(rows, _new_rows_folder(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it materialized."""
    output_dir = _new_rows_folder(spark)
    with temporary_rows(spark):
        return _write_and_read_back(compute(), output_dir)


def _new_rows_folder(spark: SparkSession) -> str:
    return f"{_rows_folder.get() or get_checkpoint_root(spark)}/rows-{uuid.uuid4().hex[:12]}"


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files after each action instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def temporary_rows(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialized` wrote inside the block."""
    with Folder(spark, get_checkpoint_root(spark)).temporary_subfolder() as temp_dir:
        token = _rows_folder.set(temp_dir)
        try:
            yield
        finally:
            _rows_folder.reset(token)


def leaves_no_rows(job: Job) -> Job:
    """Decorate a job to delete its intermediate tables on return. Its result must read only stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_rows(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def leaves_only_its_result(job: Job) -> Job:
    """Decorate a job with many or large intermediate tables to materialize its result and then delete them."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
