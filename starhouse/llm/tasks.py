"""Helpers for running Python code in Spark tasks with bounded batch and broadcast sizes."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.llm.expressions import with_struct_fields
from starhouse.session import get_shuffle_parallelism, new_scratch_folder
from starhouse.sources.files import Folder

# Spark's default batch sizes assume short rows. These settings apply only if the session has not set them.
TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

RECORD_BATCH_SIZE = 200_000
BUCKETS_PER_TASK = 8
MIN_RECORDS_PER_BUCKET = 50_000

ColumnBatch = Sequence[Sequence]

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def _prepare_session(spark: SparkSession) -> None:
    """Configure small batch sizes and ship this library to the executors, which may not have it installed."""
    for key, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _shipping_lock:
        if spark.sparkContext.applicationId not in _shipped_to:
            folder = Folder(spark, new_scratch_folder(spark, "code"))
            folder.create("starhouse-modules.zip", _zip_library())
            spark.sparkContext.addPyFile(folder.uri("starhouse-modules.zip"))
            _shipped_to.add(spark.sparkContext.applicationId)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_batch_udf(
    spark: SparkSession,
    input_col: Column,
    batch_fn: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> Column:
    """Apply ``batch_fn`` to each Arrow batch of ``input_col`` and return a struct column.

    ``batch_fn`` must return one column per field of the DDL string ``schema``.
    """
    _prepare_session(spark)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(values), arrow_schema).to_struct_array()

    return F.arrow_udf(process_batch, struct_type)(input_col)


def with_batch_udf_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add the output fields of :func:`apply_batch_udf` as columns. Only ``input_col`` is sent to Python."""
    return with_struct_fields(
        df, apply_batch_udf(df.sparkSession, input_col, batch_fn, schema)
    )


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's Arrow batches and return the column batches it yields as a DataFrame."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in map_fn(batches)
        ),
        schema,
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Re-split batches sorted by the integer column ``key_col`` so that no key spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        if last_key_start := keys.searchsorted(keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_reduce_buckets(
    df: DataFrame,
    map_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ColumnBatch]]
    ],
    record_dtype: np.dtype,
    estimated_records: int,
    reduce_fn: Callable[[np.ndarray], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Hash-partition small records into buckets and apply ``reduce_fn`` to one or more complete buckets at a time.

    ``map_fn`` yields the records' hashes and columns. Many records from the same bucket are packed into each
    shuffled row, because Spark's per-row overhead far exceeds the cost of a record's few bytes. The bucket count
    grows with ``estimated_records`` to keep bucket sizes bounded.
    """
    num_partitions = max(
        get_shuffle_parallelism(df.sparkSession),
        estimated_records // (RECORD_BATCH_SIZE * BUCKETS_PER_TASK),
    )
    num_buckets = min(
        num_partitions * BUCKETS_PER_TASK,
        estimated_records // MIN_RECORDS_PER_BUCKET + 1,
    )

    def serialize_buckets(buffered: list[tuple[np.ndarray, np.ndarray]]) -> ColumnBatch:
        bucket_ids, records = map(np.concatenate, zip(*buffered))
        payload = records.take(np.argsort(bucket_ids, kind="stable")).tobytes()
        bucket_sizes = np.bincount(bucket_ids)
        offsets = [
            0,
            *np.cumsum(bucket_sizes[bucket_sizes > 0] * record_dtype.itemsize).tolist(),
        ]
        return np.flatnonzero(bucket_sizes), [
            payload[start:stop] for start, stop in zip(offsets, offsets[1:])
        ]

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffered, num_buffered = [], 0
        for hashes, columns in map_fn(batches):
            records = np.empty(len(hashes), record_dtype)
            for name, column in zip(record_dtype.names, columns, strict=True):
                records[name] = column
            bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
            buffered.append((bucket_ids, records.view(f"V{record_dtype.itemsize}")))
            if (num_buffered := num_buffered + len(hashes)) >= RECORD_BATCH_SIZE:
                yield serialize_buckets(buffered)
                buffered, num_buffered = [], 0
        if num_buffered:
            yield serialize_buckets(buffered)

    def unpack_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            yield reduce_fn(
                np.frombuffer(b"".join(batch["records"].to_pylist()), record_dtype)
            )

    packed_df = map_batches(df, map_and_pack, "bucket int, records binary")
    return map_batches(
        packed_df.repartition(num_partitions, "bucket").sortWithinPartitions("bucket"),
        unpack_and_reduce,
        schema,
    )


def collect_in_blocks(
    df: DataFrame, row_size: Column, max_block_size: int
) -> Iterator[list[Row]]:
    """Collect the distinct rows of a lookup table one block at a time, always yielding at least one block.

    Before any of the rows are collected, each block is checked to have either a single row or a total ``row_size``
    of at most ``max_block_size``. Each block can therefore be broadcast regardless of the table's size.
    """
    df = df.distinct()
    num_blocks = 1
    while True:
        block_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks))
        block_stats = (
            df.groupBy(block_col.alias("block"))
            .agg(F.sum(row_size).alias("size"), F.count("*").alias("rows"))
            .collect()
        )
        if all(
            stats.rows == 1 or stats.size <= max_block_size for stats in block_stats
        ):
            break
        num_blocks *= 2
    for block_id in sorted(stats.block for stats in block_stats) or [0]:
        yield df.where(block_col == block_id).collect()
