"""Detect and remove exact and near-duplicate passages across documents.

1. For each of several hash functions, a Cartesian tree groups a text's passages into compact windows that
   share a min-hash (Peng, Wang and Deng, SIGMOD 2023).
2. Each window is matched to the earliest window with the same min-hash, its *source*. Such a match is a hash
   collision (``ties`` in the code). Windows are never compared pairwise, so a passage shared by a million
   documents produces only a million collisions.
3. An interval join finds the spans where enough hash functions match a document to the same source.
4. In a large corpus, most shingles first occur in an unrelated document. When two overlapping windows have
   different sources, their overlap therefore becomes a *joint* window, matched to the earliest with both hashes.
5. Each candidate span from the previous two steps is verified against the source's shingles.
6. A document that contains only a fragment of a passage can still be chosen as its source. Passages whose
   collisions point to different sources, or to no identical passage, are therefore also matched by a digest of
   all their shingles.
7. Any passage that is still unmatched is compared with each of the other earlier documents that share its
   min-hashes, until one passes verification or none remain. Only documents that cannot pass are skipped.

Every exact duplicate is found. A near-duplicate is found with the probability that ``min_agreeing`` hash functions
agree on it, which is over 99% at the default threshold. It must begin and end with shingles from its source.

Documents are identified and ordered by ``doc_id`` and ``variant``, a hash of the text. Lower keys count as earlier.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.compact_windows import (
    PassageComparison,
    KeyRuns,
    Intervals,
    mark_run_starts,
    build_compact_windows,
    compare_spans,
    is_duplicate_candidate,
    hash_passages,
    rehash,
    hash_shingles,
)
from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.holders import CandidateSpanIndex
from starhouse.llm.sampling import sample_by_hash
from starhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_reduce_buckets,
    rebatch_by_key,
    with_batch_udf_columns,
)
from starhouse.llm.words import WORD_PATTERN
from starhouse.operators.skew import salted_lookup
from starhouse.session import (
    ROWS_PER_TASK,
    materialized,
    materialize_with_cleanup,
    short_lived_shuffles,
)

TARGET_SAMPLE_DOCUMENTS = 4000
HOT_HASH_MIN_SAMPLE_COUNT = 4
MAX_HOT_HASHES = 50_000
HASH_SUFFIX_MASK = (
    2**19 - 1
)  # low bits used as a prefilter to quickly rule out most non-hot hashes

SHINGLE_DTYPE = np.dtype("<u4")
DOC_SHINGLE_DTYPE = np.dtype(
    [("shingle", SHINGLE_DTYPE), ("doc_id", "<i8"), ("variant", "<i4")]
)
WINDOW_DTYPE = np.dtype(
    [
        ("min_hash", "<i8"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("stop", "<i4"),
        ("hot", "?"),
    ]
)
DOCUMENT = ["doc_id", "variant"]
SOURCE = ["source_id", "source_variant"]
PLACE = [*DOCUMENT, "start", "stop"]
SOURCE_PLACE = [*SOURCE, "source_start", "source_stop"]
CROSS_DOCUMENT_CONDITION = "doc_id <> source_id OR variant <> source_variant"

COLLISION_SCHEMA = (
    "doc_id long, variant int, start int, stop int, "
    "source_id long, source_variant int, source_start int, source_stop int"
)
# A span of shingles that may duplicate a span of its source. It can contain an exact duplicate only if it is
# ``fully_tied``, meaning that at least one of its passages collides under every hash function.
SPAN_SCHEMA = f"{COLLISION_SCHEMA}, fully_tied boolean"
DUPLICATE_SCHEMA = (
    "start int, stop int, source_start int, source_stop int, similarity double"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for the duplicate passage search.

    Two passages of ``min_words`` words are duplicates if their shingle sets meet the ``similarity`` threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 6
    min_agreeing: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_agreeing <= self.hash_functions
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_agreeing cannot exceed hash_functions."
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0, and 1 at most.")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


@dataclass(frozen=True)
class _DocumentSample:
    """A sample of about one in ``one_in`` documents, used only for partition sizing and skew handling."""

    one_in: int

    def of(self, df: DataFrame) -> DataFrame:
        return sample_by_hash(df, draw=F.xxhash64("doc_id"), one_in=self.one_in)

    def estimate(self, sample_count: int) -> int:
        """Extrapolate a count from the sample to the full table."""
        return sample_count * max(self.one_in, 1)


def _estimate_file_count(df: DataFrame) -> int:
    """Estimate the number of output files for a table whose size scales with ``df``.

    One file per shuffle partition would create thousands of small files, and on a mounted disk Hadoop may spawn
    several child processes for each. Arrays are sorted before repartitioning so that task retries are deterministic.
    """
    return df.count() // ROWS_PER_TASK + 1


def _generate_text_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[ColumnBatch]:
    for batch in batches:
        shingles, lengths = hash_shingles(
            batch["text"].to_pylist(), search.shingle_words
        )
        for seed in range(search.hash_functions):
            text_idx, min_hash, start, stop = build_compact_windows(
                rehash(shingles, seed), lengths, search.width
            )
            yield min_hash.view(np.int64), *[
                batch[name].to_numpy()[text_idx] for name in DOCUMENT
            ], start, stop


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _read_stored_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    return (
        [batch[name].to_numpy() for name in ("min_hash", *PLACE)] for batch in batches
    )


def _find_hot_hashes(sampled_windows: DataFrame) -> tuple[np.ndarray, int]:
    """Return the sample's frequent min-hashes and its total window count. Both only affect partitioning."""
    counts = sampled_windows.rollup("min_hash").count()
    frequent = counts.where(
        F.isnull("min_hash") | (F.col("count") >= HOT_HASH_MIN_SAMPLE_COUNT)
    )
    top_counts = dict(
        frequent.orderBy(F.desc("count"), "min_hash")
        .limit(MAX_HOT_HASHES + 1)
        .collect()
    )
    total = top_counts.pop(None, 0)
    return np.array(sorted(top_counts), np.int64), total


def _rows_differ(
    left_columns: Sequence[np.ndarray], right_columns: Sequence[np.ndarray]
) -> np.ndarray:
    return np.any(
        [
            left != right
            for left, right in zip(left_columns, right_columns, strict=True)
        ],
        axis=0,
    )


def _match_earliest_window(windows: np.ndarray) -> ColumnBatch:
    """Match each window to the earliest with the same hash, dropping windows that no other document can share."""
    windows = windows.take(np.argsort(windows["min_hash"]))
    min_hash, *location, is_hot = (
        np.ascontiguousarray(windows[name]) for name in WINDOW_DTYPE.names
    )
    hash_groups = KeyRuns(min_hash)
    doc_key = location[:2]
    source = hash_groups.lowest(location)
    is_later = _rows_differ(location, source)
    is_crowded = hash_groups.any(
        is_later & _rows_differ(doc_key, hash_groups.lowest(doc_key, is_later))
    )
    keep_idx = np.flatnonzero(
        is_hot | hash_groups.any(_rows_differ(doc_key, source[:2]))
    )
    return [
        column[keep_idx]
        for column in (min_hash, *location, *source, is_hot, is_crowded)
    ]


def _find_hash_collisions(
    df: DataFrame,
    generate_windows: Callable[..., Iterator[ColumnBatch]],
    sample: _DocumentSample,
) -> DataFrame:
    """Return windows whose min-hash occurs in multiple documents, with the location of its earliest window.

    Windows make up most of the data, so they are shuffled only once, before any columns are added. Windows with a
    ``hot`` hash are salted by document and get their source from a second, small aggregation. Any other hash is
    flagged as ``crowded`` if it still occurs in multiple documents after excluding its earliest window.
    """
    sampled_windows = map_batches(
        sample.of(df),
        generate_windows,
        "min_hash long, doc_id long, variant int, start int, stop int",
    )
    hot_hashes, sample_count = _find_hot_hashes(sampled_windows)

    def salt_hot_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ColumnBatch]]:
        is_hot_suffix = np.zeros(HASH_SUFFIX_MASK + 1, bool)
        is_hot_suffix[hot_hashes & HASH_SUFFIX_MASK] = True
        for min_hash, doc_id, *other_columns in generate_windows(batches):
            is_hot = is_hot_suffix[min_hash & HASH_SUFFIX_MASK]
            maybe_hot = min_hash[is_hot]
            is_hot[np.flatnonzero(is_hot)] = (
                hot_hashes.take(hot_hashes.searchsorted(maybe_hot), mode="clip")
                == maybe_hot
            )
            yield rehash(min_hash ^ doc_id * is_hot, 0), (
                min_hash,
                doc_id,
                *other_columns,
                is_hot,
            )

    schema = f"min_hash long, {COLLISION_SCHEMA}, hot boolean, crowded boolean"
    matched = materialized(
        map_reduce_buckets(
            df,
            salt_hot_hashes,
            WINDOW_DTYPE,
            sample.estimate(sample_count),
            _match_earliest_window,
            schema,
        )
    )
    hot_windows = matched.where("hot").drop(*SOURCE_PLACE)
    doc_hash = F.xxhash64(*DOCUMENT)
    earliest = F.when(
        F.min(doc_hash) != F.max(doc_hash), F.min(F.struct(*PLACE))
    ).alias("source")
    sources = (
        hot_windows.groupBy("min_hash")
        .agg(earliest)
        .dropna()
        .select("min_hash", "source.*")
    )
    sources = materialized(
        sources.toDF("min_hash", *SOURCE_PLACE).repartition(1)
    )  # at most MAX_HOT_HASHES rows
    return matched.where("NOT hot").unionByName(
        hot_windows.join(F.broadcast(sources), "min_hash")
    )


def _compute_source_spans(
    spans: Intervals, ties: Intervals, sources: Intervals, width: int
) -> Intervals:
    """For each span, return the range of source shingles that its passages collide with."""
    (span_starts, span_stops), (collision_starts, collision_stops) = (
        spans.on_one_line(),
        ties.on_one_line(),
    )
    span_idx = np.searchsorted(span_starts, collision_stops) - 1
    overlapping = np.flatnonzero(span_idx >= 0)
    overlapping = overlapping[
        collision_starts[overlapping] <= span_stops[span_idx[overlapping]] - width
    ]
    start = np.full(len(span_starts), np.iinfo(np.int32).max)
    stop = np.zeros(len(span_starts), np.int64)
    np.minimum.at(start, span_idx[overlapping], sources.start[overlapping])
    np.maximum.at(stop, span_idx[overlapping], sources.stop[overlapping] + width - 1)
    return Intervals(spans.line, start, stop)


def _join_intervals(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[ColumnBatch]:
    """Run the interval join over collisions sorted by ``doc_id``.

    Yields three kinds of rows: spans with a source, ambiguous spans without one, and joint windows. Only joint
    windows have a ``min_hash``.
    """
    stop_padding = search.width - 1
    for batch in rebatch_by_key(batches, "doc_id"):
        columns = [
            batch[name].to_numpy()
            for name in (*DOCUMENT, *SOURCE_PLACE, "start", "stop", "min_hash")
        ]
        order = np.lexsort(columns[::-1])
        distinct_idx = order[mark_run_starts(*[column[order] for column in columns])]
        (
            *doc_key,
            source_id,
            source_variant,
            source_start,
            source_stop,
            start,
            stop,
            min_hash,
        ) = (column[distinct_idx] for column in columns)
        is_doc_start = mark_run_starts(*doc_key)
        doc_idx, (doc_id, variant) = np.cumsum(is_doc_start) - 1, (
            column[is_doc_start] for column in doc_key
        )
        # Group the intervals by (document, source) pair, using the pair index as ``Intervals.line``.
        is_pair_start = mark_run_starts(doc_idx, source_id, source_variant)
        pair_offsets = np.flatnonzero(is_pair_start)
        pair_idx = np.cumsum(is_pair_start) - 1
        collisions = Intervals(pair_idx, start, stop)
        sources = Intervals(pair_idx, source_start, source_stop)
        doc_intervals = Intervals(doc_idx, start, stop)
        is_cross_doc = (source_id != doc_id[doc_idx]) | (
            source_variant != variant[doc_idx]
        )
        unanimous = collisions.where(is_cross_doc | (source_start == start)).overlaps(
            search.hash_functions
        )

        agreed = collisions.where(is_cross_doc).overlaps(search.min_agreeing)
        spans = agreed._replace(stop=agreed.stop + stop_padding).overlaps(1)
        source_spans = _compute_source_spans(spans, collisions, sources, search.width)
        collision_idx = pair_offsets[spans.line]
        yield (
            *(
                doc_id[doc_idx[collision_idx]],
                variant[doc_idx[collision_idx]],
                spans.start,
                spans.stop,
            ),
            *(
                source_id[collision_idx],
                source_variant[collision_idx],
                source_spans.start,
                source_spans.stop,
            ),
            *(spans.hold_a_start_of(unanimous), pa.nulls(len(collision_idx))),
        )

        fully_matched = doc_intervals.overlaps(search.hash_functions)
        ambiguous = fully_matched.without(
            unanimous._replace(line=doc_idx[pair_offsets[unanimous.line]])
        )
        nulls = pa.nulls(len(ambiguous.line))
        yield (
            *(
                doc_id[ambiguous.line],
                variant[ambiguous.line],
                ambiguous.start,
                ambiguous.stop + stop_padding,
            ),
            *[nulls] * 4,
            *(np.ones(len(nulls), bool), nulls),
        )

        overlaps = np.stack(doc_intervals.overlapping_pairs())
        left, right = overlaps[:, pair_idx[overlaps[0]] != pair_idx[overlaps[1]]]
        yield (
            *(
                doc_id[doc_idx[left]],
                variant[doc_idx[left]],
                start[right],
                np.minimum(stop[left], stop[right]),
            ),
            *[pa.nulls(len(left))] * 5,
            min_hash[left] ^ min_hash[right],
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans with the same source so that nothing is verified twice."""
    window_spec = Window.partitionBy(*DOCUMENT, *SOURCE).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*DOCUMENT, *SOURCE, "run")
        .agg(
            *[F.min(name).alias(name) for name in ("start", "source_start")],
            *[
                F.max(name).alias(name)
                for name in ("stop", "source_stop", "fully_tied")
            ],
        )
        .drop("run")
    )


def _build_candidate_spans(
    ties: DataFrame, sample: _DocumentSample, search: PassageSearchConfig, files: int
) -> DataFrame:
    """Build the spans to verify from the interval join and the collisions between its joint windows."""
    per_document = (
        ties.select(*PLACE, *SOURCE_PLACE, "min_hash")
        .repartition(*DOCUMENT)
        .sortWithinPartitions("doc_id")
    )
    join_fn = partial(_join_intervals, search=search)
    joined = materialized(
        map_batches(per_document, join_fn, f"{SPAN_SCHEMA}, min_hash long").repartition(
            files
        )
    )

    spans = joined.where("min_hash IS NULL").drop("min_hash")
    joint_windows = joined.where("min_hash IS NOT NULL").select(
        "min_hash", *DOCUMENT, "start", "stop"
    )
    stop_padding = search.width - 1
    joint_collisions = _find_hash_collisions(
        joint_windows, _read_stored_windows, sample
    ).select(*PLACE, *SOURCE_PLACE, F.lit(False))
    joint_spans = joint_collisions.toDF(*spans.columns).withColumns(
        {name: F.col(name) + stop_padding for name in ("stop", "source_stop")}
    )
    return _merge_overlapping_spans(
        spans.union(joint_spans.where(CROSS_DOCUMENT_CONDITION))
    ).repartition(files)


def _shingles(
    candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Compute ``shingles`` once per document referenced by the candidates, however often it is a source."""

    def hash_batch(batch: pa.Array) -> ColumnBatch:
        hashes, lengths = hash_shingles(batch.to_pylist(), search.shingle_words)
        return [
            [
                doc_hashes.tobytes()
                for doc_hashes in np.split(
                    hashes.astype(SHINGLE_DTYPE), np.cumsum(lengths)[:-1]
                )
            ]
        ]

    doc_keys = (
        candidates.select(*DOCUMENT)
        .union(candidates.select(*SOURCE).dropna())
        .distinct()
    )
    candidate_texts = texts.join(doc_keys, DOCUMENT, "left_semi").dropDuplicates(
        DOCUMENT
    )
    return with_batch_udf_columns(
        candidate_texts, F.col("text"), hash_batch, "shingles binary"
    ).drop("text")


def _slice_shingles(start: str, stop: str, stop_padding: int = 0) -> Column:
    item_size = SHINGLE_DTYPE.itemsize
    return F.substring(
        "shingles",
        F.col(start) * item_size + 1,
        (F.col(stop) - F.col(start) + stop_padding) * item_size,
    )


def _with_span_shingles(candidates: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add each candidate's shingles as the ``span`` and ``source_span`` columns."""
    source_shingles = shingles.toDF(*SOURCE, "shingles")
    with_source = salted_lookup(
        candidates, source_shingles, SOURCE, "left", spread_by="doc_id"
    )
    with_source = with_source.withColumn(
        "source_span", _slice_shingles("source_start", "source_stop")
    ).drop("shingles")
    return (
        with_source.join(shingles, DOCUMENT)
        .withColumn("span", _slice_shingles("start", "stop"))
        .drop("shingles")
    )


def _runs(
    match_idx: np.ndarray,
    comparison: PassageComparison,
    start: int,
    source_start: int,
    search: PassageSearchConfig,
) -> list[tuple]:
    """Return one duplicate range, in word offsets, for each run of verified passages in ``match_idx``."""
    source_starts = source_start + comparison.partner
    is_gap = (np.diff(match_idx) > search.min_words) | (
        np.abs(np.diff(source_starts[match_idx])) > search.min_words
    )
    return [
        (
            *(start + run[0], start + run[-1] + search.min_words),
            *(source_starts[run].min(), source_starts[run].max() + search.min_words),
            comparison.similarity[run].min(),
        )
        for run in np.split(match_idx, np.flatnonzero(is_gap) + 1)
        if len(run)
    ]


def _flatten_shingles(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the shingles of all rows into one array and return it with the row offsets."""
    return (
        np.frombuffer(b"".join(buffers), SHINGLE_DTYPE),
        np.cumsum([0, *map(len, buffers)]) // SHINGLE_DTYPE.itemsize,
    )


def _is_in(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(np.append(lookup_keys, np.iinfo(np.int64).max))
    return sorted_keys[sorted_keys.searchsorted(keys)] == keys


def _verify_candidates(
    candidates: pa.StructArray, search: PassageSearchConfig
) -> ColumnBatch:
    """Verify each candidate span against its source.

    Returns each span's duplicate ranges in word offsets, plus the starts and digests of its unresolved passages,
    which may have an exact match in another source. Most spans skip the detailed comparison because they either
    equal their source or share too few shingles with it for any passage to match.
    """
    spans, sources, starts, source_starts, fully_tied = (
        field.to_pylist() for field in candidates.flatten()
    )
    is_exact = [span == source for span, source in zip(spans, sources)]
    (shingles, offsets), (source_shingles, source_offsets) = (
        _flatten_shingles(
            [b"" if exact else span or b"" for span, exact in zip(buffers, is_exact)]
        )
        for buffers in (spans, sources)
    )
    row, source_row = (
        np.repeat(np.arange(len(spans)), np.diff(bounds))
        for bounds in (offsets, source_offsets)
    )
    passage_starts = np.flatnonzero(
        offsets[row + 1] - np.arange(len(row)) >= search.width
    )
    is_shared = _is_in(row << 32 | shingles, source_row << 32 | source_shingles)
    duplicates = [[] for _ in spans]
    is_unresolved = np.array(fully_tied, bool)[row]
    for i in np.flatnonzero(is_exact).tolist():
        n_words = len(spans[i]) // SHINGLE_DTYPE.itemsize + search.shingle_words - 1
        duplicates[i] = [
            (
                starts[i],
                starts[i] + n_words,
                source_starts[i],
                source_starts[i] + n_words,
                1.0,
            )
        ]
    for i in set(
        row[
            passage_starts[
                is_duplicate_candidate(is_shared, search.width, search.similarity)[
                    passage_starts
                ]
            ]
        ].tolist()
    ):
        span, source = (
            shingles[offsets[i] : offsets[i + 1]],
            source_shingles[source_offsets[i] : source_offsets[i + 1]],
        )
        comparison = compare_spans(span, source, search.width, search.similarity)
        if len(match_idx := np.flatnonzero(comparison.similarity >= search.similarity)):
            duplicates[i] = _runs(
                match_idx, comparison, starts[i], source_starts[i], search
            )
            is_unresolved[offsets[i] + np.flatnonzero(comparison.identical)] = False
    unresolved = passage_starts[is_unresolved[passage_starts]]
    list_offsets = pa.array(unresolved.searchsorted(offsets), pa.int32())
    shifts = np.array(starts, np.int64) - offsets[:-1]
    list_values = (unresolved + shifts[row[unresolved]]).astype(
        np.int32
    ), hash_passages(shingles, search.width).view(np.int64)[unresolved]
    return duplicates, *[
        pa.ListArray.from_arrays(list_offsets, values) for values in list_values
    ]


def _verified(candidates: DataFrame, search: PassageSearchConfig) -> DataFrame:
    duplicate_type = "struct<start: int, stop: int, source_start: int, source_stop: int, similarity: double>"
    schema = f"repeats array<{duplicate_type}>, open_starts array<int>, open_digests array<long>"
    udf_input = F.struct("span", "source_span", "start", "source_start", "fully_tied")
    verified = with_batch_udf_columns(
        candidates, udf_input, partial(_verify_candidates, search=search), schema
    )
    return verified.select(*DOCUMENT, *SOURCE, "repeats", "open_starts", "open_digests")


def _generate_unresolved_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield one window per passage left unresolved by verification, using its digest as the min-hash."""
    for batch in batches:
        row = _list_parent_indices(batch["open_starts"])
        digest, start = (
            batch[name].flatten().to_numpy() for name in ("open_digests", "open_starts")
        )
        yield digest, *[
            batch[name].to_numpy()[row] for name in DOCUMENT
        ], start, start + 1


def _merge_consecutive_matches(
    ties: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Merge each run of unresolved passages that match consecutive passages of another document into one range."""
    matched = (
        ties.select(*DOCUMENT, "start", *SOURCE, "source_start")
        .where(CROSS_DOCUMENT_CONDITION)
        .withColumn("shift", F.col("source_start") - F.col("start"))
    )
    window_spec = Window.partitionBy(*DOCUMENT, *SOURCE, "shift").orderBy("start")
    runs = matched.withColumn("run", F.col("start") - F.dense_rank().over(window_spec))
    return (
        runs.groupBy(*DOCUMENT, *SOURCE, "shift", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + search.min_words).alias("stop"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + search.min_words).alias("source_stop"),
            F.lit(1.0).alias("similarity"),
        )
        .drop("shift", "run")
    )


def _ranges_to_intervals(ranges: pa.ListArray) -> Intervals:
    """Convert lists of ranges to intervals, using the row index as ``Intervals.line``."""
    return Intervals(
        _list_parent_indices(ranges),
        *[ranges.flatten().field(name).to_numpy() for name in ("start", "stop")],
    )


def _locate_passage_shingles(
    passage_mask: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and row index of each shingle inside a passage selected by ``passage_mask``."""
    cumulative_starts = np.cumsum(
        np.append(np.zeros(width, bool), passage_mask), dtype=np.int32
    )
    positions = np.flatnonzero(cumulative_starts[width:] > cumulative_starts[:-width])
    return positions, np.searchsorted(offsets, positions, "right") - 1


def _find_novel_shingles(
    doc_windows: DataFrame, estimated_rows: int, search: PassageSearchConfig
) -> DataFrame:
    """Return the ``novel`` shingles that first occur in each document.

    Only passages covered by at least ``min_agreeing`` windows are considered.
    """

    def emit_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ColumnBatch]]:
        for batch in batches:
            shingles, offsets = _flatten_shingles(batch["shingles"].to_pylist())
            positions, row = _locate_passage_shingles(
                _ranges_to_intervals(batch["windows"]).cover(
                    offsets, search.min_agreeing
                ),
                offsets,
                search.width,
            )
            yield shingles[positions], (
                shingles[positions],
                *[batch[name].to_numpy()[row] for name in DOCUMENT],
            )

    def select_earliest_document(records: np.ndarray) -> ColumnBatch:
        records = records.take(np.argsort(records["shingle"]))
        shingle, *doc_key = (records[name] for name in DOC_SHINGLE_DTYPE.names)
        is_run_start = mark_run_starts(shingle)
        return [
            column[is_run_start]
            for column in (shingle.view("<i4"), *KeyRuns(shingle).lowest(doc_key))
        ]

    first_occurrences = map_reduce_buckets(
        doc_windows,
        emit_shingles,
        DOC_SHINGLE_DTYPE,
        estimated_rows,
        select_earliest_document,
        "shingle int, doc_id long, variant int",
    )
    return (
        first_occurrences.repartition(*DOCUMENT)
        .groupBy(*DOCUMENT)
        .agg(F.sort_array(F.collect_list("shingle")).alias("novel"))
    )


def _find_unresolved_windows(
    doc_windows: DataFrame,
    novel_shingles: DataFrame,
    duplicates: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return windows with ``passages`` that are not covered by ``duplicates`` but could still have a match.

    A passage qualifies only if enough of its shingles occur in earlier documents. This avoids comparing a common
    line, or the boundary of a common passage, with every document that contains it.
    """

    def find_unresolved_passages(
        batch: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        covered = _ranges_to_intervals(batch["covered"]).overlaps(1)
        is_unresolved = _ranges_to_intervals(batch["windows"]).cover(
            offsets, search.min_agreeing
        )
        is_unresolved &= ~covered._replace(
            stop=covered.stop - search.min_words + 1
        ).cover(offsets)
        positions, row = _locate_passage_shingles(is_unresolved, offsets, search.width)
        novel_keys = _list_parent_indices(batch["novel"]) << 32 | batch[
            "novel"
        ].flatten().to_numpy().view(SHINGLE_DTYPE)
        seen_earlier = np.zeros(len(shingles), bool)
        seen_earlier[positions] = ~_is_in(row << 32 | shingles[positions], novel_keys)
        is_candidate = is_duplicate_candidate(
            seen_earlier, search.width, search.similarity
        )
        return np.flatnonzero(is_unresolved[: len(is_candidate)] & is_candidate)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            (shingles, offsets), windows = _flatten_shingles(
                batch["shingles"].to_pylist()
            ), _ranges_to_intervals(batch["windows"])
            unresolved = find_unresolved_passages(batch, shingles, offsets)
            starts, stops = (
                offsets[windows.line] + windows.start,
                offsets[windows.line] + windows.stop,
            )
            slice_starts, slice_stops = unresolved.searchsorted(
                starts
            ), unresolved.searchsorted(stops)
            window_idx = np.flatnonzero(slice_stops > slice_starts)
            yield (
                batch["windows"].flatten().field("min_hash").take(window_idx),
                *[batch[name].take(windows.line[window_idx]) for name in DOCUMENT],
                windows.start[window_idx],
                [
                    shingles[starts[i] : stops[i] + search.width - 1].tobytes()
                    for i in window_idx
                ],
                [
                    (unresolved[slice_starts[i] : slice_stops[i]] - starts[i]).tolist()
                    for i in window_idx
                ],
            )

    covered_ranges = duplicates.groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("start", "stop")).alias("covered")
    )
    joined = doc_windows.join(novel_shingles, DOCUMENT, "left").join(
        covered_ranges, DOCUMENT, "left"
    )
    schema = "min_hash long, doc_id long, variant int, start int, span binary, passages array<int>"
    return map_batches(joined, emit_windows, schema)


def _search_candidate_sources(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[ColumnBatch]:
    """Match query rows, which have ``passages``, against earlier source rows, which do not.

    The input must be sorted by min-hash and document.
    """
    for batch in rebatch_by_key(batches, "min_hash"):
        spans = [
            np.frombuffer(span, SHINGLE_DTYPE) for span in batch["span"].to_pylist()
        ]
        doc_id, variant, start, passages = (
            batch[name].to_pylist() for name in (*DOCUMENT, "start", "passages")
        )
        duplicates = []
        group_offsets = [
            *np.flatnonzero(mark_run_starts(batch["min_hash"].to_numpy())),
            len(batch),
        ]
        for rows in map(range, group_offsets, group_offsets[1:]):
            source_rows = [row for row in rows if passages[row] is None]
            query_rows = [
                row
                for row in rows
                if passages[row] is not None and row > source_rows[0]
            ]
            if not query_rows:
                continue
            query_shingles = np.concatenate([spans[row] for row in query_rows])
            span_index = CandidateSpanIndex(
                [spans[row] for row in source_rows],
                query_shingles,
                search.width,
                search.similarity,
            )
            for row in query_rows:
                for source_idx, match_idx, comparison in span_index.matches(
                    spans[row], passages[row], bisect(source_rows, row)
                ):
                    source_row = source_rows[source_idx]
                    runs = _runs(
                        match_idx, comparison, start[row], start[source_row], search
                    )
                    duplicates += [
                        (
                            doc_id[row],
                            variant[row],
                            doc_id[source_row],
                            variant[source_row],
                            *run,
                        )
                        for run in runs
                    ]
        if duplicates:
            yield list(zip(*duplicates))


def _add_later_source_matches(
    duplicates: DataFrame,
    ties: DataFrame,
    shingles: DataFrame,
    search: PassageSearchConfig,
    files: int,
) -> DataFrame:
    """Add duplicates whose source is not the earliest window with their min-hash.

    Identical source spans are deduplicated, so only the first is compared.
    """
    later_windows = ties.where(F.struct(*PLACE) != F.struct(*SOURCE_PLACE))
    doc_hash = F.xxhash64(*DOCUMENT)
    hot_windows = later_windows.where("hot")
    multi_doc_hashes = (
        hot_windows.groupBy("min_hash")
        .agg((F.min(doc_hash) != F.max(doc_hash)).alias("several"))
        .where("several")
    )
    multi_doc_windows = later_windows.join(
        F.broadcast(multi_doc_hashes), "min_hash", "left"
    ).where("IF(hot, several, crowded)")
    windows_agg = F.sort_array(
        F.collect_set(F.struct("min_hash", "start", "stop"))
    ).alias("windows")
    windows = materialized(
        multi_doc_windows.repartition(*DOCUMENT)
        .groupBy(*DOCUMENT)
        .agg(windows_agg)
        .repartition(files)
    )
    doc_windows = windows.join(shingles, DOCUMENT)
    # Each hash function produces about one window per half passage.
    estimated_rows = (
        (windows.agg(F.sum(F.size("windows"))).first()[0] or 0)
        * search.width
        // (2 * search.min_agreeing)
    )
    novel_shingles = materialized(
        _find_novel_shingles(doc_windows, estimated_rows, search).repartition(files)
    )
    unresolved = materialized(
        _find_unresolved_windows(
            doc_windows, novel_shingles, duplicates, search
        ).repartition(files)
    )
    if unresolved.isEmpty():
        return duplicates

    source_windows = windows.select(*DOCUMENT, F.inline("windows")).join(
        unresolved.select("min_hash"), "min_hash", "left_semi"
    )
    spans = source_windows.join(shingles, DOCUMENT).withColumn(
        "span", _slice_shingles("start", "stop", search.width - 1)
    )
    distinct_spans = spans.groupBy("min_hash", "span").agg(
        F.min(F.struct(*DOCUMENT, "start")).alias("first")
    )
    combined = unresolved.unionByName(
        distinct_spans.select("min_hash", "span", "first.*"), allowMissingColumns=True
    )
    sorted_rows = combined.repartition("min_hash").sortWithinPartitions(
        "min_hash", *DOCUMENT, F.isnull("passages"), "start"
    )
    schema = f"doc_id long, variant int, source_id long, source_variant int, {DUPLICATE_SCHEMA}"
    new_duplicates = map_batches(
        sorted_rows, partial(_search_candidate_sources, search=search), schema
    )
    return duplicates.unionByName(materialized(new_duplicates.repartition(files)))


def _repeats(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        sanitize_text().cast("binary").alias("text"),
    )
    sample = _DocumentSample(texts.count() // TARGET_SAMPLE_DOCUMENTS)

    def match_earliest_sources() -> DataFrame:
        verified = materialized(
            _verified(_with_span_shingles(candidates, shingles), search).repartition(
                files
            )
        )
        digest_matches = _find_hash_collisions(
            verified.select(*DOCUMENT, "open_digests", "open_starts"),
            _generate_unresolved_windows,
            sample,
        )
        span_matches = verified.select(*DOCUMENT, *SOURCE, F.inline("repeats"))
        return span_matches.unionByName(
            _merge_consecutive_matches(digest_matches, search)
        ).repartition(files)

    with short_lived_shuffles(spark := docs.sparkSession):
        collisions = _find_hash_collisions(
            texts, partial(_generate_text_windows, search=search), sample
        )
        files = _estimate_file_count(collisions)
        candidates = materialize_with_cleanup(
            spark, partial(_build_candidate_spans, collisions, sample, search, files)
        )
        shingles = materialized(_shingles(candidates, texts, search).repartition(files))
        return _add_later_source_matches(
            materialize_with_cleanup(spark, match_earliest_sources),
            collisions,
            shingles,
            search,
            files,
        )


def find_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the word ranges in which a document duplicates an earlier one. Ranges may overlap.

    Words ``[start, stop)`` of ``doc_id`` duplicate words ``[source_start, source_stop)`` of ``source_id``, using
    zero-based offsets. ``similarity`` is the minimum over the passages in the range.
    Matching ignores ASCII case and differences in whitespace. Rows with a null id, or with text that is null or too
    short, are skipped. Identical rows count as one document and are not reported as duplicates of each other.
    """
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _repeats(docs, search)
    )
    return duplicates.drop("variant", "source_variant").distinct()


def _collect_ranges_per_document(duplicates: DataFrame) -> DataFrame:
    """Collect each document's ``removed`` word ranges, their ``sources``, and all of its ``repeated`` ranges."""
    both_sides = duplicates.selectExpr(
        "stack(2, doc_id, variant, start, stop, source_id, source_id, source_variant, source_start, source_stop, NULL)"
        " AS (doc_id, variant, start, stop, source_id)"
    )
    # This limits a source to one range per start word, however many documents duplicate it.
    ranges = both_sides.groupBy(*DOCUMENT, "source_id", "start").agg(
        F.max("stop").alias("stop")
    )
    per_document = ranges.groupBy(*DOCUMENT).agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("source_id"), F.struct("start", "stop")))
        ).alias("removed"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("repeated"),
        F.sort_array(F.collect_set("source_id")).alias("sources"),
    )
    return per_document.repartition(_estimate_file_count(duplicates))


def _merged(ranges: list[dict] | None) -> list[list[int]]:
    merged = []
    for start, stop in sorted(
        (word_range["start"], word_range["stop"]) for word_range in ranges or []
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _remove_word_ranges(
    text: str | None, removed: list[dict] | None, repeated: list[dict] | None
) -> tuple[str | None, int, int]:
    """Delete the ``removed`` words and their trailing whitespace. Return the text and both word counts."""
    if removed:
        words = re.findall(rf"\s*{WORD_PATTERN}\s*", text, re.ASCII)
        for start, stop in reversed(_merged(removed)):
            del words[start:stop]
        text = "".join(words)
    return text, *[
        sum(stop - start for start, stop in _merged(ranges))
        for ranges in (removed, repeated)
    ]


def remove_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from ``text`` in all but the earliest document.

    Adds ``n_removed_words``, ``n_repeated_words`` (which also counts words that later documents duplicate) and
    ``source_doc_ids`` (the source documents of the removed words). Every row is kept, even if all its words are
    removed. Text that is skipped or has nothing to remove is returned unchanged, including nulls.
    """

    def remove_ranges_batch(batch: pa.Array) -> ColumnBatch:
        return list(zip(*[_remove_word_ranges(**row) for row in batch.to_pylist()]))

    ranges = materialize_with_cleanup(
        docs.sparkSession, lambda: _collect_ranges_per_document(_repeats(docs, search))
    )
    ranges_col = unique_column_name(docs, "found")
    cleaned_text_col = unique_column_name(docs, "rest")
    doc_ranges = F.col(ranges_col)
    join_condition = (doc_ranges["doc_id"] == F.col("doc_id")) & (
        doc_ranges["variant"] == F.hash("text")
    )
    joined = docs.join(
        ranges.select(F.struct("*").alias(ranges_col)), join_condition, "left"
    )
    udf_input = F.struct(
        F.when(F.size(doc_ranges["removed"]) > 0, sanitize_text()).alias("text"),
        doc_ranges["removed"].alias("removed"),
        doc_ranges["repeated"].alias("repeated"),
    )
    cleaned = with_batch_udf_columns(
        joined,
        udf_input,
        remove_ranges_batch,
        f"{cleaned_text_col} string, n_removed_words long, n_repeated_words long",
    )
    output_columns = {
        "text": F.coalesce(cleaned_text_col, "text"),
        "source_doc_ids": F.coalesce(doc_ranges["sources"], F.array()),
    }
    return cleaned.withColumns(output_columns).drop(ranges_col, cleaned_text_col)
