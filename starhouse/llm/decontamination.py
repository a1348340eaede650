"""Benchmark decontamination by approximate substring matching with a bounded edit distance.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every occurrence of the item
contains at least one piece exactly. A single Aho-Corasick automaton finds the pieces of all items, and the text
around each hit is verified with Myers' bit-parallel edit distance algorithm (JACM 1999).

Most hits are false positives, so they are prefiltered. By the same argument, some *group* of g adjacent pieces
has fewer than g edits. A group fits in a machine word, so this check can be vectorized across all hits.
Neither step introduces false negatives.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.tasks import collect_in_blocks, apply_batch_udf
from starhouse.session import materialized

DEFAULT_ERROR_PERCENT = 10
MAX_BLOCK_CHARS = 2_000_000

WORD_BITS = 64
PREFILTER_ALPHABET_SIZE = 128  # Number of character buckets in the prefilter; collisions can only lower a distance
HIT_BATCH_SIZE = 8192


def normalize_text(text: str) -> str:
    """Lowercase the text and collapse whitespace to single spaces between words."""
    return " ".join(text.lower().split())


def myers_distances(eq_masks: Iterable, last_row) -> Iterator:
    """For each text position, yield the minimum edit distance between a pattern and a substring ending there.

    ``eq_masks`` holds, for each text character, a bitmask of its positions in the pattern, and ``last_row`` is the
    pattern's last index. Both are arbitrary-precision integers, or ``uint64`` arrays to batch many short patterns.
    """
    pattern_mask = ((1 << last_row) - 1) << 1 | 1
    vert_pos = pattern_mask
    vert_neg = 0
    distance = last_row + 1
    for eq_mask in eq_masks:
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & pattern_mask
        vert_neg = horiz_pos & diag_zero & pattern_mask
        yield distance


def _build_char_bitmasks(pattern: str) -> dict[str, int]:
    bitmasks = defaultdict(int)
    for position, char in enumerate(pattern):
        bitmasks[char] |= 1 << position
    return bitmasks


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    return min(
        myers_distances(
            map(_build_char_bitmasks(pattern).__getitem__, text), len(pattern) - 1
        ),
        default=len(pattern),
    )


# ``in_item`` and ``in_group`` are a piece's end offsets in its item and group. ``slack`` is the group's edit limit.
_PIECE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("item", "in_item", "group", "in_group", "group_length", "slack")
    ]
)


class _PieceIndex:
    """Index of benchmark item pieces, used to find candidate match positions."""

    def __init__(self, texts: Sequence[str], edit_limits: Sequence[int]):
        entries_by_piece, groups = defaultdict(list), []
        for item_idx, (text, max_edits) in enumerate(zip(texts, edit_limits)):
            boundaries = [
                len(text) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            pieces_per_group = max(WORD_BITS // (boundaries[1] + 1), 1)
            for pieces in np.array_split(
                range(max_edits + 1), max_edits // pieces_per_group + 1
            ):
                end = boundaries[pieces[-1] + 1]
                start = max(
                    boundaries[pieces[0]], end - WORD_BITS
                )  # For an oversized piece, the suffix is sufficient
                for piece in pieces:
                    piece_end = boundaries[piece + 1]
                    entry = (
                        item_idx,
                        piece_end,
                        len(groups),
                        piece_end - start,
                        end - start,
                        len(pieces) - 1,
                    )
                    entries_by_piece[text[boundaries[piece] : piece_end]].append(entry)
                groups.append(text[start:end])

        self._equalities = np.zeros((len(groups), PREFILTER_ALPHABET_SIZE), np.uint64)
        for row, group in zip(self._equalities, groups):
            for char, bitmask in _build_char_bitmasks(group).items():
                row[ord(char) % PREFILTER_ALPHABET_SIZE] |= np.uint64(bitmask)
        self._pieces = np.array(
            [entry for entries in entries_by_piece.values() for entry in entries],
            _PIECE_DTYPE,
        )
        self._first_piece = np.cumsum([0, *map(len, entries_by_piece.values())])
        self._automaton = ahocorasick.Automaton()
        for key_id, piece_text in enumerate(entries_by_piece):
            self._automaton.add_word(piece_text, key_id)
        self._automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit end, item index, item start assuming no edits) for each hit that passes the prefilter."""
        char_buckets = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") % PREFILTER_ALPHABET_SIZE
        ).astype(np.uint8)
        hits = self._automaton.iter(text)
        while batch := list(itertools.islice(hits, HIT_BATCH_SIZE)):
            last_positions, key_ids = np.array(batch).T
            offsets = self._first_piece[key_ids]
            counts = self._first_piece[key_ids + 1] - self._first_piece[key_ids]
            piece_idx = np.arange(counts.sum()) + np.repeat(
                offsets - (np.cumsum(counts) - counts), counts
            )
            pieces = self._pieces[piece_idx]
            ends = np.repeat(last_positions + 1, counts)
            is_candidate = (
                self._group_distances(char_buckets, pieces, ends) <= pieces["slack"]
            )
            pieces = pieces[is_candidate]
            ends = ends[is_candidate]
            yield from zip(
                ends.tolist(),
                pieces["item"].tolist(),
                (ends - pieces["in_item"]).tolist(),
            )

    def _group_distances(
        self, char_buckets: np.ndarray, pieces: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        starts = ends - pieces["in_group"] - pieces["slack"]
        row_offsets = pieces["group"] * PREFILTER_ALPHABET_SIZE
        steps = range((pieces["group_length"] + 2 * pieces["slack"]).max())
        eq_masks = (
            self._equalities.take(
                row_offsets + char_buckets.take(starts + step, mode="clip")
            )
            for step in steps
        )
        min_distances = pieces["group_length"].astype(np.uint64)
        for distances in myers_distances(eq_masks, min_distances - 1):
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances


class BenchmarkMatcher:
    """Matches texts against benchmark ``items``, given as (id, text) pairs. Each worker builds its own index."""

    def __init__(
        self,
        items: Iterable[tuple[int | None, str]],
        error_percent: int = DEFAULT_ERROR_PERCENT,
    ):
        if not 0 <= error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99.")
        self._ids = defaultdict(set)
        for item_id, text in items:
            if normalized_text := normalize_text(text):
                self._ids[normalized_text].add(item_id)
        self._texts = list(self._ids)
        self._budgets = [len(text) * error_percent // 100 for text in self._texts]

    @cached_property
    def _index(self) -> _PieceIndex:
        return _PieceIndex(self._texts, self._budgets)

    def match(self, texts: Sequence[str]) -> list[list[tuple[int | None, int]]]:
        """For each text, return the id and minimum edit distance of every matching item."""
        texts = [normalize_text(text) for text in texts]
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        candidate_starts = defaultdict(set)
        for end, item_idx, start in (
            self._index.candidates("\n".join(texts)) if self._texts else ()
        ):
            row = offsets.searchsorted(end) - 1
            candidate_starts[row, item_idx].add(start - offsets[row])
        matches = [[] for _ in texts]
        for (row, item_idx), starts in candidate_starts.items():
            if (
                distance := self._least_distance(item_idx, texts[row], starts)
            ) <= self._budgets[item_idx]:
                matches[row] += [
                    (item_id, distance) for item_id in self._ids[self._texts[item_idx]]
                ]
        return matches

    def _least_distance(self, item_idx: int, text: str, starts: set[int]) -> int:
        """Return the minimum edit distance in the windows around ``starts``, merging overlaps to avoid rescanning."""
        pattern = self._texts[item_idx]
        max_edits = self._budgets[item_idx]
        windows = []
        for start in sorted(starts):
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                low = windows.pop()[0]
            windows.append((low, high))
        return min(
            substring_edit_distance(pattern, text[low:high]) for low, high in windows
        )


def _match_benchmark_items(spark: SparkSession, matcher: BenchmarkMatcher) -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(matcher)
    schema = "matches array<struct<item_id: long, distance: int>>"
    return apply_batch_udf(
        spark,
        sanitize_text(),
        lambda texts: [broadcast_matcher.value.match(texts.to_pylist())],
        schema,
    )["matches"]


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = DEFAULT_ERROR_PERCENT,
    *,
    block_characters: int = MAX_BLOCK_CHARS,
    column: str = "matches",
) -> DataFrame:
    """Add ``column``, a sorted array of the ``item_id`` and minimum edit ``distance`` of each matching benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Both sides are normalized with :func:`normalize_text`,
    and an item of n characters allows up to ``n * error_percent // 100`` edits. The items are broadcast to avoid
    shuffling the corpus. If they exceed ``block_characters``, the corpus is scanned once per block of items.

    Null or blank items and texts never match, and duplicate items count once. Rows are matched independently,
    so duplicates are preserved. Other columns pass through unless overwritten.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    for block_idx, block in enumerate(
        collect_in_blocks(items_df, F.length("text") + 1, block_characters)
    ):
        matches = _match_benchmark_items(
            docs.sparkSession, BenchmarkMatcher(block, error_percent)
        )
        if block_idx > 0:
            docs = materialized(docs)
            matches = F.concat(F.col(column), matches)
        docs = docs.withColumn(column, F.sort_array(F.array_distinct(matches)))
    return docs


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = DEFAULT_ERROR_PERCENT
) -> DataFrame:
    """Return, unchanged, the rows where :func:`with_benchmark_matches` finds no match. Null and empty texts are kept."""
    matches_col = unique_column_name(docs, "matches")
    return (
        with_benchmark_matches(docs, benchmark, error_percent, column=matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )
