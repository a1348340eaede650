"""NumPy routines for passage search: compact windows, interval overlaps and span comparison.

A text is represented as a sequence of shingle hashes. A *passage* is ``width`` consecutive shingles,
identified by the position of its first shingle. All intervals are half-open.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LOW_32_BITS_MASK = 2**32 - 1
HASH_MULTIPLIER = (
    0x9E3779B1  # Odd, so that multiplying by it permutes the 32-bit integers
)
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)
PASSAGE_BATCH_SIZE = 8192


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded 64-bit hash function that uses the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts, ignoring ASCII case, and the word count per text.

    Words are read in 8-byte chunks, and each chunk is mixed with its distance from the end of the word.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_values = np.frombuffer(joined, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    starts, stops = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    chunk_counts = (stops - starts + 7) // 8
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(stops, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[
        chunk_offsets
    ] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        rehash(rehash(chunks, 0) + remaining_bytes, 0), first_chunk
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )


def hash_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all ``shingle_words``-word shingles, and the shingle count per text."""
    word_hashes, word_counts = _hash_words(texts)
    hashes = word_hashes.copy()
    for offset in range(1, shingle_words):
        hashes *= np.uint64(HASH_MULTIPLIER)
        hashes[:-offset] += word_hashes[offset:]
    remaining_words = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    return hashes[remaining_words >= shingle_words], np.maximum(
        word_counts - shingle_words + 1, 0
    )


class CompactWindows(NamedTuple):
    """Windows in which all passages of ``text`` from ``start`` up to ``stop`` share the same ``min_hash``."""

    text: np.ndarray
    min_hash: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> CompactWindows:
    """Group the passages of several concatenated texts by min-hash.

    The root of a range's Cartesian tree is its minimum hash, which is therefore the min-hash of every passage
    in the range that contains it; the ranges on either side are its subtrees. All trees are built together,
    level by level, until the ranges are shorter than a passage. This yields about ``2 / width`` windows per shingle.
    """
    offsets = np.cumsum(lengths) - lengths
    positions = (np.arange(len(hashes)) - np.repeat(offsets, lengths)).astype(np.uint64)
    # The low 32 bits encode the position of the minimum. Permuting them keeps the tree balanced for repetitive text.
    priorities = np.append(
        (hashes & ~np.uint64(LOW_32_BITS_MASK))
        | (positions * HASH_MULTIPLIER & LOW_32_BITS_MASK),
        np.uint64(0),
    )
    levels = []
    text_idx = np.arange(len(lengths))
    left = np.zeros_like(lengths)
    right = lengths
    while not levels or len(text_idx):
        fits_passage = right - left >= width
        text_idx = text_idx[fits_passage]
        left = left[fits_passage]
        right = right[fits_passage]
        ranges = (np.column_stack([left, right]) + offsets[text_idx, None]).ravel()
        root = (
            np.minimum.reduceat(priorities, ranges)[::2] * HASH_MULTIPLIER_INVERSE
            & LOW_32_BITS_MASK
        ).astype(np.int64)
        start = np.maximum(left, root - width + 1)
        last = np.minimum(root, right - width)
        levels.append((text_idx, hashes[offsets[text_idx] + root], start, last + 1))
        text_idx = np.repeat(text_idx, 2)
        left = np.column_stack([left, root + 1]).ravel()
        right = np.column_stack([root, right]).ravel()
    return CompactWindows(*map(np.concatenate, zip(*levels)))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


class KeyRuns:
    """Runs of consecutive equal keys. Like a window function, each method returns its run's aggregate for every row."""

    def __init__(self, keys: np.ndarray):
        is_run_start = mark_run_starts(keys)
        self._firsts = np.flatnonzero(is_run_start)
        self._group = np.cumsum(is_run_start) - 1

    def any(self, flags: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(flags, self._firsts)[self._group]

    def lowest(
        self, columns: Sequence[np.ndarray], mask: np.ndarray | bool = True
    ) -> list[np.ndarray]:
        """Return each run's lexicographic minimum of ``columns``, over the rows selected by ``mask``."""
        min_values = []
        for column in columns:
            masked_values = np.where(mask, column, np.iinfo(column.dtype).max)
            min_values.append(
                np.minimum.reduceat(masked_values, self._firsts)[self._group]
            )
            mask = mask & (column == min_values[-1])
        return min_values


class Intervals(NamedTuple):
    """Intervals partitioned by ``line``, which identifies an independent axis such as a single text."""

    line: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def where(self, mask: np.ndarray) -> Intervals:
        return Intervals(*[column[mask] for column in self])

    def on_one_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops on a single axis, with ``line`` packed into the high 32 bits."""
        base = self.line.astype(np.int64) << 32
        return base + self.start, base + self.stop

    def overlaps(self, min_depth: int) -> Intervals:
        """Return the sorted, maximal ranges in which every position is covered by at least ``min_depth`` intervals."""
        endpoints, inverse_idx = np.unique(
            np.concatenate(self.on_one_line()), return_inverse=True
        )
        depths = np.cumsum(np.bincount(inverse_idx, np.repeat([1, -1], len(self.line))))
        transitions = np.diff((depths >= min_depth).astype(np.int8), prepend=0)
        starts = endpoints[transitions > 0]
        stops = endpoints[transitions < 0]
        return Intervals(
            starts >> 32, starts & LOW_32_BITS_MASK, stops & LOW_32_BITS_MASK
        )

    def without(self, others: Intervals) -> Intervals:
        """Subtract ``others`` from these disjoint intervals. Swapping start and stop gives an interval negative depth."""
        negated = Intervals(others.line, others.stop, others.start)
        return Intervals(*map(np.concatenate, zip(self, negated))).overlaps(1)

    def cover(self, offsets: np.ndarray, min_depth: int = 1) -> np.ndarray:
        """Return a mask of positions covered by at least ``min_depth`` intervals, with lines delimited by ``offsets``."""
        start_counts, stop_counts = (
            np.bincount(offsets[self.line] + bound, minlength=offsets[-1] + 1)
            for bound in self[1:]
        )
        return np.cumsum(start_counts - stop_counts)[:-1] >= min_depth

    def hold_a_start_of(self, others: Intervals) -> np.ndarray:
        """Return a mask of the intervals that contain the start of any of ``others``, which must be sorted."""
        (starts, stops), (other_starts, _) = self.on_one_line(), others.on_one_line()
        return np.searchsorted(other_starts, stops) > np.searchsorted(
            other_starts, starts
        )

    def overlapping_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all overlapping interval pairs. The second starts no earlier than the first."""
        starts, stops = self.on_one_line()
        order = np.argsort(starts, kind="stable")
        next_idx = np.arange(1, len(order) + 1)
        counts = np.searchsorted(starts[order], stops[order]) - next_idx
        overlap_idx = np.arange(counts.sum()) + np.repeat(
            next_idx - (np.cumsum(counts) - counts), counts
        )
        return np.repeat(order, counts), order[overlap_idx]


def _moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
    )
    return prefix_sums[width:] - prefix_sums[:-width]


def hash_passages(shingles: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each passage's shingles."""
    return _moving_sums(rehash(shingles, 0), width)


def _find_first_positions(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``reference``, or -1 if it is absent."""
    order = np.argsort(reference, kind="stable")
    positions = order[
        np.minimum(np.searchsorted(reference[order], values), len(reference) - 1)
    ]
    return np.where(reference[positions] == values, positions, -1)


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity, treating each row as a set."""
    union_size = _count_distinct_per_row(np.hstack([left, right]))
    return (
        _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
    ) / union_size


def is_duplicate_candidate(
    is_shared: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Flag passages whose first and last shingles, and at least a ``threshold`` fraction of all shingles, are shared."""
    endpoints_shared = is_shared[: len(is_shared) - width + 1] & is_shared[width - 1 :]
    return endpoints_shared & (_moving_sums(is_shared, width) >= threshold * width)


class PassageComparison(NamedTuple):
    """Per-passage results for a span: the source passage compared (``partner``) and the Jaccard ``similarity``."""

    partner: np.ndarray
    similarity: np.ndarray
    identical: np.ndarray


def compare_spans(
    span: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> PassageComparison:
    """Compare each passage of ``span`` with an exact match in ``source``, or else one with the same first shingle.

    The similarity is zero unless the passage's first and last shingles, and at least a ``threshold`` fraction of
    all its shingles, occur in the source. This stops a match from extending into unrelated surrounding words.
    """
    match_positions = _find_first_positions(
        hash_passages(span, width), hash_passages(source, width)
    )
    is_identical = match_positions >= 0
    similarity = is_identical.astype(np.float64)
    anchors = _find_first_positions(span, source)
    candidates = np.flatnonzero(
        ~is_identical & is_duplicate_candidate(anchors >= 0, width, threshold)
    )
    match_positions[candidates] = np.minimum(anchors[candidates], len(source) - width)
    for batch_start in range(0, len(candidates), PASSAGE_BATCH_SIZE):
        batch = candidates[batch_start : batch_start + PASSAGE_BATCH_SIZE]
        left = sliding_window_view(span, width)[batch]
        right = sliding_window_view(source, width)[match_positions[batch]]
        similarity[batch] = jaccard_similarity(left, right)
    return PassageComparison(match_positions, similarity, is_identical)
