"""Candidate search over all spans that share a min-hash, for passages that did not match the earliest span."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from starhouse.llm.compact_windows import (
    PassageComparison,
    mark_run_starts,
    compare_spans,
    jaccard_similarity,
)

MAX_UNINDEXED_CANDIDATES = 64
MAX_CELLS_PER_BATCH = 2**18
FLOAT_TOLERANCE = 1e-9

SpanMatch = tuple[int, np.ndarray, PassageComparison]


class CandidateSpanIndex:
    """Index of the spans that share one min-hash, numbered from the earliest. Only ``query_shingles`` are indexed.

    Two filters prune candidates before verification, and neither produces false negatives. The inverted index
    selects candidates that contain one of a passage's rarest shingles. An overlap filter then keeps those that
    share enough shingles with the passage in the window where they would be compared.
    """

    def __init__(
        self,
        spans: Sequence[np.ndarray],
        query_shingles: np.ndarray,
        width: int,
        threshold: float,
    ):
        self._spans = spans
        self._width = width
        self._threshold = threshold
        query_shingles = np.sort(query_shingles)
        self._sought = query_shingles[mark_run_starts(query_shingles)]
        self._lengths = np.array(list(map(len, spans)), np.int32)
        valid_mask = np.arange(self._lengths.max()) < self._lengths[:, None]
        shingles = np.concatenate(spans)
        padded = np.zeros(valid_mask.shape, shingles.dtype)
        padded[valid_mask] = shingles
        self._shingles = padded.copy()
        padded[:, ::-1].sort()
        self._repeats = ((padded[:, 1:] == padded[:, :-1]) & valid_mask[:, 1:]).sum(
            axis=1
        )

        # Encode each shingle as its index in the sorted query shingles. All other shingles share one extra code.
        codes = self._sought.searchsorted(shingles)
        other_code = len(self._sought)
        codes[self._sought.take(codes, mode="clip") != shingles] = other_code
        self._codes = np.full(valid_mask.shape, other_code, np.int32)
        self._codes[valid_mask] = codes
        self._slots = np.full(other_code + 1, -1)
        self._first_holder = np.full(other_code + 1, len(spans))
        np.minimum.at(
            self._first_holder, codes, np.repeat(np.arange(len(spans)), self._lengths)
        )
        self._most_repeats = np.maximum.accumulate(self._repeats).tolist()

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The inverted index: a sorted key for each distinct (code, span) pair, and the span id of each key."""
        span_ids, positions = np.nonzero(self._codes < len(self._sought))
        keys = np.sort(
            self._codes[span_ids, positions].astype(np.int64) * len(self._spans)
            + span_ids
        )
        keys = keys[mark_run_starts(keys)]
        return keys, keys % len(self._spans)

    def _fewest_shared(self, repeats: np.ndarray | int) -> np.ndarray | float:
        """Return the minimum overlap of two similar passages, given that ``repeats`` of their shingles are repeats."""
        return (
            self._threshold * (2 * self._width - repeats) / (1 + self._threshold)
            - FLOAT_TOLERANCE
        )

    def _possible(
        self, codes: np.ndarray, passages: np.ndarray, min_overlap: float, limit: int
    ) -> np.ndarray:
        """Probe the inverted index and return a candidate mask over the first ``limit`` spans.

        A matching span must contain a passage's first and last shingles, and one of its rarest shingles.
        """
        keys, span_ids = self._index
        starts, ends = (
            keys.searchsorted(codes * len(self._spans) + bound) for bound in (0, limit)
        )
        sizes = (ends - starts)[passages[:, None] + np.arange(self._width)]
        rarest = np.argsort(sizes, kind="stable")[
            :, : self._width - math.ceil(min_overlap) + 1
        ]
        strategy = np.argmin(
            [
                sizes[:, 0],
                sizes[:, -1],
                np.take_along_axis(sizes, rarest, 1).sum(axis=1),
            ],
            axis=0,
        )
        probes = passages[:, None] + np.choose(
            strategy[:, None], [0, self._width - 1, rarest]
        )
        mask = np.zeros(limit, bool)
        for start, end in set(
            zip(starts[probes].ravel().tolist(), ends[probes].ravel().tolist())
        ):
            mask[span_ids[start:end]] = True
        return mask

    def _plausible(
        self, codes: np.ndarray, passages: np.ndarray, span_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (passage, candidate) pairs that share enough shingles in the comparison window."""
        width = self._width
        max_length = self._codes.shape[1]
        self._slots[codes] = np.arange(len(codes))
        positions = np.full(
            (len(codes) + 1, len(span_ids)), -1, np.min_scalar_type(-max_length - 1)
        )
        positions[
            self._slots[self._codes[span_ids]], np.arange(len(span_ids))[:, None]
        ] = np.arange(max_length)
        positions = positions[self._slots[codes][passages[:, None] + np.arange(width)]]
        self._slots[codes] = -1

        offset = np.minimum(positions[:, :1], self._lengths[span_ids] - width).astype(
            positions.dtype
        )
        span_overlap = (positions >= 0).sum(axis=1, dtype=positions.dtype)
        window_overlap = ((positions >= offset) & (positions < offset + width)).sum(
            axis=1, dtype=positions.dtype
        )
        repeats = self._repeats[span_ids]
        query_repeats = len(codes) - len(set(codes.tolist()))
        mask = np.where(repeats, span_overlap, window_overlap) >= self._fewest_shared(
            repeats + query_repeats
        )
        mask &= (
            (span_overlap >= self._threshold * width)
            & (positions[:, 0] >= 0)
            & (positions[:, -1] >= 0)
        )

        # Overlap counts are a weak filter when shingles repeat, so compute the Jaccard similarity of those pairs.
        row, column = np.nonzero(mask & (repeats + query_repeats > 0))
        if len(row):
            query = self._sought[codes[passages[row, None] + np.arange(width)]]
            span_id = span_ids[column]
            start = np.minimum(
                (self._shingles[span_id] == query[:, :1]).argmax(axis=1),
                self._lengths[span_id] - width,
            )
            candidate = self._shingles[
                span_id[:, None], start[:, None] + np.arange(width)
            ]
            mask[row, column] = jaccard_similarity(query, candidate) >= self._threshold
        return mask | (span_overlap == width)

    def _settling(
        self,
        span: np.ndarray,
        codes: np.ndarray,
        pending: set[int],
        span_ids: np.ndarray,
    ) -> Iterator[SpanMatch]:
        """Verify candidates in order, yielding each match and removing its passages from ``pending`` in place."""
        while pending and len(span_ids):
            passages = np.array(sorted(pending))
            batch_size = MAX_CELLS_PER_BATCH // (len(passages) * self._width) + 1
            batch_ids = span_ids[:batch_size]
            span_ids = span_ids[batch_size:]
            pair_mask = self._plausible(codes, passages, batch_ids)
            while pair_mask.any():
                column = pair_mask.any(axis=0).argmax()
                comparison = compare_spans(
                    span, self._spans[batch_ids[column]], self._width, self._threshold
                )
                matched = pair_mask[:, column] & (
                    comparison.similarity[passages] >= self._threshold
                )
                pair_mask[matched] = pair_mask[:, column] = False
                if matched.any():
                    pending.difference_update(passages[matched].tolist())
                    yield int(batch_ids[column]), passages[matched], comparison

    def _earliest(
        self, span: np.ndarray, codes: np.ndarray, passages: list[int], limit: int
    ) -> dict[int, int]:
        """Map each passage to its earliest matching span, if any. Spans are searched in exponentially growing ranges."""
        width = self._width
        loose_bound = self._threshold * self._width
        repeats = len(codes) - len(set(codes.tolist()))
        tight_bound = max(self._fewest_shared(repeats), loose_bound)
        min_overlap = max(
            self._fewest_shared(repeats + self._most_repeats[limit - 1]), loose_bound
        )
        seen = (self._first_holder[codes] < limit).tobytes()
        pending = {
            i
            for i in passages
            if seen[i]
            and seen[i + width - 1]
            and seen.count(1, i, i + width) >= min_overlap
        }
        earliest = {}
        start = 0
        stop = min(MAX_UNINDEXED_CANDIDATES, limit)
        while pending and start < limit:
            span_ids = np.arange(start, stop)
            if start:
                pending_array = np.array(list(pending))
                mask = self._possible(codes, pending_array, tight_bound, stop)
                if self._repeats[start:stop].any():
                    mask |= self._possible(codes, pending_array, loose_bound, stop) & (
                        self._repeats[:stop] > 0
                    )
                span_ids = span_ids[mask[start:]]
            for span_id, matched, _ in self._settling(span, codes, pending, span_ids):
                earliest |= dict.fromkeys(matched.tolist(), span_id)
            start, stop = stop, min(16 * stop, limit)
        return earliest

    def matches(
        self, span: np.ndarray, passages: list[int], limit: int
    ) -> Iterator[SpanMatch]:
        """Yield the id, matched passages and comparison for each source among the first ``limit`` spans.

        Candidates are generated one passage at a time, and each is assigned every pending passage that it matches,
        so adjacent passages share a source.
        """
        codes = self._sought.searchsorted(span)
        earliest = self._earliest(span, codes, passages, limit)
        pending = set(earliest)
        unchecked = np.ones(limit, bool)
        for passage in passages:
            if pending and (passage in pending or passage not in earliest):
                stop = earliest.get(passage, limit - 1) + 1
                unchecked[: min(map(earliest.get, pending))] = False
                mask = self._possible(
                    codes, np.array([passage]), self._threshold * self._width, stop
                )
                span_ids = np.flatnonzero(mask & unchecked[:stop])
                unchecked[span_ids] = False
                yield from self._settling(span, codes, pending, span_ids)
