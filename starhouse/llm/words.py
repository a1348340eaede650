"""Word tokenisation and shingling. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_SEED = 42


def windows(words: list[bytes], width: int) -> zip:
    """Return the sliding windows of ``width`` consecutive words, as tuples."""
    return zip(*[islice(words, offset, None) for offset in range(width)])


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``width`` words, in order.

    Words are ASCII-lowercased and joined with single spaces. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = map(b" ".join, windows(words, min(width, len(words))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
