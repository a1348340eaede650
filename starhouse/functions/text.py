"""String helpers. The source system ignores case and trailing spaces (U+0020), but is accent-sensitive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text_key(text: Column | str) -> Column:
    """Normalize ``text`` into a join or grouping key that follows the source system's equality rules.

    A plain string key allows hash joins and hash aggregates, which a collated column would prevent.
    """
    return F.lower(F.rtrim(text))


def label_sort_key(text: Column | str) -> Column:
    """Return a case-insensitive sort key for labels. Accented letters sort next to their base letters."""
    return F.collate(F.rtrim(text), "UNICODE_CI")


def text_length(text: Column | str) -> Column:
    """Count characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces from ``text``, preserving other whitespace."""
    return F.replace(text, F.lit(" "), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words as non-trailing spaces plus one. Line breaks are not delimiters, and empty text returns 1."""
    # A space is one byte, so byte lengths give the count without decoding the text.
    return F.octet_length(F.rtrim(text)) - F.octet_length(remove_spaces(text)) + 1


def map_values(
    text: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``text`` in a small mapping, ignoring case and trailing spaces."""
    entries = [
        F.lit(item)
        for key, value in mapping.items()
        for item in (key.rstrip(" ").lower(), value)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), normalize_text_key(text)),
        F.lit(default),
    )
