"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lose too much text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.expressions import let, sanitize_text, with_struct_fields
from starhouse.llm.tasks import ColumnBatch, with_batch_udf_columns
from starhouse.llm.words import WORD_PATTERN, windows

SYMBOL_CHARS = "#*$%&|<>"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]”’»]*(?:\s|$)|[。！？]"""
MENU_SEPARATOR_PATTERN = r"\s[|•·›»>/]\s"

# Phrases that indicate legal notices or web page boilerplate when they appear in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
MAX_BOILERPLATE_LENGTH = 200


def badly_punctuated(line: Column) -> Column:
    """Flag lines with no sentence ending, or with at least three symbols or doubled marks that exceed 10% of the line."""
    noise_count = F.regexp_count(line, F.lit(f"[{SYMBOL_CHARS}!?](?<![^!?][!?])"))
    return ~line.rlike(SENTENCE_END_PATTERN) | (
        noise_count > F.greatest(F.length(line) / 10, F.lit(2))
    )


def navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: lines with three or more entries that average at most four words each."""

    def is_menu(n_entries: Column) -> Column:
        return (n_entries >= 3) & (
            F.regexp_count(line, F.lit(WORD_PATTERN)) - (n_entries - 1) <= 4 * n_entries
        )

    return let(F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1, is_menu)


def boilerplate(line: Column) -> Column:
    """Flag short lines that contain one of the ``BOILERPLATE_PHRASES``."""

    def has_phrase(lowercase_line: Column) -> Column:
        return reduce(
            or_, [lowercase_line.contains(phrase) for phrase in BOILERPLATE_PHRASES]
        )

    return (F.length(line) <= MAX_BOILERPLATE_LENGTH) & let(F.lower(line), has_phrase)


LineRules = Mapping[str, Callable[[Column], Column]]

LINE_RULES: LineRules = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": badly_punctuated,
}


def clean_lines(docs: DataFrame, rules: LineRules = LINE_RULES) -> DataFrame:
    """Add ``clean_text``, the lines that pass every rule, and ``lost_share``, the fraction of characters removed.

    ``n_<rule>_lines`` counts the lines removed by each rule; a line that violates several is attributed to the first.
    Lines without words are kept. A null or empty text produces an empty ``clean_text`` and a ``lost_share`` of zero.
    """

    def evaluate_line(line: Column) -> Column:
        violation = F.coalesce(
            *[F.when(rule(line), name) for name, rule in rules.items()],
            F.lit(None).cast("string"),
        )
        return F.struct(
            line.alias("line"),
            F.when(line.rlike(WORD_PATTERN), violation).alias("broken"),
        )

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines["line"], ""))

    def summarise(lines: Column) -> Column:
        def count_violations(name: str) -> Column:
            return F.size(
                F.filter(lines["broken"], lambda violation: violation == name)
            ).cast("long")

        passed = F.filter(lines, lambda result: result["broken"].isNull())
        failed = F.filter(lines, lambda result: result["broken"].isNotNull())
        return F.struct(
            F.array_join(passed["line"], "\n").alias("clean_text"),
            F.when(F.size(failed) > 0, count_chars(failed) / count_chars(lines))
            .otherwise(0.0)
            .alias("lost_share"),
            *[count_violations(name).alias(f"n_{name}_lines") for name in rules],
        )

    return with_struct_fields(
        docs, let(F.transform(F.split(sanitize_text(), "\n"), evaluate_line), summarise)
    )


def _count_repeated_words(words: list[bytes], width: int) -> int:
    """Count the words covered by n-grams of ``width`` words that occur more than once."""
    ngrams = list(windows(words, width))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(width)))


def with_text_statistics(docs: DataFrame, window_words: int = 5) -> DataFrame:
    """Add statistics computed on the uncleaned text. All are zero for a null or empty text.

    The columns are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words in n-grams of ``window_words``
    words that occur more than once, including the first occurrence.
    """

    def compute_stats(text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(words),
            len(b"".join(words).decode()),
            len(text) - len(text.translate(None, SYMBOL_CHARS.encode())),
            len(lines) - len(set(lines)),
            _count_repeated_words(words, window_words),
        )

    def compute_batch_stats(texts: pa.Array) -> ColumnBatch:
        return list(zip(*map(compute_stats, texts.to_pylist())))

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_batch_udf_columns(
        docs, sanitize_text().cast("binary"), compute_batch_stats, schema
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: LineRules = LINE_RULES,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_lost_share: float = 0.4,
) -> DataFrame:
    """Add the columns of :func:`with_text_statistics` and :func:`clean_lines`, and two boolean flags.

    ``base_failed`` flags texts that are too short or too repetitive before cleaning, including null and empty ones.
    ``kept`` flags the remaining texts if cleaning removes at most ``max_lost_share``. A value equal to a limit passes.
    Rows are evaluated independently, so duplicates are preserved; other columns pass through unless overwritten.
    """
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    stats_df = clean_lines(with_text_statistics(docs), rules)
    return stats_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("lost_share") <= max_lost_share),
        }
    )
