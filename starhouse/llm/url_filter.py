"""URL allow/block filtering by host and path, using a trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.expressions import unique_column_name, sanitize_text
from starhouse.llm.tasks import ColumnBatch, collect_in_blocks, apply_batch_udf
from starhouse.session import materialized

VERDICTS = ("allow", "block")
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_BLOCK_CHARS = 5_000_000


class RuleEntry(NamedTuple):
    """A rule stored in the trie. When several match a URL, the greatest in tuple order takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str


class _TrieNode:
    """A trie node. ``entries`` holds the rules that end here, keyed by the path suffix after the last slash."""

    __slots__ = ("children", "entries")

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.entries: dict[str, RuleEntry] = {}

    def along(self, keys: Iterable[str]) -> Iterator[_TrieNode]:
        """Yield this node and each descendant reached by following ``keys``, stopping at the first missing child."""
        node = self
        yield node
        for key in keys:
            if (node := node.children.get(key)) is None:
                return
            yield node


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


class RuleTrie:
    """A trie of (host, path, verdict) rules. The nodes are built lazily on each worker.

    A rule is keyed by its reversed host labels followed by its path segments. Each segment keeps its
    trailing slash, which a label cannot contain, so the two kinds of key never collide.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._rules = [tuple(rule) for rule in rules]
        self._tail_lengths = sorted(
            {len(path.rpartition("/")[2]) for _, path, _ in self._rules}
        )
        if invalid_verdicts := {verdict for _, _, verdict in self._rules} - set(
            VERDICTS
        ):
            raise ValueError(
                f"A rule's verdict must be allow or block, not {sorted(invalid_verdicts)}."
            )

    @cached_property
    def _root(self) -> _TrieNode:
        root = _TrieNode()
        for host, path, verdict in self._rules:
            *segments, tail = path.split("/")
            node = root
            for key in _reversed_host_labels(host) + [
                f"{segment}/" for segment in segments
            ]:
                node = node.children.get(key) or node.children.setdefault(
                    key, _TrieNode()
                )
            entry = RuleEntry(len(host + path), len(host), verdict, host + path)
            node.entries[tail] = max(entry, node.entries.get(tail, entry))
        return root

    def longest_match(self, host: str, path: str) -> RuleEntry | None:
        segments = path.split("/")
        matches = (
            node.entries.get(segment[:length])
            for domain_node in self._root.along(_reversed_host_labels(host))
            for node, segment in zip(
                domain_node.along(f"{segment}/" for segment in segments), segments
            )
            if node.entries
            for length in self._tail_lengths
        )
        return max(filter(None, matches), default=None)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _find_longest_matches(spark: SparkSession, trie: RuleTrie) -> Column:
    """Return a struct of the longest rule matches for the raw URL (``written``) and the normalised URL (``meant``)."""
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def match_batch(url_parts: pa.StructArray) -> ColumnBatch:
        hosts, paths, bare_hosts = (field.to_pylist() for field in url_parts.flatten())
        longest_match = broadcast_trie.value.longest_match
        raw_matches = list(map(longest_match, hosts, paths))
        normalised_matches = [
            (
                raw_match
                if bare_host == host and path
                else longest_match(bare_host, path or "/")
            )
            for raw_match, host, path, bare_host in zip(
                raw_matches, hosts, paths, bare_hosts
            )
        ]
        return raw_matches, normalised_matches

    bare_host_col = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:\d*+)?$", ""
    ).alias("bare_host")
    entry_type = "struct<length: int, host_length: int, verdict: string, rule: string>"
    return apply_batch_udf(
        spark,
        F.struct("host", "path", bare_host_col),
        match_batch,
        f"written {entry_type}, meant {entry_type}",
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    *,
    block_characters: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Add each ``url``'s ``host`` (ASCII-lowercased) and ``path``, the best matching ``rule``, and its ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest combined host and path takes precedence; ties go to the longer
    host, then to block. A null host or path in a rule is treated as empty and matches everything. Rules with a
    null verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict comes from the normalised URL: user info, port and trailing
    dot are removed and an empty path becomes ``/``, so that none of these can bypass a rule. If there is still no
    match, the verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path. Duplicate
    rows are preserved, and other columns pass through unless overwritten.

    The rules are broadcast to avoid shuffling the pages, in several passes if they exceed ``block_characters``.
    """
    if default not in VERDICTS:
        raise ValueError("default must be allow or block.")
    clean_rules_df = rules_df.where("verdict IS NOT NULL").select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    host, path = (
        F.regexp_extract(sanitize_text("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    result_df = pages_df.withColumns({"host": _ascii_lower(host), "path": path})
    match_col_name = unique_column_name(result_df, "best")
    best_match = F.col(match_col_name)
    for block_index, block in enumerate(
        collect_in_blocks(
            clean_rules_df,
            F.length(F.concat(*clean_rules_df.columns)),
            block_characters,
        )
    ):
        matches = _find_longest_matches(pages_df.sparkSession, RuleTrie(block))
        if block_index > 0:
            result_df = materialized(result_df)
            matches = F.struct(
                *[
                    F.greatest(best_match[field], matches[field]).alias(field)
                    for field in ("written", "meant")
                ]
            )
        result_df = result_df.withColumn(match_col_name, matches)
    verdict = F.coalesce(
        best_match["written"]["verdict"], best_match["meant"]["verdict"], F.lit(default)
    )
    return result_df.withColumns(
        {"rule": best_match["written"]["rule"], "verdict": verdict}
    ).drop(match_col_name)
