import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.decontamination import (
    BenchmarkMatcher,
    decontaminate,
    normalize_text,
    substring_edit_distance,
    with_benchmark_matches,
)
from starhouse.llm.jobs import benchmark_contamination
from tests.llm.corpus import collect_by_id, documents, generate_prose
from tests.support.compare import to_sorted_rows


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using row-wise dynamic programming."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, max_edits, alphabet):
    """Return ``text`` with up to ``max_edits`` random insertions, deletions or substitutions."""
    chars = list(text)
    for _ in range(max_edits):
        position = rng.randrange(len(chars) + 1)
        chars[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé😀", max_size=200))
def test_myers_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_percent", [0, 1, 10, 25])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh á😀"])
def test_matcher_agrees_with_brute_force(error_percent, alphabet):
    rng = random.Random(error_percent)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    items = [
        normalize_text(random_text(length)) or "a"
        for length in (1, 9, 10, 30, 63, 64, 65, 130, 200)
    ]
    edit_counts = [
        (item, rng.randint(0, 2 + len(item) * error_percent // 45))
        for item in items * 6
    ]
    variants = [
        apply_random_edits(rng, item, edits, alphabet) for item, edits in edit_counts
    ]
    texts = [
        random_text(rng.choice([0, 40])) + variant + random_text(rng.choice([0, 40]))
        for variant in variants
    ]
    for text, matches in zip(
        texts, BenchmarkMatcher(enumerate(items), error_percent).match(texts)
    ):
        distances = [
            (item_id, reference_edit_distance(item, normalize_text(text)))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            pair
            for pair in distances
            if pair[1] <= len(items[pair[0]]) * error_percent // 100
        ]


@pytest.mark.parametrize("block_characters", [10**6, 400])
def test_edge_case_items_and_documents_with_single_or_multiple_blocks(
    spark, block_characters
):
    first = generate_prose(1, 30)
    second = generate_prose(2, 30)
    items = [(1, first), (1, first), (2, second), (None, second), (3, None), (4, " ")]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    texts = [
        f"{generate_prose(3, 99)} {first.upper()}",
        f"{second[:50]}#{second[50:]}\n{first}",
        first[:90],
        first[90:],
        None,
    ]
    matched_df = with_benchmark_matches(
        documents(spark, texts), benchmark_df, block_characters=block_characters
    )
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in collect_by_id(matched_df, "matches")
    ]
    assert actual == [[(1, 0)], [(None, 1), (1, 0), (2, 1)], [], [], []]
    assert to_sorted_rows(
        decontaminate(documents(spark, texts), benchmark_df), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_empty_benchmark_removes_no_documents(spark):
    empty_benchmark_df = documents(spark, []).withColumnRenamed("doc_id", "item_id")
    assert decontaminate(documents(spark, ["a", None]), empty_benchmark_df).count() == 2


def test_job_flags_all_verbatim_matches_and_few_other_documents(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    verbatim = np.array([any(item in text for item in items) for text in texts])
    flagged = np.array(
        collect_by_id(benchmark_contamination(spark, corpus_dir), "contaminated")
    )
    assert (
        verbatim.any()
        and flagged[verbatim].all()
        and flagged.sum() <= 1.2 * verbatim.sum()
    )
