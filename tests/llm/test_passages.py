import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse import session
from starhouse.llm import holders, passages
from starhouse.llm.compact_windows import (
    Intervals,
    build_compact_windows,
    compare_spans,
    rehash,
    hash_shingles,
)
from starhouse.llm.passages import (
    PassageSearchConfig,
    remove_duplicate_passages,
    find_duplicate_passages,
)
from tests.llm.corpus import documents, split_words, words
from tests.support.compare import to_sorted_rows


def find_verbatim_repeats(texts, length):
    """Return the (doc_id, word index) positions covered by a `length`-word n-gram seen in an earlier document."""
    first_doc_by_hash, positions = {}, set()
    for doc_id, text in enumerate(texts):
        tokens = split_words(text)
        for start in range(len(tokens) - length + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(tokens[start : start + length])), doc_id
                )
                != doc_id
            ):
                positions.update((doc_id, pos) for pos in range(start, start + length))
    return positions


def shingles(tokens, width):
    return {
        tuple(word.lower() for word in tokens[i : i + width])
        for i in range(len(tokens) - width + 1)
    }


def assert_complete_and_sound(spark, texts, search):
    duplicates = find_duplicate_passages(documents(spark, texts), search).collect()
    actual = {
        (row.doc_id, pos) for row in duplicates for pos in range(row.start, row.stop)
    }
    expected = find_verbatim_repeats(texts, search.min_words)
    assert expected and expected <= actual
    for row in duplicates:
        passage_shingles = shingles(
            split_words(texts[row.doc_id])[row.start : row.stop], search.shingle_words
        )
        source = split_words(texts[row.source_id])[row.source_start : row.source_stop]
        assert row.source_id < row.doc_id and row.similarity >= search.similarity
        assert len(
            passage_shingles & shingles(source, search.shingle_words)
        ) >= search.similarity * len(passage_shingles)


@pytest.mark.parametrize(("count", "width"), [(0, 5), (400, 1), (400, 3)])
def test_shingle_hashes_match_only_for_equal_words(count, width):
    rng = random.Random(width)
    fragments = ["a", "A", "é", "\0", "\x1c", "abcdefgh", "1234567", *" \t\n\v\f\r"]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(count)),
    ]
    tokenized = [text.encode().lower().split() for text in texts]
    expected = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    hashes, lengths = hash_shingles([text.encode() for text in texts], width)
    assert lengths.tolist() == list(map(len, expected))
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes, strict=True)))
    )


@pytest.mark.parametrize("distinct", [1, 3, 10**9])
def test_each_passage_maps_to_one_window_with_its_min_hash(distinct):
    lengths = np.array([0, 200, 9, 10, 11, 3000])
    width = 10
    hashes = rehash(np.random.default_rng(1).integers(distinct, size=lengths.sum()), 0)
    windows = build_compact_windows(hashes, lengths, width)
    actual = [
        (doc, i, min_hash)
        for doc, min_hash, start, stop in zip(*windows)
        for i in range(start, stop)
    ]
    hashes_by_doc = enumerate(np.split(hashes, np.cumsum(lengths)[:-1]))
    expected = [
        (doc, i, values[i : i + width].min())
        for doc, values in hashes_by_doc
        for i in range(len(values) - width + 1)
    ]
    assert sorted(actual) == expected
    assert len(windows.text) < 2.2 * len(hashes) / width


def test_interval_arithmetic():
    def to_list(intervals):
        return np.column_stack(intervals).tolist()

    intervals = Intervals(*np.array([(0, 0, 5), (0, 3, 8), (0, 8, 9), (1, 4, 6)]).T)
    assert to_list(intervals.overlaps(1)) == [[0, 0, 9], [1, 4, 6]]
    assert to_list(intervals.overlaps(2)) == [[0, 3, 5]]
    assert to_list(intervals.overlaps(1).without(intervals.overlaps(2))) == [
        [0, 0, 3],
        [0, 5, 9],
        [1, 4, 6],
    ]
    assert to_list(intervals.overlaps(3).overlaps(1)) == []
    assert intervals.hold_a_start_of(intervals.overlaps(2)).tolist() == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("count", [0, 1, 200])
def test_overlapping_pairs_match_brute_force(count):
    line, start, length = (
        np.random.default_rng(count).integers([0, 0, 1], [3, 100, 9], (count, 3)).T
    )
    stop = start + length
    left, right = Intervals(line, start, stop).overlapping_pairs()
    overlap = (
        (line[:, None] == line) & (start[:, None] < stop) & (stop[:, None] > start)
    )
    assert (
        sorted(map(sorted, zip(left, right)))
        == np.argwhere(np.triu(overlap, 1)).tolist()
    )
    assert (start[left] <= start[right]).all()


def test_duplicates_in_generated_corpus_match_brute_force(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_complete_and_sound(spark, texts, PassageSearchConfig())


def test_finds_all_exact_duplicates_when_every_shingle_is_common(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 120))) for _ in range(150)]
    assert_complete_and_sound(
        spark, texts, PassageSearchConfig(min_words=12, shingle_words=3, similarity=1.0)
    )


def test_finds_near_duplicates_when_shingles_first_occur_in_unrelated_documents(spark):
    originals = [[f"text{doc}word{i}" for i in range(120)] for doc in range(20)]
    copies = [
        ["changed" if i in (35, 85) else word for i, word in enumerate(tokens)]
        for tokens in originals
    ]
    unrelated = [tokens[i : i + 5] * 10 for tokens in originals for i in range(116)]
    texts = [" ".join(tokens) for tokens in [*unrelated, *originals, *copies]]
    duplicates = find_duplicate_passages(documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in duplicates} == {
        (copy_id, copy_id - len(copies))
        for copy_id in range(len(texts) - len(copies), len(texts))
    }
    positions = {
        (row.doc_id, pos) for row in duplicates for pos in range(row.start, row.stop)
    }
    assert len(positions) >= 0.99 * 120 * len(copies)


def test_template_variants_match_brute_force(spark):
    """Each variant of a synthetic template differs from the previous one at the listed word positions."""
    texts, similar_pairs = [], set()
    for template_id in range(150):
        tokens, shingles_by_doc = [f"family{template_id}word{i}" for i in range(50)], {}
        for step, edits in enumerate([(), (7, 14), (), (21,), (28, 35), (42,)]):
            tokens = [
                f"{word}edit{step}" if i in edits else word
                for i, word in enumerate(tokens)
            ]
            current = shingles(tokens, 5)
            similar_pairs |= {
                (len(texts), i)
                for i, prev in shingles_by_doc.items()
                if len(current & prev) >= 0.8 * len(current | prev)
            }
            shingles_by_doc[len(texts)] = current
            texts.append(" ".join(tokens))
    found_pairs = {
        (row.doc_id, row.source_id)
        for row in find_duplicate_passages(documents(spark, texts)).collect()
    }
    assert found_pairs <= similar_pairs
    actual, expected = (
        {doc_id for doc_id, i in pairs if texts[doc_id] != texts[i]}
        for pairs in (found_pairs, similar_pairs)
    )
    assert len(expected) == 300 and len(actual) >= 0.99 * len(expected)


def find_repeats_in_spans(spans, search):
    """Match each span's passages against earlier spans and return the duplicated (doc_id, word index) positions."""
    rows = [
        {
            "min_hash": 1,
            "doc_id": doc_id,
            "variant": 0,
            "start": 0,
            "span": span.tobytes(),
            "passages": query_offsets,
        }
        for doc_id, span in enumerate(spans)
        for query_offsets in (list(range(len(span) - search.width + 1)), None)
    ]
    matches = passages._search_candidate_sources(
        iter(pa.Table.from_pylist(rows).to_batches(70)), search
    )
    return {
        (row[0], pos)
        for columns in matches
        for row in zip(*columns)
        for pos in range(row[4], row[5])
    }


def test_avoids_pairwise_comparison_of_spans_just_below_threshold(monkeypatch):
    def spy_compare_spans(*args):
        comparisons.append(args)
        return compare_spans(*args)

    comparisons = []
    edits = 1000 + np.arange(300 * 7).reshape(-1, 7)
    variants = [
        np.r_[:20, edit, 27:46].astype("<u4")
        for edit in [*edits, [*edits[200, :2], *range(100, 105)]]
    ]
    monkeypatch.setattr(holders, "compare_spans", spy_compare_spans)
    assert find_repeats_in_spans(variants, PassageSearchConfig()) == {
        (300, pos) for pos in range(50)
    }
    assert len(comparisons) <= 2


@pytest.mark.parametrize(
    ("similarity", "distinct"), [(0.8, 10**6), (0.8, 40), (0.6, 25), (1.0, 6)]
)
def test_candidate_source_search_matches_brute_force(similarity, distinct):
    search = PassageSearchConfig(14, 3, similarity)
    rng = np.random.default_rng(distinct)
    spans = [rng.integers(distinct, size=22).astype("<u4")]
    while len(spans) < 150:
        parent = spans[rng.integers(len(spans))]
        offset = rng.integers(20)
        edit = rng.integers(distinct, size=rng.integers(4)).astype("<u4")
        if (
            search.width
            <= len(
                span := np.r_[parent[:offset], edit, parent[offset + rng.integers(4) :]]
            )
            < 24
        ):
            spans.append(span)
    expected = {
        (doc_id, start + i)
        for doc_id, span in enumerate(spans)
        for source in spans[:doc_id]
        for start in np.flatnonzero(
            compare_spans(span, source, search.width, similarity).similarity
            >= similarity
        )
        for i in range(search.min_words)
    }
    assert expected and find_repeats_in_spans(spans, search) == expected


def test_removes_duplicate_passages(spark):
    shared = words(1, 50)
    original = words(2, 120)
    short = words(3, 48)
    near_duplicate = [
        "changed" if i in (35, 85) else word for i, word in enumerate(original)
    ]
    tokens_by_doc = {
        0: shared[:30]
        + words(
            10, 40
        ),  # Partial overlaps make docs 0 and 1 the passage's first candidate sources
        1: words(11, 40) + shared[20:],
        2: words(12, 60) + shared,
        3: ["before", *shared, "after"],
        4: original,
        5: ["before", *near_duplicate, "after"],
        6: ["one", *short, "two"],
        7: ["three", *short, "four"],
        **{doc_id: [f"own{doc_id}", *shared] for doc_id in range(100, 400)},
    }
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_doc.items()]
    rows += [
        rows[2],
        rows[3],
        (None, rows[2][1]),
        (8, None),
        (3, "another text with the same id"),
    ]
    ids, texts = zip(*rows)
    result = defaultdict(list)
    columns = (
        "doc_id",
        "text",
        "n_removed_words",
        "n_repeated_words",
        "source_doc_ids",
    )
    for doc_id, *values in to_sorted_rows(
        remove_duplicate_passages(documents(spark, texts, ids)), *columns
    ):
        result[doc_id].append(tuple(values))

    assert result[2] == [(texts[2], 0, 50, [])] * 2
    assert result[3] == [(texts[-1], 0, 0, []), *[("before after", 50, 50, [2])] * 2]
    assert result[5] == [("before after", 120, 120, [4])]
    assert all(result[doc_id] == [(texts[doc_id], 0, 0, [])] for doc_id in (0, 1, 6, 7))
    assert all(
        result[doc_id] == [(f"own{doc_id} ", 50, 50, [2])] for doc_id in range(100, 400)
    )
    assert result[None] == [(texts[2], 0, 0, [])] and result[8] == [(None, 0, 0, [])]


def test_small_tables_do_not_write_one_file_per_shuffle_partition(
    spark, settings, monkeypatch
):
    def spy_write_parquet(df, path):
        write_parquet(df, path)
        file_counts.append(
            sum(
                pq.read_metadata(file).num_rows > 0
                for file in Path(path).glob("*.parquet")
            )
        )

    file_counts = []
    write_parquet = session.write_parquet
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(session, "write_parquet", spy_write_parquet)
    texts = [
        " ".join([f"own{doc_id}", *words(doc_id % 60, 80)]) for doc_id in range(300)
    ]
    result = remove_duplicate_passages(documents(spark, texts))
    assert dict(to_sorted_rows(result, "doc_id", "n_removed_words")) == {
        doc_id: 80 * (doc_id >= 60) for doc_id in range(300)
    }
    assert max(file_counts) == 1


def test_file_count_scales_with_row_count(spark):
    assert [
        passages._estimate_file_count(spark.range(count))
        for count in (0, 500_000, 4_500_000)
    ] == [1, 1, 5]


@pytest.mark.parametrize(
    "options", [{"min_words": 4}, {"min_agreeing": 7}, {"similarity": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        PassageSearchConfig(**options)
