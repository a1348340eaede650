import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starhouse.llm.jobs import quality_rule_verdicts
from starhouse.llm.line_rules import (
    LINE_RULES,
    apply_quality_rules,
    clean_lines,
    with_text_statistics,
)
from tests.llm.corpus import collect_by_id, documents, generate_prose, split_words

LINES = {
    "A plain sentence.": None,
    'She asked: "Why?" And then the line broke off': None,
    "这是一个句子。后面还有": None,
    "R&D costs rose by 5%.": None,
    "Really?! Yes!": None,
    " \t": None,
    "Just a heading": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "Win### big$$$ now&&& today.": "punctuation",
    "Home | News | About us | Contact.": "navigation",
    "Home › Sport › Football": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "Please read our privacy policy. " + "It is discussed here at length. " * 8: None,
}


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    duplicate_line_count = sum(
        line in lines[:index] for index, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\n",
        "\n",
        "\r\n",
        "é😀",
        "\xa0",
        "\x1c",
        "\x0b",
        "#<",
    ]
    texts = [None, ""] + [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)
    ]
    rows = sorted(with_text_statistics(documents(spark, texts)).collect())
    assert [row[2:] for row in rows] == list(map(plain_statistics, texts))


def test_removed_line_is_attributed_to_first_violated_rule(spark):
    for row in clean_lines(documents(spark, list(LINES))).collect():
        violated_rules = [name for name in LINE_RULES if row[f"n_{name}_lines"]]
        expected = (
            ([LINES[row.text]], "", 1.0) if LINES[row.text] else ([], row.text, 0.0)
        )
        assert (violated_rules, row.clean_text, row.lost_share) == expected, row.text


def test_documents_are_filtered_by_fraction_of_text_removed(spark):
    sentence = "One two three four five six seven eight nine and ten, truly."
    texts = [
        f"{sentence}\n{'x' * 40}",
        f"{sentence}\n{'x' * 41}",
        "Too short.",
        f"{sentence}\n{sentence}",
        None,
    ]
    rows = sorted(apply_quality_rules(documents(spark, texts)).collect())
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
        *[(True, False)] * 3,
    ]
    assert (rows[0].clean_text, rows[0].lost_share) == (sentence, pytest.approx(0.4))


def test_clean_lines_accepts_custom_rules(spark):
    text = generate_prose(0, 60)
    cleaned_df = clean_lines(
        documents(spark, [f"> quoted\n{text}"]),
        {"quote": lambda line: line.startswith(">")},
    )
    assert collect_by_id(cleaned_df, "clean_text") == [text] and collect_by_id(
        cleaned_df, "n_quote_lines"
    ) == [1]


def test_job_agrees_with_quality_labels(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = (
        quality_rule_verdicts(spark, corpus_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in rows if doc_id in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
