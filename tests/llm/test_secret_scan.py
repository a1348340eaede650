"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starhouse.llm.jobs import read_corpus_table, secret_spans
from starhouse.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from tests.llm.corpus import collect_by_id, documents

IDENTIFIERS = """
getElementsByClassName AbstractSingletonProxyFactoryBean maximum_retry_interval_seconds DEFAULT_CONNECTION_TIMEOUT
internationalization usr/local/share/applications content-security-policy NullPointerException annual_report_2023
test_that_nothing_changes ConcurrentModificationException responsibilities state-of-the-art-results
""".split()


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return RandomnessModel.train(
        generate_labelled_samples(read_corpus_table(spark, "documents", corpus_dir))
    )


def known_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7ZZ41",
        "ab12" * 4,
    ]
    texts = [None, "", "token=secret: abcdefghi", "toKen=12345678 " * 3000]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    spans_per_doc = collect_by_id(
        find_secrets(documents(spark, texts), model), "secrets"
    )
    pattern_matches = [
        [tuple(span.values()) for span in spans if span["kind"] != "random"]
        for spans in spans_per_doc
    ]
    assert pattern_matches == list(map(known_spans, texts))


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    texts = [
        f"é {value} here" for value in [*keys, *IDENTIFIERS, "1234567890123456789012"]
    ]
    spans_per_doc = collect_by_id(
        find_secrets(documents(spark, texts), model), "secrets"
    )
    detected = [
        {"kind": "random", "start": 2, "end": 2 + len(key)} in spans
        for key, spans in zip(keys, spans_per_doc)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert not any(spans_per_doc[len(keys) :])


def test_randomness_score_follows_training_labels(spark):
    schema = "value string, is_random boolean"
    rows = [("ababab", True), ("aabb", False), (None, True), ("ab", None)]
    trained, untrained = (
        RandomnessModel.train(spark.createDataFrame(samples, schema))
        for samples in (rows, [])
    )
    scores = [
        trained.score(F.lit("abab")),
        trained.score(F.lit("aaaa")),
        untrained.score(F.lit("abab")),
    ]
    random_score, non_random_score, untrained_score = (
        spark.range(1).select(*scores).first()
    )
    assert random_score > 0 > non_random_score and untrained_score == 0


def test_job_reports_known_spans_and_does_not_flag_prose(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts, sorted(secret_spans(spark, corpus_dir).collect()), strict=True
    ):
        spans = [":".join(map(str, span)) for span in known_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )
