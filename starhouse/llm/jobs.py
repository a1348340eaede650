"""Jobs that run each operator on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, decontamination, quality_classifier, simhash
from starhouse.llm.language_model import train_and_score_documents
from starhouse.llm.line_rules import apply_quality_rules
from starhouse.llm.passages import PassageSearchConfig, remove_duplicate_passages
from starhouse.llm.pseudonyms import pseudonymise
from starhouse.llm.secret_scan import (
    KNOWN_KINDS,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from starhouse.llm.url_filter import apply_url_rules

log = logging.getLogger(__name__)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_KEY_CONF = "spark.starhouse.pseudonyms.secret"
PUBLIC_DEMO_KEY = "public key for trial runs"


def read_corpus_table(spark: SparkSession, name: str, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, "documents", corpus_dir).select("doc_id", "text")


def load_tokenizer(ranks_file: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer from ``ranks_file``, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
    if ranks_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a file of ranks, or set TOKENIZER_DIR to the folder that holds {RANKS_FILE}."
        )
    return bpe.Tokenizer.from_file(
        ranks_file or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read the key from ``PSEUDONYM_KEY_CONF``. If it is unset, log a warning and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return key or PUBLIC_DEMO_KEY


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_corpus_quality_network(
    spark: SparkSession, corpus_dir: str
) -> quality_classifier.QualityNetwork:
    """Train a quality network on the labelled documents in the corpus, excluding the holdout split."""
    labels = read_corpus_table(spark, "labels", corpus_dir).where(~held_out())
    return quality_classifier.train_quality_network(_texts(spark, corpus_dir), labels)


def with_token_digests(docs: DataFrame, tokenizer: bpe.Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the packed ids and decoded bytes, and ``token_ids``."""
    return bpe.encode(docs, tokenizer, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and a digest of each result."""
    return with_token_digests(
        _texts(spark, corpus_dir), load_tokenizer(ranks_file)
    ).drop("token_ids")


def near_duplicate_groups(
    spark: SparkSession,
    corpus_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _texts(spark, corpus_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_passages(
    spark: SparkSession,
    corpus_dir: str,
    min_words: int = PassageSearchConfig.min_words,
    similarity: float = PassageSearchConfig.similarity,
) -> DataFrame:
    """Remove passages that duplicate an earlier document, and list the source documents."""
    return remove_duplicate_passages(
        _texts(spark, corpus_dir), PassageSearchConfig(min_words, similarity=similarity)
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, its cleaned text, and whether it passes the quality rules."""
    result_df = apply_quality_rules(_texts(spark, corpus_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result_df.select(
        *leading_cols, *[name for name in result_df.columns if name not in leading_cols]
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest for the known kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = _texts(spark, corpus_dir)
    return find_secrets(
        docs, RandomnessModel.train(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession,
    corpus_dir: str,
    error_percent: int = decontamination.DEFAULT_ERROR_PERCENT,
) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the matching items with their edit distances."""
    benchmark = read_corpus_table(spark, "benchmark", corpus_dir)
    matched_df = decontamination.with_benchmark_matches(
        _texts(spark, corpus_dir), benchmark, error_percent
    )
    return matched_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def quality_scores(
    spark: SparkSession,
    corpus_dir: str,
    threshold: float = quality_classifier.DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Train the quality classifier on 80% of the labels, and score every document."""
    network = train_corpus_quality_network(spark, corpus_dir)
    return quality_classifier.with_quality_scores(
        _texts(spark, corpus_dir), network
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Replace the personal data in each document with pseudonyms, and return their positions.

    The key is read from the session config spark.starhouse.pseudonyms.secret.
    """
    result_df = pseudonymise(_texts(spark, corpus_dir), get_pseudonym_key(spark))
    return result_df.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def url_verdicts(
    spark: SparkSession,
    corpus_dir: str,
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
    block: Sequence[str] = ("net/", "example.com/de/"),
) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. A rule is a host followed by a path."""
    rule_rows = [
        (host, slash + path, verdict)
        for verdict, rules in (("allow", allow), ("block", block))
        for host, slash, path in (rule.partition("/") for rule in rules)
    ]
    rules_df = spark.createDataFrame(
        rule_rows, "host string, path string, verdict string"
    )
    pages_df = read_corpus_table(spark, "pages", corpus_dir).select("page_id", "url")
    return apply_url_rules(pages_df, rules_df).drop("url")


def language_model_scores(
    spark: SparkSession, corpus_dir: str, epochs: int = 1
) -> DataFrame:
    """Train a masked language model on all documents, and score each by pseudo-likelihood."""
    return train_and_score_documents(_texts(spark, corpus_dir), epochs=epochs).drop(
        "text"
    )
