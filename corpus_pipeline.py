"""Pipeline from raw documents to token ids: ``spark-submit corpus_pipeline.py <corpus dir> <new output dir>``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except
the last preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.decontamination import decontaminate
from starhouse.llm.jobs import (
    train_corpus_quality_network,
    load_tokenizer,
    get_pseudonym_key,
    read_corpus_table,
    with_token_digests,
)
from starhouse.llm.pseudonyms import pseudonymise
from starhouse.llm.quality_classifier import filter_by_quality
from starhouse.llm.simhash import drop_near_duplicates
from starhouse.session import build_session, materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is treated as empty."""
    return filter_by_quality(docs, train_corpus_quality_network(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    return decontaminate(docs, read_corpus_table(spark, "benchmark", sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return pseudonymise(docs, get_pseudonym_key(spark), listed=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text. Null text has no tokens."""
    return with_token_digests(docs, load_tokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", replace_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory.

    Each stage's output is materialized to shared storage as Parquet and deleted once the next one is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_corpus_table(spark, "documents", sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise and tokenize a corpus."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir).write.parquet(options.output)
