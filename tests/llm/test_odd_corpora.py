"""Test every operator and pipeline stage on nulls, empty and long texts, duplicates, empty tables and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.llm import (
    bpe,
    decontamination,
    language_model,
    passages,
    quality_classifier,
    secret_scan,
    simhash,
)
from starhouse.llm.jobs import load_tokenizer
from starhouse.llm.line_rules import apply_quality_rules
from starhouse.llm.pseudonyms import pseudonymise
from starhouse.llm.url_filter import apply_url_rules
from starhouse.session import materialized
from tests.llm.corpus import documents, generate_prose

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_prose(4, 60_000)),
    (5, "x" * 200_000),
    (6, generate_prose(6, 80)),
    (6, generate_prose(6, 80)),
    (None, generate_prose(7, 80)),
    (None, None),
    (8, "\x00 \ufffd 😀 " + "1.2@a-" * 20_000),
]

# Names of the operators' internal temporary columns, plus one name that requires quoting.
CLASHING_COLUMN_NAMES = """
fields FIELDS_ row_key row_rank text_hash group variant found rest best start stop count value label draw words
chunks _salt a.b
""".split()


def benchmark(spark):
    return spark.sql("SELECT 1 AS item_id, 'a question that no document asks' AS text")


def judged_urls(spark, docs):
    rules = spark.sql("SELECT 'net' AS host, '/' AS path, 'block' AS verdict")
    return apply_url_rules(
        docs.withColumn("url", F.concat(F.lit("http://"), "text")), rules
    )


def classified(spark, docs):
    network = quality_classifier.train_quality_network(
        docs, docs.selectExpr("doc_id", "1 AS quality"), steps=3
    )
    return quality_classifier.with_quality_scores(docs, network)


def scanned(spark, docs):
    return secret_scan.find_secrets(
        docs,
        secret_scan.RandomnessModel.train(secret_scan.generate_labelled_samples(docs)),
    )


def scored(spark, docs):
    return language_model.with_pseudo_likelihood(
        docs, language_model.train_language_model(docs)
    )


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "n_tokens": lambda spark, docs: bpe.encode(docs, load_tokenizer(), round_trip=True),
    "component_id": lambda spark, docs: simhash.find_near_duplicates(docs),
    "n_removed_words": lambda spark, docs: passages.remove_duplicate_passages(docs),
    "kept": lambda spark, docs: apply_quality_rules(docs),
    "secrets": scanned,
    "matches": lambda spark, docs: decontamination.with_benchmark_matches(
        docs, benchmark(spark)
    ),
    "score": classified,
    "pseudonyms": lambda spark, docs: pseudonymise(docs, "a key for the tests"),
    "verdict": judged_urls,
    "log_likelihood": scored,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpora(spark):
    ids, texts = zip(*ROWS)
    invalid_utf8_df = spark.sql(
        "SELECT 9L AS doc_id, CAST(X'61FF20C3' AS string) AS text"
    )
    extra_columns = {
        name: F.lit("own") for name in [*CLASHING_COLUMN_NAMES, *OPERATORS]
    }
    extra_columns |= {
        "lang": F.lit(None).cast("string"),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    edge_case_df = materialized(
        documents(spark, texts, ids)
        .union(invalid_utf8_df)
        .withColumns(extra_columns)
        .coalesce(1)
    )
    return {"odd": edge_case_df, "empty": materialized(edge_case_df.limit(0))}


@pytest.fixture(scope="module")
def runs(request, spark, corpora, generated_dir):
    """Run the selected test cases in a thread pool. Each future returns the dtypes and the rows without ``text``."""

    def run_case(name, corpus):
        docs = corpora[corpus]
        result_df = (
            OPERATORS[name](spark, docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, generated_dir)
        )
        return result_df.dtypes, materialized(result_df).drop("text").collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["corpus"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("corpus", ["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_per_row_and_preserves_other_columns(
    runs, corpora, name, corpus
):
    _, rows = runs[name, corpus].result()
    assert len(rows) == corpora[corpus].count()
    assert all(
        row[name] != "own" and (row[name] is not None or row.doc_id is None)
        for row in rows
    )
    if name != "component_id":
        assert all(
            row[column] == "own" for row in rows for column in CLASHING_COLUMN_NAMES
        )


@pytest.mark.parametrize("corpus", ["odd", "empty"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_schema_and_keeps_expected_rows(runs, corpora, name, corpus):
    dtypes, rows = runs[name, corpus].result()
    if name != "bpe_tokens":
        assert dtypes == corpora[corpus].dtypes
        assert all(
            row[column] == "own"
            for row in rows
            for column in [*CLASHING_COLUMN_NAMES, *OPERATORS]
        )
    ids = sorted(row.doc_id or 0 for row in rows)
    if corpus == "empty":
        assert ids == []
    elif name == "simhash_near_dedup":
        assert ids == [0, 1, 4, 5, 6, 8, 9]
    elif name == "quality_classifier":
        assert (1 in ids) == (2 in ids) and ids.count(6) in (0, 2)
    else:
        assert ids == [0, 0, 1, 2, 3, 4, 5, 6, 6, 8, 9]
