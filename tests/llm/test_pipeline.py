import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starhouse import cli
from starhouse.llm import jobs
from starhouse.llm.simhash import fingerprint

ROW_WISE_JOBS = [
    jobs.token_digests,
    jobs.quality_rule_verdicts,
    jobs.secret_spans,
    jobs.benchmark_contamination,
    jobs.pseudonymised_documents,
    jobs.url_verdicts,
]


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    digests = dict(
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    raw, filtered, deduplicated, decontaminated, pseudonymised = stage_inputs
    assert (
        raw.items() > filtered.items() > deduplicated.items() > decontaminated.items()
        and len(decontaminated) > 0.7 * len(raw)
    )

    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert (
        np.mean([(row["doc_id"] in filtered) == row["quality"] for row in labels])
        > 0.98
    )

    fingerprints = np.array(
        [fingerprint(text.encode()) for text in deduplicated.values()]
    ).view(np.uint64)
    assert np.count_nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    ) == len(fingerprints)

    benchmark_items = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )

    assert pseudonymised.keys() == decontaminated.keys()
    assert all(
        pseudonymised[doc_id] != text
        for doc_id, text in decontaminated.items()
        if "@" in text
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in pseudonymised.items()
    }


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_row_wise_jobs_have_no_shuffle_and_at_most_one_python_udf(
    spark, generated_dir, job
):
    plan = job(spark, generated_dir)._jdf.queryExecution().executedPlan().toString()
    is_jvm_only = job in (jobs.secret_spans, jobs.pseudonymised_documents)
    assert "Exchange" not in plan and "n_chars" not in plan and "html" not in plan
    assert (
        plan.count("EvalPython") == plan.count("derive(") == (0 if is_jvm_only else 1)
    )


def test_cli_discovers_and_runs_llm_jobs(spark, generated_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert len(cli.find_jobs(["llm"])) == 10
    output = str(tmp_path / "result")
    rule_args = ["--allow", "--block", "org"]
    cli.main(
        ["url_verdicts", "--corpus-dir", generated_dir, *rule_args, "--output", output],
        ["llm"],
    )
    assert all(
        (row.verdict == "block") == row.host.endswith(".org")
        for row in spark.read.parquet(output).collect()
    )
