"""Arrival order, redelivery, restarts and replays do not change what the streaming jobs store."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starhouse.sources.store import Draft, Store
from starhouse.streaming import reads, users, workflow
from tests.support.compare import assert_matches_sql_definition

LOGS_BY_STREAM = {
    reads.stream_fact_article_view: ["view_log"],
    reads.stream_hourly_readership: ["view_log"],
    reads.stream_reads_after_publish: ["view_log", "audit_log"],
    workflow.stream_escalation_alerts: ["audit_log"],
    workflow.stream_article_status: ["audit_log"],
    users.stream_user_history: ["user_changes"],
}


def write_landing_files(
    source_dir: str, landing: Path, logs: list[str], first_half: bool
) -> None:
    """Deliver a random 60% of each log; the two halves cover it and overlap."""
    for name in logs:
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        order = random.Random(name).sample(range(rows.num_rows), rows.num_rows)
        size = rows.num_rows * 6 // 10
        folder = landing / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        hidden = folder / f".{first_half}"
        pq.write_table(rows.take(order[:size] if first_half else order[-size:]), hidden)
        if not first_half:
            os.utime(hidden, (1e9, 1e9))  # written long before it lands
        hidden.rename(folder / f"{first_half}.parquet")


@pytest.mark.parametrize("job", LOGS_BY_STREAM, ids=lambda job: job.__name__)
def test_a_crash_just_after_publishing_loses_and_doubles_nothing(
    spark, awkward_dir, warehouse_dir, tmp_path, monkeypatch, job
):
    landing = tmp_path / "landing"
    commit = Draft.commit

    def crash_before_progress_is_saved(draft, **notes):
        release = commit(draft, **notes)
        if notes:
            raise OSError("the cluster went away")
        return release

    write_landing_files(awkward_dir, landing, LOGS_BY_STREAM[job], first_half=True)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the cluster went away"
    ):
        patch.setattr(Draft, "commit", crash_before_progress_is_saved)
        job(spark, awkward_dir, warehouse_dir, str(landing))
    write_landing_files(awkward_dir, landing, LOGS_BY_STREAM[job], first_half=False)
    assert_matches_sql_definition(
        job(spark, awkward_dir, warehouse_dir, str(landing)), job, awkward_dir
    )


def test_saved_progress_skips_old_files_until_the_warehouse_is_replaced(
    spark, awkward_dir, warehouse_dir
):
    job = workflow.stream_escalation_alerts
    store = Store(spark, warehouse_dir)
    job(spark, awkward_dir, warehouse_dir)
    job(spark, awkward_dir, warehouse_dir)
    assert store.latest().number == 1
    store.draft(empty=True).commit()
    assert_matches_sql_definition(
        job(spark, awkward_dir, warehouse_dir), job, awkward_dir
    )


def test_a_running_stream_picks_up_files_as_they_land(
    spark, awkward_dir, warehouse_dir, tmp_path
):
    job = workflow.stream_escalation_alerts
    store = Store(spark, warehouse_dir)
    landing = tmp_path / "landing"
    with ThreadPoolExecutor(max_workers=1) as pool:
        running = pool.submit(
            job,
            spark,
            awkward_dir,
            warehouse_dir,
            str(landing),
            every="200 milliseconds",
        )
        try:
            for release, first_half in enumerate([True, False], start=1):
                write_landing_files(awkward_dir, landing, ["audit_log"], first_half)
                deadline = time.monotonic() + 120
                while (
                    store.latest().number < release
                    and not running.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql_definition(running.result(), job, awkward_dir)
