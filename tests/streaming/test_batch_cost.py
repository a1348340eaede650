"""Micro-batch reads and rewrites scale with the batch, not with the stored history."""

import shutil
from datetime import date, datetime

import pytest

from starhouse.sources.store import Release, Store
from starhouse.streaming import reads, users, workflow
from tests.support.compare import to_sorted_rows


@pytest.fixture
def deliver(spark, exports, warehouse_dir, tmp_path):
    """Return a function that writes log rows to the landing directory and runs a streaming job on them."""

    def run(job, master_tables=None, **logs):
        source_dir = exports(**logs, **(master_tables or {}))
        for name in logs:
            table_dir = tmp_path / "landing" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            shutil.copy(
                f"{source_dir}/{name}.parquet",
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        return job(spark, source_dir, warehouse_dir, str(tmp_path / "landing"))

    return run


def track_opened_partitions(monkeypatch, tracked_table):
    """Patch ``Release.read`` and return a set that collects the partition directory names read from ``tracked_table``."""
    opened_partitions = set()
    original_read = Release.read

    def tracking_read(release, table, *partitions):
        df = original_read(release, table, *partitions)
        if table is tracked_table:
            opened_partitions.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(Release, "read", tracking_read)
    return opened_partitions


def test_late_duplicate_reads_only_its_partition_and_rewrites_no_status_files(
    spark, deliver, warehouse_dir, monkeypatch
):
    events = [
        {"log_id": day, "article_id": day % 10, "export_date": date(2024, 6, day)}
        for day in range(1, 22)
    ]
    store = Store(spark, warehouse_dir)
    deliver(workflow.stream_article_status, audit_log=events[:20])
    existing_files = set(store.read(workflow.ARTICLE_STATUS).inputFiles())
    opened_partitions = track_opened_partitions(monkeypatch, workflow.COUNTED_EVENTS)
    status_df = deliver(
        workflow.stream_article_status, audit_log=[events[2], events[20]]
    )
    assert opened_partitions == {"export_day=20240603"}
    assert existing_files < set(store.read(workflow.ARTICLE_STATUS).inputFiles())
    assert to_sorted_rows(
        status_df.where("event_count <> 2"), "article_id", "event_count"
    ) == [(1, 3)]


def test_single_user_change_writes_only_that_users_history(
    spark, deliver, warehouse_dir
):
    master_tables = {
        "staff_users": [{"user_id": user_id} for user_id in range(1, 101)],
        "security_roles": [{}, {"role_id": 2, "security_level": 2}],
    }
    history_df = deliver(
        users.stream_user_history,
        master_tables,
        user_changes=[{"user_id": 5, "role_id": 2}],
    )
    before_df, after_df = (
        Store(spark, warehouse_dir).release(number).read(users.CLEARANCE_HISTORY)
        for number in (1, 2)
    )
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert (before_df.count(), after_df.count(), history_df.count()) == (100, 102, 101)


def test_view_batch_reads_only_relevant_publication_partitions(deliver, monkeypatch):
    publish_events = [
        {"log_id": n, "action_name": "Publish", "acted_at": datetime(2024, n, 31, 12)}
        for n in (1, 3, 5)
    ]
    deliver(reads.stream_reads_after_publish, audit_log=publish_events)
    opened_partitions = set()
    original_update = reads._update_audiences

    def tracking_update(draft, batch):
        with monkeypatch.context() as patch:
            batch_partitions = track_opened_partitions(
                patch, reads.PUBLICATION_AUDIENCE
            )
            original_update(draft, batch)
        opened_partitions.update(batch_partitions)

    monkeypatch.setattr(reads, "_update_audiences", tracking_update)
    audiences_df = deliver(
        reads.stream_reads_after_publish, view_log=[{"viewed_at": datetime(2024, 4, 1)}]
    )
    assert opened_partitions == {"month_id=202403"}
    assert to_sorted_rows(audiences_df, "log_id", "total_views") == [
        (1, 0),
        (3, 1),
        (5, 0),
    ]
