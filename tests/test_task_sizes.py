"""Tests that larger inputs produce more partitions rather than larger ones, with no unnecessary shuffles."""

import re
from datetime import datetime

import pytest

from starhouse import session
from starhouse.operators import page_rank
from starhouse.operators.skew import skew_safe_lookup
from starhouse.plans import model
from starhouse.plans.build import warehouse_row_counts
from starhouse.plans.fact_loads import fact_article_view
from starhouse.plans.facts import FactLoader
from starhouse.plans.incremental import incremental_view_load
from starhouse.plans.source_store import load_source_tables
from starhouse.quality.source_checks import check_primary_keys
from starhouse.recipes import totals
from starhouse.reports.readership import periods
from starhouse.sources import store
from starhouse.sources.compaction import compact
from starhouse.sources.exports import Source
from starhouse.sources.schema import Table, parse_ddl_fields

NUM_READS = 2000
NUM_TASKS = 20


@pytest.fixture
def long_log(exports, monkeypatch):
    """Export a view log that needs more tasks than the session has partitions, with one duplicate and one orphan view."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_READS // NUM_TASKS)
    views = [
        {
            "view_id": view_id,
            "viewed_at": datetime(2024, 3, 1 + view_id % 30),
            "user_id": 1,
            "duration_sec": 5,
        }
        for view_id in range(NUM_READS - 2)
    ]
    return exports(
        view_log=[*views, views[0], views[1] | {"view_id": NUM_READS, "article_id": 9}]
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df, key: str) -> set[int]:
    """Return the distinct partition counts of the shuffles whose partitioning keys include the given column."""
    shuffles = re.findall(
        r"Exchange \w+partitioning\((.*), (\d+)\), ", get_executed_plan(df)
    )
    return {
        int(num_partitions)
        for shuffle_keys, num_partitions in shuffles
        if re.search(rf"\b{key}#", shuffle_keys)
    }


def test_rollup_partitions_scale_with_input(spark, long_log):
    rollup_df = periods.readership_rollup(spark, long_log)
    assert (
        get_shuffle_partition_counts(rollup_df, "view_id")
        == get_shuffle_partition_counts(rollup_df, "member")
        == {NUM_TASKS}
    )
    assert rollup_df.where("period_kind = 'all'").first()[2:5] == (NUM_READS - 2, 1, 1)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each store table, keyed by table name."""

    def spy_write_parquet(df, path, *args):
        dfs_by_table[path.split("/")[-2]] = df
        session.write_parquet(df, path, *args)

    dfs_by_table = {}
    monkeypatch.setattr(store, "write_parquet", spy_write_parquet)
    return dfs_by_table


def test_log_validation_uses_one_shuffle_that_scales_with_input(
    spark, long_log, written
):
    assert load_source_tables(spark, long_log).where("table_name = 'view_log'").first()[
        1:
    ] == (NUM_READS, 1, 1, NUM_READS - 2)
    assert (
        get_shuffle_partition_counts(written["view_log"], "view_id")
        == get_shuffle_partition_counts(written["view_log"], "article_id")
        == {NUM_TASKS}
    )


def test_incremental_load_does_not_deduplicate_twice(
    spark, long_log, warehouse_dir, written
):
    assert (
        incremental_view_load(spark, long_log, warehouse_dir, 1).first().stored_rows
        == NUM_READS - 2
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        written["FactArticleView"]
    )
    assert get_shuffle_partition_counts(written["FactArticleView"], "month_id") == {
        NUM_TASKS
    }


def test_signed_in_reads_partitions_scale_with_input(spark, long_log):
    daily_df = totals.signed_in_reads_per_day(spark, long_log)
    assert get_shuffle_partition_counts(daily_df, "view_id") == {NUM_TASKS}
    assert sum(row.authenticated_views for row in daily_df.collect()) == NUM_READS - 2


def test_mean_duration_partitions_scale_with_input(spark, long_log):
    daily_df = totals.mean_duration_per_day(spark, long_log)
    assert get_shuffle_partition_counts(daily_df, "view_id") == {NUM_TASKS}
    assert [row.avg_duration_sec for row in daily_df.collect()] == [5] * 30


def test_daily_trend_partitions_scale_with_input(spark, long_log):
    trend_df = periods.daily_readership_trend(spark, long_log)
    assert (
        get_shuffle_partition_counts(trend_df, "view_id")
        == get_shuffle_partition_counts(trend_df, "reader_id")
        == {NUM_TASKS}
    )
    assert sum(row.total_views for row in trend_df.collect()) == NUM_READS - 2


def test_fact_load_and_merge_partitions_scale_with_input(
    spark, long_log, warehouse_dir, written
):
    fact_table = model.FACT_ARTICLE_VIEW
    fact_article_view(spark, long_log, warehouse_dir)
    assert get_shuffle_partition_counts(written.pop(fact_table.name), "month_id") == {
        NUM_TASKS
    }
    draft = store.Store(spark, warehouse_dir).draft()
    draft.merge(
        fact_table,
        draft.read(fact_table),
        lambda existing_df: existing_df.where("view_id > 0"),
    )
    assert (
        get_shuffle_partition_counts(written[fact_table.name], "month_id")
        == {NUM_TASKS}
        and draft.read(fact_table).count() == NUM_READS - 3
    )


def test_compaction_avoids_shuffle_when_partition_fits_in_one_file(
    spark, warehouse_dir, written
):
    table = Table(
        "Monthly",
        parse_ddl_fields("id bigint, month int"),
        partition_by="month",
        sort_by=("id",),
    )
    draft = store.Store(spark, warehouse_dir).draft()
    for start in (0, 30):
        draft.append(
            table, spark.range(start, start + 30).selectExpr("id", "id % 3 AS month")
        )
    compact(draft, table)
    assert "Exchange" not in get_executed_plan(written[table.name])
    assert len(draft.read(table).inputFiles()) == 3 and draft.read(table).count() == 60


def test_incremental_load_does_not_broadcast_join_dimensions_to_each_other(
    spark, long_log, warehouse_dir, monkeypatch
):
    def spy_materialized(df):
        plans.append(get_executed_plan(df))
        return session.materialized(df)

    plans = []
    monkeypatch.setattr("starhouse.plans.facts.materialized", spy_materialized)
    incremental_view_load(spark, long_log, warehouse_dir, 1)
    assert plans and not re.search(
        r"BroadcastHashJoin \[(article|user)_id", "".join(plans)
    )
    rejected_df = store.Store(spark, warehouse_dir).read(model.REJECTED_READS)
    assert rejected_df.select("view_id", "reason").collect() == [
        (NUM_READS, "unknown_article")
    ]


def test_page_rank_scores_are_not_broadcast(spark):
    links = page_rank._PartitionedLinks(
        spark.range(999).selectExpr(
            "id AS src", "(id + 1) % 999 AS dst", "0.5D AS share"
        )
    )
    scores_df = spark.range(999).selectExpr("id AS node", "1D AS score")
    for _ in range(2):
        scores_df = page_rank._sum_scores([links.flows(scores_df)])
    assert [row.score for row in scores_df.collect()] == [0.25] * 999
    assert "Broadcast" not in get_executed_plan(scores_df)


def test_warehouse_row_count_partitions_scale_with_input(spark, long_log):
    counts_df = warehouse_row_counts(spark, long_log)
    assert get_shuffle_partition_counts(counts_df, "view_id") == {NUM_TASKS}
    assert dict(counts_df.collect())["FactArticleView"] == NUM_READS - 2


def test_daily_article_readership_partitions_scale_with_input(spark, long_log, written):
    assert (
        max(
            row.views_to_date
            for row in periods.daily_article_readership(spark, long_log).collect()
        )
        == NUM_READS - 2
    )
    written_df = written[periods.DAILY_ARTICLE_READERSHIP.name]
    assert (
        get_shuffle_partition_counts(written_df, "view_id")
        == get_shuffle_partition_counts(written_df, "article_id")
        == {NUM_TASKS}
    )


def test_primary_key_check_partitions_scale_with_input(spark, long_log):
    duplicates_df = check_primary_keys(spark, long_log)
    assert get_shuffle_partition_counts(duplicates_df, "key_id") == {
        NUM_TASKS + 1
    }  # The other tables add a few keys
    assert duplicates_df.collect() == [("view_log", 0, 0, 2)]


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate a set of purged article IDs too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_signed_in_reads_join_partitions_scale_without_broadcast(
    spark, long_log, no_broadcast
):
    daily_df = totals.signed_in_reads_per_day(spark, long_log)
    assert (
        get_shuffle_partition_counts(daily_df, "article_id")
        == get_shuffle_partition_counts(daily_df, "_salt")
        == {NUM_TASKS}
    )
    assert sum(row.authenticated_views for row in daily_df.collect()) == NUM_READS - 2


def test_join_with_few_purged_articles_avoids_shuffle(spark, long_log):
    assert not get_shuffle_partition_counts(
        totals.signed_in_reads_per_day(spark, long_log), "article_id"
    )


def test_skew_safe_lookup_splits_hot_and_null_keys_and_matches_plain_join(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key", "id"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS label")
    joined_df = skew_safe_lookup(df, lookup_df, "key", spread_by="id")
    assert joined_df.toArrow().sort_by("id") == df.join(
        lookup_df, "key", "left"
    ).toArrow().sort_by("id")
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 4000


def test_mean_duration_join_partitions_scale_without_broadcast(
    spark, long_log, no_broadcast
):
    daily_df = totals.mean_duration_per_day(spark, long_log)
    assert (
        get_shuffle_partition_counts(daily_df, "article_id")
        == get_shuffle_partition_counts(daily_df, "_salt")
        == {NUM_TASKS}
    )
    assert [row.avg_duration_sec for row in daily_df.collect()] == [5] * 30


def test_log_validation_join_partitions_scale_without_broadcast(
    spark, long_log, no_broadcast, written
):
    assert load_source_tables(spark, long_log).where("table_name = 'view_log'").first()[
        1:
    ] == (NUM_READS, 1, 1, NUM_READS - 2)
    assert (
        get_shuffle_partition_counts(written["view_log"], "article_id")
        == get_shuffle_partition_counts(written["view_log"], "user_id")
        == {NUM_TASKS}
    )


def test_rejected_reads_join_partitions_scale_without_broadcast(
    spark, long_log, no_broadcast, warehouse_dir
):
    fact_article_view(spark, long_log, warehouse_dir)
    source = Source(spark, long_log)
    loader = FactLoader(source, store.Store(spark, warehouse_dir).latest())
    rejected_df = loader.refused(model.READ_FEED, source[model.READ_FEED.log])
    assert get_shuffle_partition_counts(rejected_df, "_salt") == {NUM_TASKS}
    assert rejected_df.select("view_id", "reason").collect() == [
        (NUM_READS, "unknown_article")
    ]


def test_row_count_partitions_scale_for_both_fact_tables_without_broadcast(
    spark, exports, no_broadcast, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_READS // NUM_TASKS)
    logs = {
        table_name: [
            *[{primary_key: i} for i in range(NUM_READS - 2)],
            {primary_key: 0},
            {primary_key: NUM_READS, "article_id": 9},
        ]
        for table_name, primary_key in (
            ("audit_log", "log_id"),
            ("view_log", "view_id"),
        )
    }
    counts_df = warehouse_row_counts(spark, exports(**logs))
    assert re.findall(
        r"Exchange hashpartitioning\(log_id#.*, (\d+)\), ", get_executed_plan(counts_df)
    ) == [str(NUM_TASKS)]
    assert (
        get_shuffle_partition_counts(counts_df, "view_id")
        == get_shuffle_partition_counts(counts_df, "_salt")
        == {NUM_TASKS}
    )
    counts_by_table = dict(counts_df.collect())
    assert (
        counts_by_table["FactAuditLog"]
        == counts_by_table["FactArticleView"]
        == NUM_READS - 2
    )
