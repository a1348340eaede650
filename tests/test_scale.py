"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starhouse.operators import page_rank
from starhouse.operators.joins import lookup_join
from starhouse.operators.skew import salted_lookup
from starhouse.operators.slices import RangeSlicer
from starhouse.operators.timeline import Timeline
from starhouse.plans import model, star
from starhouse.plans.fact_loads import fact_article_view, fact_audit_log
from starhouse.plans.facts import FactLoader, LogMatcher
from starhouse.reports.compliance.escalations import escalation_audit_sample
from starhouse.reports.readership.audience import department_readership_matrix
from starhouse.reports.readership.content import top_articles_by_category
from starhouse.reports.readership.estimates import (
    approx_distinct_readers,
    approx_duration_quantiles,
)
from starhouse.reports.readership.periods import readership_by_period
from starhouse.reports.readership.summary import readership_summary
from starhouse.reports.workflow.summary import workflow_summary
from starhouse.sources.exports import Source
from starhouse.sources.store import Store
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, VIEW_LOG

# Lower the size thresholds so that a few thousand rows behave like a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 holds a third of the rows and all rows have the same time value."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "7 AS time"
    )


@pytest.fixture(scope="module")
def published(spark, newsroom_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    fact_audit_log(spark, newsroom_dir, warehouse_dir)
    fact_article_view(spark, newsroom_dir, warehouse_dir)
    return warehouse_dir


def test_skew_join_splits_hot_key_between_aggregation_and_another_lookup(
    spark, skewed, settings
):
    settings(LARGE_SCALE_CONF)
    lookup_df = lookup_join(
        skewed.groupBy("key").count(),
        spark.range(1000).selectExpr("id AS key", "id AS label"),
        "key",
    )
    result_df = (
        lookup_join(skewed, lookup_df, "key", "left")
        .groupBy("key")
        .agg(F.sum(F.expr("id + count + label")))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_null_join_keys_are_distributed_across_partitions(spark, settings):
    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    joined_df = lookup_join(
        df,
        spark.range(8000).selectExpr("id AS key", "1 AS found"),
        "key",
        "left",
        spread_by="id",
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("found").alias("found")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 1300
    assert sum(row.found for row in partition_counts_df.collect()) == 800


def get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_salted_lookup_splits_hot_and_null_keys_and_matches_plain_join(
    spark, skewed, settings
):
    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = skewed.withColumn("key", F.when(F.col("id") % 3 != 1, F.col("key")))
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS label")
    salted_df = salted_lookup(df, lookup_df, "key", "left", spread_by="id")
    assert salted_df.toArrow().sort_by("id") == df.join(
        lookup_df, "key", "left"
    ).toArrow().sort_by("id")
    assert get_max_partition_size(salted_df) < 60_000 / 4


@pytest.mark.parametrize(
    "report",
    [department_readership_matrix, approx_distinct_readers, approx_duration_quantiles],
)
def test_salting_distributes_near_identical_views_of_hot_article(
    spark, exports, settings, monkeypatch, report
):
    def spy_salted_lookup(*args, **kwargs):
        joined_dfs.append(salted_lookup(*args, **kwargs))
        return joined_dfs[-1]

    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    joined_dfs = []
    articles = [{"article_id": article_id} for article_id in range(1, 200)]
    views = [
        {
            "view_id": n,
            "article_id": 1 + n % 2 * (n % 199),
            "user_id": 1,
            "duration_sec": 1,
        }
        for n in range(8000)
    ]
    monkeypatch.setattr(star, "salted_lookup", spy_salted_lookup)
    report(spark, exports(articles=articles, view_log=views))
    (joined_df,) = joined_dfs
    assert get_max_partition_size(joined_df) < 8000 / 4


def test_join_key_filter_is_pushed_down_to_log_scan(spark, newsroom_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    source = Source(spark, newsroom_dir)
    article_df = source[ARTICLES].where("article_id = 7").select("article_id")
    plan = get_executed_plan(lookup_join(source[VIEW_LOG], article_df, "article_id"))
    assert re.search(
        r"view_log[^\n]*PushedFilters: [^\n]*EqualTo\(article_id,7\)", plan
    )


def test_page_rank_uses_one_shuffle_per_iteration(spark, settings):
    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    links = page_rank._PartitionedLinks(
        spark.range(999).selectExpr(
            "id AS src", "(id + 1) % 999 AS dst", "0.5D AS share"
        )
    )
    scores_df = spark.range(999).selectExpr("id AS node", "1D AS score")
    shuffle_counts = []
    for _ in range(4):
        scores_df = page_rank._sum_scores([links.flows(scores_df)])
        shuffle_counts.append(
            get_executed_plan(scores_df).count("- Exchange hashpartitioning")
        )
    assert shuffle_counts[3] - shuffle_counts[1] == 2


def test_range_slicer_splits_only_hot_keys(skewed):
    slicer = RangeSlicer(skewed, ["key"], ["time", "id"])
    slice_sizes_df = slicer.assign(skewed).groupBy("key", slicer.column).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 16
    assert slice_sizes_df.where("key > 0").count() == 999


def test_plan_stays_small_with_thousands_of_slice_boundaries(skewed, settings):
    settings({"spark.sql.shuffle.partitions": "20000"})
    timeline = Timeline(skewed.coalesce(1), ["time"], ["id"])
    chained_df = timeline.following(
        timeline.previous(skewed, before=F.col("id")), after=F.col("before")
    )
    assert len(chained_df._jdf.queryExecution().optimizedPlan().toString()) < 100_000


def test_article_word_count_is_computed_before_any_shuffle(
    spark, newsroom_dir, settings
):
    settings(LARGE_SCALE_CONF)
    source = Source(spark, newsroom_dir)
    plan = get_executed_plan(LogMatcher(source).events(source[AUDIT_LOG]))
    operators_with_text = [
        re.search(r"\w+", line)[0]
        for line in plan.splitlines()
        if "content_text" in line
    ]
    assert operators_with_text == ["Project", "FileScan"]


def test_fact_loads_broadcast_only_small_lookup_tables(
    spark, newsroom_dir, published, settings
):
    source = Source(spark, newsroom_dir)
    loader = FactLoader(source, Store(spark, published).latest())

    def get_fact_plans():
        return [
            get_executed_plan(loader.fact_rows(feed, source[feed.log]))
            for feed in model.FACT_FEEDS
        ]

    assert all(
        plan.count("Exchange hashpartitioning") == 1 for plan in get_fact_plans()
    )  # The deduplication shuffle
    settings(LARGE_SCALE_CONF)
    assert not any(
        "Broadcast" in plan or "content_text" in plan for plan in get_fact_plans()
    )


@pytest.mark.parametrize("report", [workflow_summary, readership_summary])
def test_summaries_prune_text_column_and_do_not_force_broadcast(
    spark, newsroom_dir, settings, report
):
    settings(LARGE_SCALE_CONF)
    plan = get_executed_plan(report(spark, newsroom_dir))
    assert "content_text" not in plan and "Broadcast" not in plan


def test_date_range_filter_is_pushed_down_to_scan(
    spark, newsroom_dir, published, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    date_range = {"first_day": date(2026, 2, 1), "last_day": date(2026, 2, 28)}
    exports_plan = get_executed_plan(
        readership_by_period(spark, newsroom_dir, **date_range)
    )
    assert re.search(
        r"PushedFilters: [^\n]*GreaterThanOrEqual\(viewed_at,2026-02-01", exports_plan
    )
    warehouse_plan = get_executed_plan(
        readership_by_period(spark, newsroom_dir, published, **date_range)
    )
    assert re.search(
        r"PartitionFilters: [^\]]*month_id#\d+ >= 202602[^\]]*month_id#\d+ <= 202602",
        warehouse_plan,
    )


@pytest.mark.parametrize("report", [top_articles_by_category, escalation_audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, newsroom_dir, report):
    assert re.search(
        r"WindowGroupLimit [^\n]*Partial",
        get_executed_plan(report(spark, newsroom_dir)),
    )
