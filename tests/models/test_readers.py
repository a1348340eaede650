import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starhouse.models import recommendations
from starhouse.models.readers import reader_segments, unusual_reader_activity
from starhouse.models.recommendations import recommend_articles
from starhouse.sources.tables import SOURCE_TABLES
from tests.support.compare import to_sorted_rows, fetch_sql_rows


def test_segments_explain_most_of_the_variance(spark, large_dir):
    readers = reader_segments(spark, large_dir).toPandas()
    profiles = readers.filter(like="_share")
    within_cluster_sse = (
        ((profiles - profiles.groupby(readers.segment_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse < 0.3 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert set(readers.segment_no) == {1, 2, 3, 4}
    assert readers.groupby(list(profiles.columns)).segment_no.nunique().max() == 1


def test_reader_profiles_match_sql_reference(spark, awkward_dir):
    share_exprs = ", ".join(
        f"count(*) FILTER (hour(viewed_at) // 6 = {bucket}) / count(*)"
        for bucket in range(4)
    )
    expected = fetch_sql_rows(
        awkward_dir,
        f"SELECT user_id, count(*), {share_exprs} FROM reads WHERE user_id > 0 GROUP BY 1",
    )
    assert [
        row[:-1] for row in to_sorted_rows(reader_segments(spark, awkward_dir))
    ] == sorted(expected)


def test_single_reader_is_assigned_a_segment(spark, exports):
    assert to_sorted_rows(
        reader_segments(spark, exports(view_log=[{"user_id": 1}]))
    ) == [(1, 1, 1.0, 0.0, 0.0, 0.0, 1)]


def test_anomaly_detection_uses_per_reader_baseline(spark, exports):
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    views = []

    def add_views(user_id, day, hour, count, article_id):
        viewed_at = start + timedelta(days=day, hours=hour)
        views.extend(
            {"user_id": user_id, "viewed_at": viewed_at, "article_id": article_id}
            for _ in range(count)
        )

    for day in range(100):
        for user_id in range(1, 20):
            add_views(
                user_id, day, rng.randrange(8, 17), rng.randrange(1, 4), article_id=1
            )
        add_views(
            20, day, 2, 40, article_id=2
        )  # Heavy night-time access to restricted content is normal for this user
    add_views(1, 100, 2, 40, article_id=2)
    source_dir = exports(
        articles=[
            {"article_id": 1, "security_level": 0},
            {"article_id": 2, "security_level": 9},
        ],
        view_log=[{"view_id": view_id, **view} for view_id, view in enumerate(views)],
    )
    anomalies_df = unusual_reader_activity(spark, source_dir)
    assert to_sorted_rows(
        anomalies_df, "user_id", "date_id", "total_views", "restricted_views"
    ) == [(1, 20240410, 40, 40)]


def test_anomaly_rate_is_low_on_normal_activity(spark, large_dir):
    ((reader_day_count,),) = fetch_sql_rows(
        large_dir,
        "SELECT count(DISTINCT (user_id, date_id)) FROM reads WHERE user_id IS NOT NULL",
    )
    assert (
        0 < unusual_reader_activity(spark, large_dir).count() < 0.005 * reader_day_count
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    ((as_of_date,),) = fetch_sql_rows(
        awkward_dir, "SELECT max(export_date) FROM view_log"
    )
    views = fetch_sql_rows(
        awkward_dir,
        "SELECT user_id, article_id, category_id, least(viewed_at::DATE, export_date) FROM reads",
    )
    user_levels = dict(
        fetch_sql_rows(awkward_dir, "SELECT user_id, security_level FROM cleared_staff")
    )
    published_articles = fetch_sql_rows(
        awkward_dir,
        "SELECT article_id, category_id, security_level FROM articles WHERE published_at IS NOT NULL",
    )
    decay_days = recommendations.DECAY_DAYS
    prior_weight = recommendations.GENERAL_INTEREST
    popularity, category_popularity = {}, Counter()
    for article, category, _ in published_articles:
        weights = [
            round((decay_days / (decay_days + (as_of_date - day).days)) ** 2, 7)
            for _, viewed_article, _, day in views
            if viewed_article == article
        ]
        popularity[article] = sum(weights) + recommendations.UNREAD_POPULARITY
        category_popularity[category] += popularity[article]

    expected = []
    for user in sorted({view[0] for view in views} - {None}):
        seen = {
            article: category
            for reader, article, category, _ in views
            if reader == user
        }
        category_affinity = Counter(seen.values())
        scores = {
            article: popularity[article]
            * (
                category_affinity[category] / category_popularity[category]
                + prior_weight / category_popularity.total()
            )
            for article, category, level in published_articles
            if article not in seen and level <= user_levels.get(user, 0)
        }
        top_articles = sorted(scores, key=lambda article: (-scores[article], article))[
            :2
        ]
        expected += [
            (user, rank, article, scores[article] / (len(seen) + prior_weight))
            for rank, article in enumerate(top_articles, 1)
        ]

    result = to_sorted_rows(
        recommend_articles(spark, awkward_dir, top=2),
        "user_id",
        "rank_no",
        "article_id",
        "score",
    )
    assert [row[:3] for row in result] == [row[:3] for row in expected] != []
    assert [row[3] for row in result] == pytest.approx([row[3] for row in expected])


def test_recommendations_beat_popularity_baseline_on_holdout(
    spark, large_dir, tmp_path, monkeypatch
):
    cutoff = datetime(2025, 10, 1)
    train_filters = {
        "view_log": pc.field("export_date") < cutoff.date(),
        "articles": pc.field("published_at") < cutoff,
    }
    for table in SOURCE_TABLES:
        file_name = f"{table.name}.parquet"
        pq.write_table(
            pq.read_table(
                Path(large_dir, file_name), filters=train_filters.get(table.name)
            ),
            tmp_path / file_name,
        )
    holdout_views = set(
        fetch_sql_rows(
            large_dir,
            f"SELECT user_id, article_id FROM reads WHERE viewed_at >= '{cutoff}'",
        )
    )

    def count_hits():
        return len(
            holdout_views.intersection(
                to_sorted_rows(
                    recommend_articles(spark, str(tmp_path)), "user_id", "article_id"
                )
            )
        )

    personalized_hits = count_hits()
    monkeypatch.setattr(recommendations, "GENERAL_INTEREST", 1e9)
    assert personalized_hits > 1.2 * count_hits()


@pytest.mark.parametrize(
    "job", [reader_segments, unusual_reader_activity, recommend_articles]
)
def test_empty_source_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
