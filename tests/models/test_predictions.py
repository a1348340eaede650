"""Test that the predictive models beat naive baselines on held-out data, without data leakage."""

from datetime import date, datetime

import numpy as np
import pytest

from starhouse.models.articles import predict_first_decision, suggest_article_category
from starhouse.models.forecast import forecast_daily_reads
from starhouse.models.read_duration import predict_read_duration
from tests.support.awkward import awkward
from tests.support.compare import to_sorted_rows, fetch_sql_rows

CUTOFF = datetime(2025, 7, 1)


def test_duration_predictions_beat_median_baseline(spark, large_dir):
    scored = predict_read_duration(spark, large_dir).toPandas()
    ((median, read_count),) = fetch_sql_rows(
        large_dir,
        """SELECT median(duration_sec) FILTER (viewed_at < '2025-07-01' AND duration_sec BETWEEN 0 AND 3600),
                  count(*) FILTER (viewed_at >= '2025-07-01') FROM reads""",
    )
    assert len(scored) == scored.view_id.nunique() == read_count
    assert scored.predicted_sec.between(0, 3600).all()
    valid = scored[scored.duration_sec.between(0, 3600)]
    assert (valid.duration_sec - valid.predicted_sec).abs().mean() < 0.7 * (
        valid.duration_sec - median
    ).abs().mean()


def test_held_out_durations_do_not_leak_into_predictions(spark, awkward_dir, exports):
    tables = awkward(seed=1)
    for row in tables["view_log"]:
        if row["viewed_at"] >= CUTOFF:
            row["duration_sec"] = 9
    predictions = to_sorted_rows(
        predict_read_duration(spark, awkward_dir), "view_id", "predicted_sec"
    )
    assert (
        to_sorted_rows(
            predict_read_duration(spark, exports(**tables)), "view_id", "predicted_sec"
        )
        == predictions
    )
    assert all(0 <= seconds <= 3600 for _, seconds in predictions)


def test_predicts_zero_duration_without_training_data(spark, exports):
    source_dir = exports(view_log=[{"viewed_at": CUTOFF, "duration_sec": 50}])
    assert to_sorted_rows(predict_read_duration(spark, source_dir)) == [(1, 50, 0.0)]


def test_approval_probabilities_rank_approved_articles_higher(spark, large_dir):
    scored = predict_first_decision(spark, large_dir).toPandas()
    assert scored.approval_probability.between(0, 1).all()
    labelled = scored.dropna()
    approved = labelled.was_approved.astype(bool)
    ranks = labelled.approval_probability.rank()
    roc_auc = (ranks[approved].mean() - (approved.sum() + 1) / 2) / (~approved).sum()
    assert roc_auc > 0.7


def test_post_cutoff_decisions_are_reported_but_do_not_leak(
    spark, awkward_dir, exports
):
    result = to_sorted_rows(predict_first_decision(spark, awkward_dir))
    assert [row[:2] for row in result] == fetch_sql_rows(
        awkward_dir,
        """SELECT article_id, first(action_key = 'approve' ORDER BY acted_at, log_id) FROM articles
           LEFT JOIN (FROM logged WHERE action_key IN ('approve', 'reject', 'requestchange')) USING (article_id)
           WHERE created_at >= '2025-07-01' GROUP BY ALL ORDER BY 1""",
    )
    tables = awkward(seed=1)
    tables["audit_log"] = [
        row for row in tables["audit_log"] if row["acted_at"] < CUTOFF
    ]
    truncated_log_result = to_sorted_rows(
        predict_first_decision(spark, exports(**tables))
    )
    assert [row[2] for row in truncated_log_result] == pytest.approx(
        [row[2] for row in result]
    )
    assert len({row[2] for row in result}) > 1


def test_single_class_training_data_gives_probability_of_one_half(spark, exports):
    articles = [{"article_id": 1}, {"article_id": 2, "created_at": CUTOFF}]
    source_dir = exports(articles=articles, audit_log=[{"action_name": "Approve"}])
    assert to_sorted_rows(predict_first_decision(spark, source_dir)) == [(2, None, 0.5)]


def test_category_suggestion_accuracy(spark, large_dir):
    scored = suggest_article_category(spark, large_dir).toPandas()
    assert (scored.category_id == scored.suggested_category_id).mean() > 0.8


def test_category_suggestions_depend_only_on_full_text(spark, exports):
    def make_article(article_id, category_id, text, created_at=datetime(2024, 1, 1)):
        return {
            "article_id": article_id,
            "category_id": category_id,
            "content_text": text,
            "created_at": created_at,
        }

    training = [
        make_article(1, 10, "båt hamn"),
        make_article(2, 20, "skog älg"),
        make_article(3, 99, "moln"),
    ]
    held_out = [
        make_article(4, 20, "BÅT", CUTOFF),
        make_article(5, 10, ". " * 50_000 + "Älg", CUTOFF),
        make_article(6, 99, "moln", CUTOFF),
        make_article(7, 10, "", CUTOFF) | {"title": ""},
    ]
    categories = [{"category_id": category_id} for category_id in (5, 10, 20)]

    def get_suggestions(articles):
        result = suggest_article_category(
            spark, exports(articles=articles, categories=categories)
        )
        return [row[2] for row in to_sorted_rows(result)]

    suggestions = get_suggestions(training + held_out)
    assert suggestions[:2] == [10, 20] and set(suggestions) == {10, 20}
    assert get_suggestions(training[1:] + held_out) == [20] * 4
    assert get_suggestions(held_out) == [None] * 4


def test_forecast_beats_category_mean_baseline(spark, large_dir):
    daily = forecast_daily_reads(spark, large_dir).toPandas()
    baseline_sql = "SELECT category_id, count(*) / 639 FROM reads WHERE date_id BETWEEN 20240101 AND 20250930 GROUP BY 1"
    baseline = daily.category_id.map(
        dict(fetch_sql_rows(large_dir, baseline_sql))
    ).fillna(0)
    assert (daily.actual_views - daily.forecast_views).abs().mean() < 0.8 * (
        daily.actual_views - baseline
    ).abs().mean()


def test_forecast_covers_every_day_and_ignores_held_out_reads(
    spark, awkward_dir, exports
):
    result = to_sorted_rows(forecast_daily_reads(spark, awkward_dir))
    assert [row[:3] for row in result] == fetch_sql_rows(
        awkward_dir,
        """SELECT category_id, date_id, count(view_id) FROM categories
           JOIN calendar ON date_id BETWEEN 20251001 AND 20251231
           LEFT JOIN reads USING (category_id, date_id) GROUP BY ALL ORDER BY ALL""",
    )
    forecasts = np.array([row[3] for row in result])
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()
    tables = awkward(seed=1)
    tables["view_log"] = [
        row for row in tables["view_log"] if row["viewed_at"].date() < date(2025, 10, 1)
    ]
    assert [
        row[3] for row in to_sorted_rows(forecast_daily_reads(spark, exports(**tables)))
    ] == pytest.approx(forecasts)


@pytest.mark.parametrize(
    "reads",
    [[], [{"viewed_at": datetime(2025, 9, 30)}]],
    ids=["none", "one on the last day"],
)
def test_sparse_history_gives_small_forecast(spark, exports, reads):
    forecasts = to_sorted_rows(
        forecast_daily_reads(spark, exports(view_log=reads)), "forecast_views"
    )
    assert len(forecasts) == 92 and all(0 <= views <= 1 for (views,) in forecasts)


@pytest.mark.parametrize(
    "job",
    [
        predict_read_duration,
        predict_first_decision,
        suggest_article_category,
        forecast_daily_reads,
    ],
)
def test_empty_source_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
