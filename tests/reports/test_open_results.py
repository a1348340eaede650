"""Tests for results with no exact SQL equivalent: approximations, random sampling, PageRank and row order."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from starhouse.recipes.totals import authors_by_output, users_by_name
from starhouse.reports.compliance.escalations import escalation_audit_sample
from starhouse.reports.readership import estimates
from starhouse.reports.readership.summary import readership_summary
from starhouse.reports.workflow.people import reviewer_influence
from starhouse.reports.workflow.summary import workflow_summary
from tests.support.awkward import awkward
from tests.support.compare import to_sorted_rows, fetch_sql_rows
from tests.support.ranks import compute_exact_ranks


@pytest.fixture(params=["awkward", "generated"])
def folder(request, awkward_dir, large_dir):
    return awkward_dir if request.param == "awkward" else large_dir


def test_approx_distinct_readers_are_within_tolerance(spark, folder):
    result = to_sorted_rows(estimates.approx_distinct_readers(spark, folder))
    exact = sorted(
        fetch_sql_rows(
            folder,
            """SELECT coalesce(category_id, 0), coalesce(month_id, 0), count(*), count(DISTINCT user_id)
               FROM reads WHERE user_id IS NOT NULL GROUP BY CUBE (category_id, month_id)""",
        )
    )
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    assert [row[3] for row in result] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """SELECT category_id, user_id IS NULL, list(duration_sec) FROM reads
           WHERE duration_sec IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    result = to_sorted_rows(estimates.approx_duration_quantiles(spark, folder))
    assert [row[:3] for row in result] == [
        (*group[:2], len(group[2])) for group in groups
    ]
    for row, (_, _, values) in zip(result, groups):
        durations = np.array(values)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert estimate in values
            assert (durations < estimate).mean() <= quantile + 0.005 and (
                durations <= estimate
            ).mean() >= quantile - 0.005


def test_audit_sample_is_complete_and_deterministic(spark, awkward_dir, exports):
    escalated_by_department = defaultdict(set)
    population = fetch_sql_rows(
        awkward_dir,
        "SELECT department_id, log_id FROM workflow_events WHERE is_escalated",
    )
    for department, log_id in population:
        escalated_by_department[department].add(log_id)
    sample = to_sorted_rows(escalation_audit_sample(spark, awkward_dir))
    assert (
        min(map(len, escalated_by_department.values()))
        < 25
        < max(map(len, escalated_by_department.values()))
    )
    assert [row[:3] for row in sample] == [
        (department, index + 1, len(log_ids))
        for department, log_ids in sorted(escalated_by_department.items())
        for index in range(min(len(log_ids), 25))
    ]
    assert len(
        {row[3] for row in sample if row[3] in escalated_by_department[row[0]]}
    ) == len(sample)

    reordered_dir = exports(
        **{name: rows[::-1] for name, rows in awkward(seed=1).items()}
    )
    assert to_sorted_rows(escalation_audit_sample(spark, reordered_dir)) == sample
    assert to_sorted_rows(escalation_audit_sample(spark, awkward_dir, seed=7)) != sample


def test_audit_sample_is_uniform_across_id_ranges(spark, exports):
    source_dir = exports(
        articles=[{"security_level": 9}], audit_log=[{"log_id": n} for n in range(4000)]
    )
    sample = to_sorted_rows(
        escalation_audit_sample(spark, source_dir, sample_size=800), "log_id"
    )
    assert list(
        Counter(log_id // 1000 for (log_id,) in sample).values()
    ) == pytest.approx([200] * 4, abs=40)


def test_reviewer_influence_matches_exact_pagerank(spark, awkward_dir):
    edges = fetch_sql_rows(
        awkward_dir,
        """SELECT a.user_id AS author, l.user_id, count(DISTINCT article_id)
           FROM logged l JOIN articles a USING (article_id)
           WHERE action_key IN ('review', 'approve', 'reject', 'requestchange') AND a.user_id <> l.user_id
           GROUP BY ALL""",
    )
    result = to_sorted_rows(reviewer_influence(spark, awkward_dir))
    assert {row[0]: row[1] for row in result} == pytest.approx(
        compute_exact_ranks(edges, 0.85), rel=1e-7
    )
    assert {row[0]: row[2] for row in result if row[2]} == Counter(
        edge[1] for edge in edges
    )


@pytest.mark.parametrize(
    "report",
    [
        reviewer_influence,
        escalation_audit_sample,
        estimates.approx_distinct_readers,
        estimates.approx_duration_quantiles,
    ],
)
def test_empty_source_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


def test_sorted_reports_return_rows_in_order(spark, awkward_dir, exports):
    departments = list(
        dict.fromkeys(
            row.department_key for row in workflow_summary(spark, awkward_dir).collect()
        )
    )
    assert departments == sorted(
        departments, key=lambda name: (name.replace("ö", "o"), name)
    )
    for report, measure in (
        (readership_summary, "total_views"),
        (authors_by_output, "article_count"),
    ):
        values = [row[measure] for row in report(spark, awkward_dir).collect()]
        assert values == sorted(values, reverse=True)
    names = ["zorn", "Öberg", "ORRE", "adler"]
    source_dir = exports(
        staff_users=[{"user_id": n, "last_name": name} for n, name in enumerate(names)]
    )
    assert [row.last_name for row in users_by_name(spark, source_dir).collect()] == [
        "adler",
        "Öberg",
        "ORRE",
        "zorn",
    ]
