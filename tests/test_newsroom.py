"""End-to-end tests from source exports to reports on a small dataset with hand-computed expected results."""

import pytest

from starhouse.plans import model
from starhouse.plans.build import warehouse_publish_gate, warehouse_row_counts
from starhouse.plans.source_store import load_source_tables
from starhouse.plans.star import query_warehouse
from starhouse.quality.source_checks import source_row_counts
from starhouse.reports.readership.summary import READERSHIP_SUMMARY, readership_summary
from starhouse.reports.workflow.summary import WORKFLOW_SUMMARY, workflow_summary
from starhouse.sources.store import Store
from tests.support.compare import to_sorted_rows

EXPECTED_WORKFLOW = [
    ("Finance", "Draft", 1, 0, 1),
    ("HR", "Draft", 2, 0, 2),
    ("HR", "Submit", 2, 131850, 2),
    ("Marketing", "Draft", 2, 0, 1),
    ("Marketing", "Submit", 2, 86400, 1),
    ("Press", "Approve", 4, 244800, 0),
    ("Press", "Draft", 2, 0, 0),
    ("Press", "Publish", 4, 348750, 0),
    ("Press", "Reject", 1, 255600, 0),
    ("Press", "RequestChange", 1, 268200, 0),
    ("Press", "Review", 7, 179357, 1),
    ("Press", "Submit", 2, 39600, 0),
    ("Technology", "Draft", 3, 0, 3),
    ("Technology", "Submit", 2, 123300, 2),
]
EXPECTED_READERSHIP = [
    ("Story 1", 5, 3, 2, 139),
    ("Story 4", 5, 3, 2, 86),
    ("Story 7", 5, 2, 3, 228),
    ("Story 9", 5, 3, 2, 106),
]


@pytest.fixture(scope="module")
def folders(spark, newsroom_dir, tmp_path_factory):
    """Return the paths of a validated source store and a warehouse built from it with strict validation."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_source_tables(spark, newsroom_dir, store_dir)
    checks_df = warehouse_publish_gate(spark, store_dir, warehouse_dir)
    assert to_sorted_rows(checks_df, "violations", "published") == [(0, True)] * 5
    return store_dir, warehouse_dir


def test_row_counts(spark, folders):
    assert dict(source_row_counts(spark, folders[0]).collect()) == {
        "departments": 5,
        "security_roles": 16,
        "staff_users": 10,
        "categories": 5,
        "topic_tags": 5,
        "articles": 10,
        "article_tags": 11,
        "notifications": 17,
        "view_log": 20,
        "audit_log": 35,
    }
    assert dict(warehouse_row_counts(spark, *folders).collect()) == {
        "DimDate": 4018,
        "DimAction": 7,
        "DimCategory": 5,
        "DimTag": 5,
        "DimArticle": 10,
        "DimUser": 11,
        "DimDepartment": 6,
        "FactAuditLog": 35,
        "FactArticleView": 20,
    }


def test_workflow_summary_returns_sorted_rows(spark, folders, newsroom_dir):
    assert [
        row[2:] for row in workflow_summary(spark, *folders).collect()
    ] == EXPECTED_WORKFLOW
    assert [
        row[2:] for row in workflow_summary(spark, newsroom_dir).collect()
    ] == EXPECTED_WORKFLOW
    assert [
        row[2:]
        for row in to_sorted_rows(Store(spark, folders[1]).read(WORKFLOW_SUMMARY))
    ] == EXPECTED_WORKFLOW


def test_readership_summary(spark, folders):
    assert [
        row[1:] for row in readership_summary(spark, *folders).collect()
    ] == EXPECTED_READERSHIP
    assert [
        row[1:]
        for row in to_sorted_rows(Store(spark, folders[1]).read(READERSHIP_SUMMARY))
    ] == EXPECTED_READERSHIP


def test_fact_tables_are_queryable_with_sql(spark, folders):
    def run_query(query):
        return to_sorted_rows(query_warehouse(spark, folders[1], query))

    assert run_query(
        "SELECT count_if(is_escalated), count_if(tag_sk IS NULL) FROM FactAuditLog"
    ) == [(13, 9)]
    assert run_query(
        "SELECT DISTINCT article_word_count FROM FactAuditLog WHERE article_id = 1"
    ) == [(33,)]
    assert run_query("""SELECT first_name, department, count(*)
           FROM FactArticleView JOIN DimUser USING (user_sk) JOIN DimDepartment USING (department_sk)
           WHERE is_anonymous GROUP BY ALL""") == [("Anonymous", "Unknown", 11)]
    assert run_query(
        "SELECT department_id FROM DimDepartment WHERE department IN ('PRESS ', 'Fínance')"
    ) == [(1,)]


def test_date_dimension_uses_calendar_year_with_iso_week(spark, folders):
    dates_df = (
        Store(spark, folders[1])
        .read(model.DIM_DATE)
        .where("date_id IN (20200229, 20210101, 20241230, 20301231)")
    )
    assert to_sorted_rows(dates_df) == [
        (20200229, 2020, 2, 29, 9, "February", "Saturday", 1),
        (20210101, 2021, 1, 1, 53, "January", "Friday", 1),
        (20241230, 2024, 12, 30, 1, "December", "Monday", 4),
        (20301231, 2030, 12, 31, 1, "December", "Tuesday", 4),
    ]
