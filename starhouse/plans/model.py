"""Star schema definition: seven dimension tables, two fact tables and their related constants."""

from datetime import date, datetime
from typing import NamedTuple

from starhouse.operators.history import ScdType2
from starhouse.operators.keys import UNKNOWN_KEY
from starhouse.sources.schema import Default, Field, Table, parse_ddl_fields
from starhouse.sources.tables import ARTICLES, AUDIT_LOG, LEVEL_BOUNDS, VIEW_LOG

INITIAL_LOAD_TIME = datetime(2024, 1, 1)  # time of the first master table export
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_LEVEL_FIELD = Field("security_level", "smallint", bounds=LEVEL_BOUNDS, default=1)
_CLEARANCE_FIELD = Field("security_level", "smallint", bounds=LEVEL_BOUNDS, default=0)
SCD2_FIELDS = (
    Field("valid_from", "timestamp_ntz", default=Default.LOAD_TIME),
    Field("valid_to", "timestamp_ntz", nullable=True),
    Field("is_current", "boolean", default=True),
    Field("created_by", "string", width=50),
    Field("change_reason", "string", nullable=True, width=255),
)

DIM_DATE = Table(
    "DimDate",
    (
        Field("date_id", "int"),
        Field("year", "int"),
        Field("month", "int"),
        Field("day", "int"),
        Field("week", "int"),  # ISO week number, so 2021-01-01 is year 2021, week 53
        Field("month_name", "string", width=20),
        Field("weekday_name", "string", width=20),
        Field("quarter", "int"),
    ),
)

# In all remaining dimensions, the first column is the surrogate key and the second is the natural key.

DIM_ACTION = Table(
    "DimAction",
    (
        Field("action_sk"),
        Field("action_key", "string"),
        Field("action", "string", width=20),
        _LEVEL_FIELD,
    ),
)

DIM_CATEGORY = Table(
    "DimCategory",
    (
        Field("category_sk"),
        Field("category_id"),
        Field("category", "string", width=30),
        _LEVEL_FIELD,
    ),
)

DIM_TAG = Table(
    "DimTag",
    (Field("tag_sk"), Field("tag_id"), Field("tag", "string", width=30), _LEVEL_FIELD),
)

DIM_ARTICLE = Table(
    "DimArticle",
    (
        Field("article_sk"),
        Field("article_id"),
        Field("title", "string", width=255),
        Field("content_text", "string"),
        Field("status_code", "smallint"),
        Field("security_level", "smallint", bounds=LEVEL_BOUNDS),
    ),
)

DIM_USER = Table(
    "DimUser",
    (
        Field("user_sk"),
        Field("user_id"),
        Field("first_name", "string", width=50),
        Field("last_name", "string", width=50),
        Field("email", "string", width=100),
        _CLEARANCE_FIELD,
        *SCD2_FIELDS,
    ),
)

DIM_DEPARTMENT = Table(
    "DimDepartment",
    (
        Field("department_sk"),
        Field("department_id"),
        Field("department", "string", width=30),
        _LEVEL_FIELD,
        *SCD2_FIELDS,
    ),
)

# Both fact tables store the event timestamp and export date alongside the model's columns. Reports need the
# timestamp, and incremental loads use the export date to skip old files during deduplication.

FACT_AUDIT_LOG = Table(
    "FactAuditLog",
    (
        Field("log_id"),
        Field("user_sk", parent=DIM_USER),
        Field("article_sk", parent=DIM_ARTICLE),
        Field("action_sk", parent=DIM_ACTION),
        Field("category_sk", nullable=True, parent=DIM_CATEGORY),
        Field("tag_sk", nullable=True, parent=DIM_TAG),
        Field(
            "department_sk", parent=DIM_DEPARTMENT
        ),  # the acting user's department, not the article's
        Field("user_id"),
        Field("article_id"),
        Field("action_key", "string"),
        Field("category_id", nullable=True),
        Field("tag_id", nullable=True),
        Field("department_id"),
        Field("date_id", "int", parent=DIM_DATE),
        Field("process_time", nullable=True),  # seconds since the article was created
        Field(
            "is_escalated", "boolean", default=False
        ),  # the actor's clearance is below the article's level
        Field("article_word_count", "int", nullable=True),
        Field("actor_level", "smallint"),
        Field("acted_at", "timestamp_ntz"),
        Field("export_date", "date"),
        Field(
            "run_no", "int"
        ),  # the incremental run that inserted the row, or 0 for a full load
        Field("month_id", "int"),
    ),
    partition_by="month_id",
    sort_by=("date_id", "article_sk"),
)

FACT_ARTICLE_VIEW = Table(
    "FactArticleView",
    (
        Field("view_id"),
        Field("user_sk", parent=DIM_USER),
        Field("article_sk", parent=DIM_ARTICLE),
        Field(
            "department_sk", parent=DIM_DEPARTMENT
        ),  # the reader's department, not the article's
        Field("user_id"),
        Field("article_id"),
        Field("department_id"),
        Field("date_id", "int", parent=DIM_DATE),
        Field("view_duration", "int", nullable=True),
        Field("is_anonymous", "boolean", default=False),
        _CLEARANCE_FIELD,  # the reader's clearance
        Field(
            "reader_id", nullable=True
        ),  # the logged user ID, retained even when user_id is the unknown member
        Field("viewed_at", "timestamp_ntz"),
        Field("export_date", "date"),
        Field("month_id", "int"),
    ),
    partition_by="month_id",
    sort_by=("date_id", "article_sk"),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_ACTION,
    DIM_CATEGORY,
    DIM_TAG,
    DIM_ARTICLE,
    DIM_USER,
    DIM_DEPARTMENT,
)
FACTS = (FACT_AUDIT_LOG, FACT_ARTICLE_VIEW)
WAREHOUSE_TABLES = (*DIMENSIONS, *FACTS)

REJECTED_EVENTS = AUDIT_LOG.quarantine("RejectedAuditLog")
REJECTED_READS = VIEW_LOG.quarantine("RejectedViewLog")


class FactFeed(NamedTuple):
    """A source log and its target tables. Every ingested row is in either the fact or the quarantine table."""

    log: Table
    time: str
    fact: Table
    quarantine: Table


EVENT_FEED = FactFeed(AUDIT_LOG, "acted_at", FACT_AUDIT_LOG, REJECTED_EVENTS)
READ_FEED = FactFeed(VIEW_LOG, "viewed_at", FACT_ARTICLE_VIEW, REJECTED_READS)
FACT_FEEDS = (EVENT_FEED, READ_FEED)

# Metadata for the change that produced a record. changed_at and change_id are null for master table rows.
CHANGE_METADATA_FIELDS = parse_ddl_fields(
    "changed_at timestamp_ntz, change_id bigint, created_by string, change_reason string, export_date date"
)

# Two dimensions have a companion table with additional attributes needed by loads and reports. Its rows are
# retained even after the source purges the record.

USER_RECORDS = Table(
    "UserRecords",
    (*DIM_USER.fields[1:6], Field("department_id"), *CHANGE_METADATA_FIELDS),
)

ARTICLE_DETAILS = Table(
    "ArticleDetails",
    (
        Field("article_id"),
        *[field for field in ARTICLES.fields if field.name not in DIM_ARTICLE.columns],
    ),
)

COMPANION_TABLES = {DIM_USER: USER_RECORDS, DIM_ARTICLE: ARTICLE_DETAILS}

USER_HISTORY = ScdType2(
    "user_id", "user_sk", ("first_name", "last_name", "email", "security_level")
)
DEPARTMENT_HISTORY = ScdType2(
    "department_id", "department_sk", ("department", "security_level")
)
HISTORIES = {DIM_USER: USER_HISTORY, DIM_DEPARTMENT: DEPARTMENT_HISTORY}

# Audit column values for a member's initial version.
INITIAL_VERSION_METADATA = {
    "created_by": "ETL_Initial_Load",
    "change_reason": "Initial load",
}

# Unknown members represent anonymous or unmatched readers, so their foreign keys in the fact table are never null.
_UNKNOWN_VERSION_DEFAULTS = {
    "security_level": 0,
    "valid_from": datetime(2000, 1, 1),
    "created_by": "ETL_Initial_Load",
    "change_reason": "Unknown member sentinel",
}
UNKNOWN_MEMBERS = {
    DIM_USER: {
        "user_sk": UNKNOWN_KEY,
        "user_id": UNKNOWN_KEY,
        "first_name": "Anonymous",
        "last_name": "Viewer",
        "email": "N/A",
        **_UNKNOWN_VERSION_DEFAULTS,
    },
    DIM_DEPARTMENT: {
        "department_sk": UNKNOWN_KEY,
        "department_id": UNKNOWN_KEY,
        "department": "Unknown",
        **_UNKNOWN_VERSION_DEFAULTS,
    },
}


def get_dimension_keys(dimension: Table) -> tuple[str, str]:
    """Return the column names of a dimension's surrogate key and natural key."""
    return dimension.columns[0], dimension.columns[1]


def get_fact_dimensions(fact: Table) -> list[Table]:
    """Return the dimensions referenced by a fact table's foreign keys."""
    return [field.parent for field in fact.foreign_keys]
