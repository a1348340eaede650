"""Definitions of the news system's ten source tables and two change feeds."""

from starhouse.sources.schema import Default, Field, Table

LEVEL_BOUNDS = (0, 255)
STATUS_BOUNDS = (0, 4)  # draft, submitted, approved, rejected, changes requested

DEPARTMENTS = Table(
    "departments",
    (Field("department_id"), Field("department_name", "string", width=50)),
)

SECURITY_ROLES = Table(
    "security_roles",
    (
        Field("role_id"),
        Field("role_name", "string", width=25),
        Field("security_level", "smallint"),
    ),
)

CATEGORIES = Table(
    "categories", (Field("category_id"), Field("category_name", "string", width=25))
)

TOPIC_TAGS = Table(
    "topic_tags", (Field("tag_id"), Field("tag_name", "string", width=25))
)

STAFF_USERS = Table(
    "staff_users",
    (
        Field("user_id"),
        Field("first_name", "string", width=50),
        Field("last_name", "string", width=50),
        Field("email", "string", width=100, unique=True),
        Field("department_id", parent=DEPARTMENTS),
        Field("role_id", parent=SECURITY_ROLES),
    ),
)

ARTICLES = Table(
    "articles",
    (
        Field("article_id"),
        Field("title", "string", width=255),
        Field("content_text", "string"),
        Field("status_code", "smallint", bounds=STATUS_BOUNDS, default=0),
        Field("security_level", "smallint", bounds=LEVEL_BOUNDS, default=1),
        Field("created_at", "timestamp_ntz", default=Default.LOAD_TIME),
        Field("published_at", "timestamp_ntz", nullable=True),
        Field("category_id", parent=CATEGORIES),
        Field("tag_id", nullable=True, parent=TOPIC_TAGS),
        Field("department_id", parent=DEPARTMENTS),
        Field("user_id", parent=STAFF_USERS),
    ),
)

ARTICLE_TAGS = Table(
    "article_tags",
    (Field("article_id", parent=ARTICLES), Field("tag_id", parent=TOPIC_TAGS)),
    key_size=2,
)

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("log_id"),
        Field("action_name", "string", width=50),
        Field("acted_at", "timestamp_ntz", default=Default.LOAD_TIME),
        Field("user_id", parent=STAFF_USERS),
        Field("article_id", parent=ARTICLES),
        Field("export_date", "date"),
    ),
)

VIEW_LOG = Table(
    "view_log",
    (
        Field("view_id"),
        Field("viewed_at", "timestamp_ntz", default=Default.LOAD_TIME),
        Field("article_id", parent=ARTICLES),
        Field("user_id", nullable=True, parent=STAFF_USERS),
        Field("duration_sec", "int", nullable=True),
        Field("export_date", "date"),
    ),
)

NOTIFICATIONS = Table(
    "notifications",
    (
        Field("notification_id"),
        Field("notice_type", "string", width=50),
        Field("created_at", "timestamp_ntz", default=Default.LOAD_TIME),
        Field("article_id", parent=ARTICLES),
        Field("user_id", parent=STAFF_USERS),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
SOURCE_TABLES = (
    DEPARTMENTS,
    SECURITY_ROLES,
    CATEGORIES,
    TOPIC_TAGS,
    STAFF_USERS,
    ARTICLES,
    ARTICLE_TAGS,
    AUDIT_LOG,
    VIEW_LOG,
    NOTIFICATIONS,
)

# The full user record after each change.
USER_CHANGES = Table(
    "user_changes",
    (
        Field("change_id"),
        Field("changed_at", "timestamp_ntz"),
        Field("user_id"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string"),
        Field("department_id"),
        Field("role_id"),
        Field("changed_by", "string"),
        Field("change_reason", "string", nullable=True),
        Field("export_date", "date"),
    ),
)

# Edits to articles, categories, tags and departments as submitted, before validation.
CATALOG_CHANGES = Table(
    "catalog_changes",
    (
        Field("change_id"),
        Field("changed_at", "timestamp_ntz"),
        Field("article_id", nullable=True),
        Field("category_id", nullable=True),
        Field("tag_id", nullable=True),
        Field("department_id", nullable=True),
        Field("new_name", "string", nullable=True),
        Field("content_text", "string", nullable=True),
        Field("status_code", "smallint", nullable=True),
        Field("security_level", "smallint", nullable=True),
        Field("changed_by", "string"),
        Field("change_reason", "string", nullable=True),
        Field("export_date", "date"),
    ),
)

CHANGE_FEEDS = (USER_CHANGES, CATALOG_CHANGES)
