"""A small source dataset made up mostly of edge cases. All names, addresses and texts are synthetic.

Values are sampled from short lists, so ties, boundary timestamps, orphaned foreign keys, spelling variants,
nulls and duplicate rows are all common. One user and one article are hot keys that trigger skew handling.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support.exports import Tables

USERS = [*range(1, 13), 2**21, 2**40]
LATE_USERS = [40, 41, 2**33]
ARTICLES = [*range(1, 25), 2**22, 2**45]
UNKNOWN_ID = 999

ROLE_LEVELS = {1: 0, 2: 1, 3: 1, 4: 3, 5: 8, 6: 200, 7: 300, 8: -1}
DEPARTMENTS = ["Örn", "Orn", "ÖRN  ", "Zon", "d" * 30 + "  ", "e" * 31, "f" * 51]
CATEGORIES = ["A", "a", "B", "c" * 31]
ACTIONS = [
    *["Draft", "Submit", "Review", "Approve", "Reject", "RequestChange", "Publish"] * 3,
    *[
        "SUBMIT",
        "review  ",
        "approve",
        "Publish ",
        " Publish",
        "Publish\u00a0",
        "Révision",
        "Revision",
        "a" * 21,
        "",
    ],
]
TITLES = [
    "Alpha",
    "ALPHA ",
    " alpha",
    "Älpha",
    "",
    'say "hi", \\ then',
    "t" * 255 + " ",
    "t" * 256,
]
TEXTS = [
    "",
    " ",
    "a b",
    "a  b  ",
    " a",
    "a\nb\r\nc\rd",
    "a\u00a0b\tc",
    '"',
    '\\"x",',
    "null",
    "\U0001f600 é",
    "#\x00",
]
NAMES = ["Ann", "ANN ", "Änn", "Bo", "n" * 51]

ANCHOR_TIMESTAMPS = [
    datetime(2024, 1, 1),  # initial load time
    datetime(2024, 2, 15),
    datetime(2024, 3, 31, 2),  # nonexistent in Central European time (DST gap)
    datetime(2024, 10, 27, 2),  # ambiguous in Central European time (DST overlap)
    datetime(2024, 12, 30),  # in ISO week 1 of the next year
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
    datetime(2025, 8, 15),
    datetime(2025, 12, 1),
]
SKEWED_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2020, 1, 1),
    datetime(2031, 1, 1),
    datetime(2037, 5, 5),
]
BOUNDARY_OFFSETS_SEC = [
    0,
    0,
    -1e-6,
    1e-6,
    0.9,
    1.1,
    300,
    300.000001,
    1800,
    1800.000001,
    3600,
    86400,
    -86400,
    7 * 86400,
    54000,
]
EXPORT_DATES = [
    "2024-01-01",
    "2024-04-01",
    "2024-08-28",
    "2025-01-01",
    "2025-07-01",
    "2025-12-01",
]


def awkward(seed: int) -> Tables:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(ANCHOR_TIMESTAMPS * 3 + SKEWED_TIMESTAMPS) + timedelta(
            seconds=choice(BOUNDARY_OFFSETS_SEC)
        )

    def random_user_id() -> int:
        return 1 if rng.random() < 0.4 else choice([*USERS, *LATE_USERS, UNKNOWN_ID])

    def random_article_id() -> int:
        return (
            1
            if rng.random() < 0.4
            else choice([*ARTICLES[:20], *ARTICLES[-2:], UNKNOWN_ID])
        )

    def random_foreign_key(max_id: int) -> int:
        return choice([*range(1, max_id + 1)] * 2 + [UNKNOWN_ID])

    def value_or_null(value: object, keep_probability: float = 0.85) -> object:
        return value if rng.random() < keep_probability else None

    def make_user(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "first_name": choice(NAMES),
            "last_name": choice(["Lo", "LO "]),
            "email": choice(
                [f"u{user_id}@example.org"] * 6
                + ["shared@example.org", "SHARED@example.org "]
            ),
            "department_id": random_foreign_key(len(DEPARTMENTS)),
            "role_id": random_foreign_key(len(ROLE_LEVELS)),
        }

    def make_article(article_id: int) -> dict:
        return {
            "article_id": article_id,
            "title": choice(TITLES),
            "content_text": TEXTS[article_id % len(TEXTS)],
            "status_code": choice([0, 1, 2, 3, 4] * 3 + [-1, 5]),
            "security_level": choice([0, 1, 2, 3, 8, 255] * 2 + [-1, 256]),
            "created_at": random_timestamp(),
            "published_at": value_or_null(random_timestamp(), 0.7),
            "category_id": random_foreign_key(3),
            "tag_id": value_or_null(random_foreign_key(4), 0.7),
            "department_id": random_foreign_key(len(DEPARTMENTS)),
            "user_id": random_user_id(),
        }

    def make_audit_event() -> dict:
        return {
            "action_name": choice(ACTIONS),
            "acted_at": random_timestamp(),
            "user_id": random_user_id(),
            "article_id": random_article_id(),
        }

    def make_view() -> dict:
        duration = value_or_null(choice([0, 1, 2, 7, 60, 3600, -5, 2**31 - 1]))
        return {
            "viewed_at": random_timestamp(),
            "article_id": random_article_id(),
            "user_id": value_or_null(random_user_id(), 0.6),
            "duration_sec": duration,
        }

    def make_notification() -> dict:
        notice_type = choice(
            [
                "Submit",
                "Submit",
                "SUBMIT ",
                "Approve",
                "reject",
                "RequestChange",
                "Publish",
                "Reminder",
            ]
        )
        return {
            "notice_type": notice_type,
            "created_at": random_timestamp(),
            "article_id": random_article_id(),
            "user_id": random_user_id(),
        }

    def make_change_metadata() -> dict:
        return {
            "changed_at": random_timestamp(),
            "changed_by": choice(["bulk_import", "desk"]),
            "change_reason": value_or_null("why"),
        }

    def make_catalog_change() -> dict:
        return make_change_metadata() | {
            "article_id": value_or_null(random_article_id(), 0.7),
            "category_id": value_or_null(random_foreign_key(5), 0.1),
            "tag_id": value_or_null(random_foreign_key(6), 0.1),
            "department_id": value_or_null(random_foreign_key(4), 0.2),
            "new_name": value_or_null(choice(TITLES + DEPARTMENTS)),
            "content_text": value_or_null(choice(TEXTS)),
            "status_code": value_or_null(choice([0, 2, 4, 5])),
            "security_level": value_or_null(choice([0, 1, 1, 255, 256])),
        }

    def make_log(key_col: str, size: int, make_row) -> list[dict]:
        ids = rng.sample(range(1, size * 3), size)
        rows = [
            {
                key_col: row_id,
                "export_date": date.fromisoformat(choice(EXPORT_DATES)),
                **make_row(),
            }
            for row_id in ids
        ]
        return rng.sample(rows * 2, size // 4) + rows + rows[:1] * 30

    return {
        "departments": [
            {"department_id": n, "department_name": name}
            for n, name in enumerate(DEPARTMENTS, start=1)
        ],
        "security_roles": [
            {"role_id": role_id, "security_level": level}
            for role_id, level in ROLE_LEVELS.items()
        ],
        "categories": [
            {"category_id": n, "category_name": name}
            for n, name in enumerate(CATEGORIES, start=1)
        ],
        "topic_tags": [
            {"tag_id": n, "tag_name": choice(["x", "X "])} for n in range(1, 6)
        ],
        "staff_users": [
            make_user(1) | {"first_name": "Al", "department_id": 1, "role_id": 2},
            *map(make_user, USERS[1:]),
        ],
        "articles": [make_article(article_id) for article_id in ARTICLES],
        "article_tags": [
            {"article_id": random_article_id(), "tag_id": random_foreign_key(4)}
            for _ in range(60)
        ],
        "audit_log": make_log("log_id", 500, make_audit_event),
        "view_log": make_log("view_id", 900, make_view),
        "notifications": make_log("notification_id", 300, make_notification),
        "user_changes": make_log(
            "change_id",
            300,
            lambda: make_change_metadata() | make_user(random_user_id()),
        ),
        "catalog_changes": make_log("change_id", 200, make_catalog_change),
    }
