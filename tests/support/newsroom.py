"""A small, clean newsroom dataset with hand-computed expected results. All people and texts are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support.exports import Tables

DEPARTMENTS = ["Press", "Technology", "HR", "Finance", "Marketing"]

# (department id, security level) for users 1 to 10.
USERS = [(1, 3), (2, 1), (3, 1), (4, 1), (5, 1), (1, 2), (2, 2), (1, 4), (3, 0), (5, 1)]

# Articles 1 to 10: security level, category id, tag id, word count, creation time,
# and events as "action user_id hours_since_creation".
ARTICLES = [
    (
        2,
        3,
        3,
        33,
        "2026-01-05 08:00",
        "Draft 2 0, Submit 2 25.5, Review 6 50, Approve 1 123, Publish 8 174.5",
    ),
    (2, 2, None, 30, "2026-01-20 09:15", "Draft 3 0, Submit 3 48.75, Review 6 100.75"),
    (
        1,
        4,
        1,
        26,
        "2026-01-18 10:00",
        "Draft 5 0, Submit 5 25.5, Review 6 51, Reject 1 71",
    ),
    (
        1,
        4,
        3,
        29,
        "2026-01-25 11:00",
        "Draft 1 0, Submit 1 21, Review 6 25, Approve 1 47, Publish 8 70",
    ),
    (3, 5, 2, 24, "2026-02-01 13:00", "Draft 4 0"),
    (
        2,
        2,
        None,
        24,
        "2026-02-10 08:30",
        "Draft 3 0, Submit 3 24.5, Review 6 50, RequestChange 1 74.5",
    ),
    (
        4,
        1,
        2,
        26,
        "2026-02-14 09:00",
        "Draft 8 0, Submit 8 1, Review 6 24, Approve 8 29, Publish 8 49",
    ),
    (3, 3, None, 29, "2026-02-20 14:00", "Draft 7 0, Submit 7 43"),
    (
        2,
        4,
        3,
        26,
        "2026-03-01 10:00",
        "Draft 10 0, Submit 10 22.5, Review 6 48, Approve 1 73, Publish 8 94",
    ),
    (4, 1, 2, 27, "2026-03-15 11:00", "Draft 2 0"),
]

# (user id, duration in seconds) for each view, keyed by article id. The user id is None for anonymous views.
READS = {
    1: [(9, 142), (None, 95), (None, 210), (3, 188), (None, 60)],
    4: [(9, 75), (None, 120), (None, 88), (5, 95), (None, 55)],
    7: [(9, 320), (2, 275), (None, 180), (None, 210), (4, 155)],
    9: [(9, 98), (None, 140), (None, 77), (3, 165), (None, 50)],
}


def newsroom() -> Tables:
    articles, events, views = [], [], []
    for article_id, (
        level,
        category_id,
        tag_id,
        word_count,
        created_iso,
        event_spec,
    ) in enumerate(ARTICLES, start=1):
        created_at = datetime.fromisoformat(created_iso)
        articles.append(
            {
                "article_id": article_id,
                "title": f"Story {article_id}",
                "content_text": " ".join(["word"] * word_count),
                "security_level": level,
                "created_at": created_at,
                "category_id": category_id,
                "tag_id": tag_id,
            }
        )
        for action, user_id, hours in map(str.split, event_spec.split(",")):
            acted_at = created_at + timedelta(hours=float(hours))
            events.append(
                {
                    "action_name": action,
                    "acted_at": acted_at,
                    "user_id": int(user_id),
                    "article_id": article_id,
                }
            )
        for reader_id, duration_sec in READS.get(article_id, []):
            viewed_at = created_at + timedelta(days=5)
            views.append(
                {
                    "viewed_at": viewed_at,
                    "article_id": article_id,
                    "user_id": reader_id,
                    "duration_sec": duration_sec,
                }
            )
    return {
        "departments": [
            {"department_id": n, "department_name": name}
            for n, name in enumerate(DEPARTMENTS, start=1)
        ],
        "security_roles": [
            {"role_id": level + 1, "security_level": level} for level in range(16)
        ],
        "categories": [{"category_id": n} for n in range(1, 6)],
        "topic_tags": [{"tag_id": n} for n in range(1, 6)],
        "staff_users": [
            {
                "user_id": n,
                "email": f"user{n}@example.org",
                "department_id": department_id,
                "role_id": level + 1,
            }
            for n, (department_id, level) in enumerate(USERS, start=1)
        ],
        "articles": articles,
        "article_tags": [
            {"article_id": n % 10 + 1, "tag_id": n // 10 + 1} for n in range(11)
        ],
        "notifications": [{"notification_id": n} for n in range(1, 18)],
        "audit_log": [
            {"log_id": n, **event} for n, event in enumerate(events, start=1)
        ],
        "view_log": [{"view_id": n, **view} for n, view in enumerate(views, start=1)],
    }
