"""Reference SQL definitions of each job's expected output.

A job with an exact expected result has a ``<job>.sql`` file next to its module. The query runs on DuckDB
against the source tables and is not optimized for scale. Tests compare the job's output against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def with_shared_views(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the shared views."""
    return (
        f"{SHARED_VIEWS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"
    )


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement, or None if the job returns estimates or model output."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
