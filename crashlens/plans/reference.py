"""Reference SQL for DuckDB: an independent statement of what each query returns.

``sql/collision_ctes.sql`` states the job as common table expressions (raw,
prepared, coverage, holidays, calendar, joined, edges, final) over views
named crash_reports, holiday_responses and zone_boundaries, with the default
parameters. Each ``sql/<query>.sql`` is one SELECT over those expressions;
``reference_sql(name)`` joins the two. The tests run both engines on the same
tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "collision_ctes")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``."""
    ctes = (SQL_DIR / "collision_ctes.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{ctes}\n{body}"
