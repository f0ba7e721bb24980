"""Reference SQL of the recognition jobs, for checking them against an independent engine.

Each job with a statement of its result has a ``sql/<job>.sql`` file written in DuckDB's
dialect over the workspace tables registered as views under their own names. The shared
definitions in ``sql/_base.sql`` (tracked reactions, ledger, closed-form floored counters, ...)
are prepended as common table expressions. ``{{job}}`` in a statement stands for another job's.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose reference SQL reads the logs as of the default report moment.
AS_OF_JOBS = frozenset({
    "top_users_with_stats", "leaderboard", "monthly_report", "leaderboard_answers",
    "user_stats_lookup", "user_monthly_count", "user_summary", "user_home", "digest_audience",
    "weekly_digest", "outbox", "channel_leaderboard",
})
DEFAULT_AS_OF = "2024-03-01 09:00:00+00"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, as_of: str = DEFAULT_AS_OF) -> str:
    base = (SQL_DIR / "_base.sql").read_text()
    cut = f"WHERE ts <= TIMESTAMPTZ '{as_of}'" if name in AS_OF_JOBS else ""
    return "WITH\n" + base.replace("{cut}", cut) + "\nSELECT * FROM " + _statement(name)


def _statement(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return "(\n" + re.sub(r"\{\{(\w+)\}\}", lambda other: _statement(other[1]), body) + "\n)"
