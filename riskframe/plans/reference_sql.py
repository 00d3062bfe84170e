"""Plain SQL statements of what some jobs return, for checking them with another engine.

Each file in ``sql/`` is named after the job it states and reads the raw
tables by name. They are tests of the jobs, not how the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to SQL text for every statement in the folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
