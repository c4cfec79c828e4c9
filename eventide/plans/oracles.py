"""SQL kept beside the jobs, as a second, independent statement of what they return.

Each ``.sql`` file in ``sql/`` is a DuckDB query over the stored tables
(registered as views under their names) whose result equals the job of the
same name run with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
