"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the job's result over the stored
tables registered as views under their own names (DuckDB dialect).  The
test suite runs both and compares them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
