"""Reference SQL of the jobs, one file per job under ``sql/``.

Each statement states what a job returns in plain SQL over the raw tables
(registered as views under their table names), usually in the direct
fan-out form the Spark plans avoid. Tests run them in DuckDB and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
