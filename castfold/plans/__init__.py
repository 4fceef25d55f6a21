"""Composite jobs: cleaning, metadata enrichment, star-schema builds, reports, full refresh.

``job_sql(name)`` returns a plain-SQL statement of what job ``name`` computes, written
for DuckDB over the source tables registered as views under their own names. It serves as
an independent check of the Spark plan; not every job has one.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def job_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
