"""Reference SQL for jobs whose result a plain SQL query can state.

Each file is named after the job it describes and reads the standard tables
as views under their own names. The test suite runs them with DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
