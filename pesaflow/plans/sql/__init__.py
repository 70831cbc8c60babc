"""Reference SQL (DuckDB dialect) for the jobs, used by the test suite.

Each file states, over the source tables registered as views under their own
names, what a job returns for its default arguments.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
