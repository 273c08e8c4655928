"""Reference SQL of queries whose result can be stated in plain SQL.

Each ``<name>.sql`` file states, over the raw tables registered as views under
their table names, what one job returns. The statements are written for DuckDB
and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
