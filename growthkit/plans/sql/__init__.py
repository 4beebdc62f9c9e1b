"""Independent DuckDB statements of what some reports compute.

Each file states one report in plain SQL over the input tables registered as
views under their names; the test suite compares the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of the statement ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
