"""Runnable jobs: each takes a Spark session and the folder of source tables.

Some jobs ship a DuckDB statement (``<job>.sql`` beside this file) that states the
same result as a plain range-join or aggregate query; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement that restates job ``name``, if it has one."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
