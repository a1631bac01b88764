"""Runnable jobs: each reads a folder of stored tables and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults, pins the session to UTC and returns a lazy DataFrame;
nothing is collected to the Spark driver. Reference SQL for a job, where one can
state its result, sits beside it as ``<job>.sql`` and is read with
:func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` (DuckDB dialect, tables as views under their names)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that ship reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
