"""Named jobs. Each takes ``(spark, root)``, reads the raw tables under ``root`` and
returns one lazy DataFrame; nothing is collected to the driver.

``sql/`` beside these modules holds reference SQL (DuckDB dialect) for the jobs whose
result plain SQL can state, written over the raw tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
