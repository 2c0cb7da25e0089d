"""The reports: DataFrame -> DataFrame functions and ``run_*`` jobs over a folder of tables.

Next to the modules lie ``<report>.sql`` files: the same reports stated in plain SQL over views
named after the tables, used to check the Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name`` (``tarmac/plans/<name>.sql``)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
