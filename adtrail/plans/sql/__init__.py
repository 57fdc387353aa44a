"""Plain SQL statements of the reports, one file per report, run by DuckDB in the tests.

Each file states its report the plain way (all visit-lead pairs joined, every
pair ranked, the undated ad joins materialised) over views named ``sessions``,
``leads``, ``vk_ads`` and ``ya_ads``. The Spark plans compute the same rows
without those blow-ups, so comparing the two checks the rewrites.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The plain SQL statement of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reports_with_sql() -> list[str]:
    """Names of all reports that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
