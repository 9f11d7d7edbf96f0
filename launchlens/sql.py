"""Reference SQL statements kept beside the analyses they describe.

Each `plans/sql/<name>.sql` states, in plain SQL over the input tables
registered as views under their own names, what the analysis of the same name
returns for the default dashboard parameters.  The test suite runs them on an
independent engine and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("launchlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files("launchlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
