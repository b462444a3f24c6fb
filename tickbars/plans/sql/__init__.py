"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named after the query it checks and reads the tables as views
named after them.  Times are computed as instants (``TIMESTAMPTZ``) from epoch
arithmetic, so results do not depend on the database's time zone.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
