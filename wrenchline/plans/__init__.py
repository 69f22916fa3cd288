"""Query plans over the service-center tables.

``sql/<query>.sql`` holds, for queries whose result can be stated in plain
SQL, an independent DuckDB statement of what the query returns. The tests
compare each query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of ``name``'s result, or None when there is none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
