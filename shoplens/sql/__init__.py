"""Plain-SQL statements of what the jobs compute, for checking them with DuckDB.

Each query file is a final SELECT over the named steps defined in
clean_sales.sql (clean tables, sales rows, order documents, purchase edges),
which are written as plain joins and groupings over the raw tables.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "clean_sales.sql"
    )


def reference_sql(name: str) -> str:
    """The full statement for one query: the shared steps, then its SELECT."""
    return "WITH " + _text("clean_sales.sql").strip().rstrip(",") + "\n" + _text(f"{name}.sql")
