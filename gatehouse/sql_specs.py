"""Reference SQL that specifies each query's expected result, for documentation and tests.

Each package has a `sql/<query>.sql` file per query next to its code. The statements run in DuckDB
against the input tables and favour clarity over scalability: unbounded windows, self-joins and recursion.
Shared definitions are in `operators/definitions.sql`.
"""

from importlib.resources import files

_PACKAGES = ("plans", "streaming", "reports")


def all_specs() -> dict[str, str]:
    """Return a mapping of query name to complete SQL statement."""
    sql_folders = (files("gatehouse") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): with_shared_definitions(
            file.read_text(encoding="utf-8")
        )
        for folder in sql_folders
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
    }


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to a query."""
    definitions = (files("gatehouse") / "operators" / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"
