"""Reference DuckDB SQL that defines the expected results for testing the Spark queries.

Each file in `sql/` is named after its result and reads the input tables as views. An optional
first line, `-- uses: a, b`, declares dependencies on other files. The SQL favours being easy to
verify over performance, so it uses per-row windows, self-joins and exact percentiles.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def reference_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def reference_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            dependencies, _, sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
