"""Reference implementations of the queries in DuckDB SQL, for cross-checking on small data.

A statement references the tables in a data directory by name. It may also depend on other SQL
files in this package, which it declares in a comment line ``-- uses: first, second``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
