"""Loading of the queries' SQL statements and the dependencies between them."""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` as a single DuckDB query, recursively including its ``-- uses:`` dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in (
            body.partition(_USES_DIRECTIVE)[2]
            .partition("\n")[0]
            .replace(",", " ")
            .split()
        ):
            if dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()
