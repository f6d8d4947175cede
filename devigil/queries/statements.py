"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The statements share no code with the Spark jobs and favor simplicity over performance, so they serve as
both an independent test oracle and concise documentation.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements. Each matches the name of its query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )


def load_statement(name: str) -> str:
    """Load a query's reference SQL, including the shared CTEs it depends on."""
    return prepend_shared_definitions((_SQL_FOLDER / f"{name}.sql").read_text())


def prepend_shared_definitions(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    shared_ctes = {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in (_SQL_FOLDER / "shared").iterdir()
    }

    def resolve_dependencies(query: str) -> list[str]:
        references = [
            name
            for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
            if name in shared_ctes
        ]
        return [
            dependency
            for name in references
            for dependency in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if definitions else sql
