"""Reference implementations of the corpus queries in DuckDB SQL, using brute-force all-pairs comparisons."""

from importlib.resources import files


def read_sql_statement(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
