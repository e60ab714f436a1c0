"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over speed and share no logic with the Spark code, so they serve as an
independent check on it. They expect each input table to be registered as a view of the same name.
"""

from importlib.resources import files

from termtide.schema import DIMS


def load_statement(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from a package and prepend the shared CTEs."""
    return with_shared_ctes(_read_sql_file(package, name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``feed_rows`` and ``entries``, and expand the ``{dims}`` placeholder."""
    shared_ctes = _read_sql_file("termtide.operators", "relations")
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{query})".replace(
        "{dims}", ", ".join(DIMS)
    )


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
