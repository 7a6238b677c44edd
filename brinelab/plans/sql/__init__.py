"""Reference implementations of the queries in DuckDB SQL. The tests compare the query results against them.

``<query>.sql`` implements one query and may use the shared CTEs in ``terms.sql``. SQL cannot decode images,
so a few statements also need a ``readable_images`` view with the ``file_name`` of each decodable image.
"""

from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    names = [
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return sorted(set(names) - {"terms"})


def statement(query_name: str) -> str:
    """Return a query's complete SQL statement, including the shared CTEs."""
    return with_shared_ctes(_read(query_name))


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a SELECT statement so that the shared CTEs are in scope."""
    return f"{_read('terms')}SELECT * FROM (\n{select_sql})"


def needs_readable_images(query_name: str) -> bool:
    """Return whether a query's SQL references the ``readable_images`` view."""
    return "readable_images" in _read(query_name)


def _read(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
