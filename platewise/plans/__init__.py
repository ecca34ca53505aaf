"""The analyses, each a function from DataFrames to a lazy DataFrame.

Most queries ship a DuckDB statement of the same result in a ``.sql`` file
named after the query, kept beside this package's modules; the test suite
compares the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """The DuckDB statement stating what query ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
