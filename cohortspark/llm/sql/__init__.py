"""DuckDB SQL reference implementations of the corpus jobs, used to verify results in tests."""

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL query that computes ``name`` from the ``documents`` table."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
