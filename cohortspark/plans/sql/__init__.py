"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles.

The queries favour clarity over performance and share no code with the jobs. A file's
``-- uses:`` line declares its dependencies: the other queries that it references as tables.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Return the self-contained query that computes ``name`` from the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in parse_dependencies(sql):
            if name not in dependencies:
                collect_dependencies(_read_sql(name))
                dependencies[name] = _read_sql(name)

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def parse_dependencies(query: str) -> list[str]:
    """Return the dependency names declared on the query's ``-- uses:`` lines."""
    return " ".join(re.findall(r"^-- uses: (.*)", query, re.MULTILINE)).split()


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
