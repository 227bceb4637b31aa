"""Reference DuckDB SQL implementations of the jobs, used by the tests to compute expected output.

Each file in ``sql/`` is one SELECT over the input tables and may reference other files by name.
The statements define the correct results and are not designed to scale.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> set[str]:
    """Return the names of all statements, including both jobs and shared subqueries."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[cte_name]
        ):
            if dependency in _load_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
