"""Plain SQL equivalents of the queries, for validating their results on another engine (DuckDB).

Each statement is stored in the ``sql`` folder of the package that defines the query. It may reference the
source tables, and any other statement by file name. A ``-- Takes <name> FROM <statement>`` directive
substitutes that statement for every reference to the table or statement ``<name>``.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_SUBSTITUTION = re.compile(r"^-- Takes (\w+) FROM (\w+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Return the SQL for ``name`` with its dependencies included as CTEs, so it needs only the source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for target, replacement in _TABLE_SUBSTITUTION.findall(sql):
            ctes[target] = f"{target} AS (\n{statement(replacement)})"
        for dependency in _TABLE_NAME.findall(_TABLE_SUBSTITUTION.sub("", sql)):
            if dependency in statement_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
