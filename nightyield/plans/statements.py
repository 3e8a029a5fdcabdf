"""Reference implementations of the queries in plain SQL for DuckDB.

Each ``.sql`` file is stored next to its query and is not optimised for scale, so it serves as an independent
correctness check. A ``-- uses: a, b`` directive declares dependencies on other files whose results it reads as
tables, and an ``-- include: c`` directive inlines the contents of another file.
"""

import re
from pathlib import Path

STATEMENT_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


def _load_sql(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _load_sql(match[1]),
        STATEMENT_PATHS[name].read_text(encoding="utf-8"),
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables from ``<name>.sql``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql(cte_name)
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
