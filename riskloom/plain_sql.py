"""Reference SQL implementations of each output, used to validate the Spark jobs on small datasets.

The statements in each domain's `sql` folder are written for DuckDB, over views named after the input tables. They
favour readability over performance. A `-- uses: a, b` line declares a statement's dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build an executable query from the named statement, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
