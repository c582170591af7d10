"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package's ``sql`` folder contains deliberately simple queries that document the expected results and
serve as test oracles for the Spark jobs. A ``-- uses: a, b`` line declares a query's dependencies.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_query(name: str, *extra_packages: Path) -> str:
    """Build a self-contained query over the input tables, including its transitive dependencies as CTEs."""
    roots = (Path(__file__).parent, *extra_packages)
    files = {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        if statement_name not in statements:
            sql = files[statement_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_statement(dependency)
            statements[statement_name] = sql

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
