"""Column expressions for keys, text, dates, money and CSV fields. All of them run inside the JVM."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def sql_literal(value: str | float | bool) -> str:
    """Format a string, number or boolean as a SQL literal, escaping special characters."""
    if not isinstance(value, str):
        return repr(value)
    # Escape ${name} because Spark applies variable substitution even inside string literals.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal of the given type in one call, avoiding the per-element calls made by ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)
