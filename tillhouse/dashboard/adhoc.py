"""Ad hoc SQL queries against the marts."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.models.marts import Marts


def run_query(
    marts: Marts, query: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Register the marts as session-scoped temporary views and run a parameterized SQL query.

    Parameters are bound to ``:name`` or ``?`` markers and are never interpolated into the query. A list is
    bound as an array, for use with ``array_contains``.
    """
    for name, df in marts.models().items():
        df.createOrReplaceTempView(name)
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return marts.dim_date.sparkSession.sql(query, args=sql_args)
