"""Expectation suites stored as JSON, so they can be edited without code changes.

A document is ``{"suite_name": ..., "expectations": [{"expectation_type": ..., "kwargs": {...}}]}``.
It applies to the raw table matching its suite name with the ``staging_`` prefix removed.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tillhouse.operators.rows import union_all
from tillhouse.quality.rules import (
    Rule,
    accepted_values,
    count_failures,
    not_null,
    unique,
)
from tillhouse.session import create_small_df

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
MINIMUM = "expect_column_min_to_be_between"
ROW_COUNT = "expect_table_row_count_to_be_between"

_BOUND_ARGUMENTS = {"min_value", "max_value"}
_REQUIRED_ARGUMENTS = {
    NOT_NULL: {"column"},
    UNIQUE: {"column"},
    IN_SET: {"column", "value_set"},
    MINIMUM: {"column"},
    ROW_COUNT: set(),
}


@dataclass(frozen=True)
class Expectation:
    """A single rule in a suite. Unknown types and arguments are rejected, so a typo cannot pass silently."""

    suite_name: str
    type: str
    kwargs: Mapping[str, Any]

    def __post_init__(self):
        if self.type not in _REQUIRED_ARGUMENTS:
            raise ValueError(f"{self.suite_name}: unknown expectation type {self.type}")
        provided_args = set(self.kwargs) - (
            _BOUND_ARGUMENTS if self.has_bounds else set()
        )
        if provided_args != _REQUIRED_ARGUMENTS[self.type]:
            mismatched_args = ", ".join(
                sorted(provided_args ^ _REQUIRED_ARGUMENTS[self.type])
            )
            raise ValueError(
                f"{self.suite_name}: {self.type} has missing or unknown arguments: {mismatched_args}"
            )

    @property
    def table(self) -> str:
        return self.suite_name.removeprefix("staging_")

    @property
    def column(self) -> str | None:
        return self.kwargs.get("column")

    @property
    def has_bounds(self) -> bool:
        """Whether this expectation bounds a table statistic; the other types count failing rows."""
        return self.type in (MINIMUM, ROW_COUNT)

    @property
    def allowed(self) -> tuple[float | None, float | None]:
        """The inclusive lower and upper bounds on the observed value; None means unbounded."""
        return (
            (self.kwargs.get("min_value"), self.kwargs.get("max_value"))
            if self.has_bounds
            else (0, 0)
        )


def parse_suites(documents: Iterable[str]) -> list[Expectation]:
    """Parse JSON suite documents into expectations, preserving their order."""
    return [
        Expectation(
            suite["suite_name"], entry["expectation_type"], entry.get("kwargs", {})
        )
        for suite in map(json.loads, documents)
        for entry in suite["expectations"]
    ]


def load_suites(folder: str | None = None) -> list[Expectation]:
    """Load expectations from the ``.json`` files in a local folder, defaulting to the bundled suites."""
    suite_dir = Path(folder) if folder else files(__package__) / "suites"
    suite_paths = sorted(
        (path for path in suite_dir.iterdir() if path.name.endswith(".json")), key=str
    )
    return parse_suites(path.read_text(encoding="utf-8") for path in suite_paths)


def evaluate(
    raw_tables: Mapping[str, DataFrame], expectations: Sequence[Expectation]
) -> DataFrame:
    """Return the ``observed`` value and ``success`` flag for each expectation.

    An expectation fails if it has no observed value, such as for a missing column or the minimum of an empty one.
    """
    if not expectations:
        raise ValueError("there are no expectations to evaluate")
    spark = raw_tables[expectations[0].table].sparkSession
    expectations_by_id = {
        f"expectation_{index}": exp for index, exp in enumerate(expectations)
    }
    expectations_df = create_small_df(
        spark,
        [
            (exp_id, exp.suite_name, exp.type, exp.column, *exp.allowed)
            for exp_id, exp in expectations_by_id.items()
        ],
        "id string, suite_name string, expectation_type string, column_name string, low double, high double",
    )
    testable = {
        exp_id: exp
        for exp_id, exp in expectations_by_id.items()
        if exp.column in (None, *raw_tables[exp.table].columns)
    }
    empty_df = create_small_df(spark, [], "id string, observed double")
    observations = union_all(
        [
            empty_df,
            *_count_failing_rows(raw_tables, testable),
            *_compute_table_statistics(raw_tables, testable),
        ]
    )

    observed = col("observed")
    is_within_bounds = observed.between(
        coalesce("low", observed), coalesce("high", observed)
    )
    return expectations_df.join(broadcast(observations), "id", "left").select(
        "suite_name",
        "expectation_type",
        "column_name",
        "observed",
        coalesce(is_within_bounds, lit(False)).alias("success"),
    )


def _count_failing_rows(
    raw_tables: Mapping[str, DataFrame], expectations_by_id: Mapping[str, Expectation]
) -> list[DataFrame]:
    rules_by_table: dict[str, list[Rule]] = {}
    for exp_id, exp in expectations_by_id.items():
        if exp.has_bounds:
            continue
        if exp.type == IN_SET:
            rule = accepted_values(exp.column, exp.kwargs["value_set"], exp_id)
        else:
            rule = (unique if exp.type == UNIQUE else not_null)(exp.column, exp_id)
        rules_by_table.setdefault(exp.table, []).append(rule)
    if not rules_by_table:
        return []
    return [
        count_failures(raw_tables, rules_by_table).selectExpr(
            "check_name AS id", "double(n_records) AS observed"
        )
    ]


def _compute_table_statistics(
    raw_tables: Mapping[str, DataFrame], expectations_by_id: Mapping[str, Expectation]
) -> list[DataFrame]:
    """Compute the column minimums and row count in a single aggregation per table."""
    aggs_by_table: dict[str, list] = {}
    for exp_id, exp in expectations_by_id.items():
        if exp.has_bounds:
            agg_expr = (
                count("*")
                if exp.type == ROW_COUNT
                else F.min(col(exp.column).try_cast("double"))
            )
            aggs_by_table.setdefault(exp.table, []).append(
                agg_expr.cast("double").alias(exp_id)
            )
    return [
        raw_tables[table].agg(*aggs).unpivot([], None, "id", "observed")
        for table, aggs in aggs_by_table.items()
    ]
