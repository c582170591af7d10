"""Date and state filter shared by all sales reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class SalesFilter:
    """Filter on an inclusive purchase date range and customer states.

    Omitting the date range matches all dates. Omitting the states matches all states, including null.
    """

    start: date | None = None
    end: date | None = None
    states: Sequence[str] = ()

    def __post_init__(self):
        if (self.start is None) != (self.end is None):
            raise ValueError("a date range needs both its start and its end")
        if isinstance(self.states, str):
            raise TypeError("states is a list of state codes, not a single text")

    @property
    def has_dates(self) -> bool:
        return self.start is not None

    def date_filter(self) -> Column:
        """Return the filter predicate for ``full_date``."""
        return (
            col("full_date").between(self.start, self.end)
            if self.has_dates
            else lit(True)
        )

    def state_filter(self) -> Column:
        """Return the filter predicate for ``state``."""
        return col("state").isin(list(self.states)) if self.states else lit(True)


NO_FILTER = SalesFilter()
