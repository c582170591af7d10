"""Non-retryable errors caused by invalid input data."""

from collections.abc import Iterable


class DataError(Exception):
    """Raised when the input data is invalid for the job."""


class SchemaError(DataError):
    """Raised when a table or column is missing, or a column has an incompatible type."""


class QualityError(DataError):
    """Raised when data quality rules fail; ``failed`` lists the names of all failed rules."""

    def __init__(self, description: str, failed: Iterable[str]):
        self.failed = sorted(failed)
        super().__init__(f"{description} failed: {', '.join(self.failed)}")
