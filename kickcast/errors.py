"""Exceptions raised by strict modes, leakage checks and stores."""

from pyspark.sql import DataFrame


class DataError(ValueError):
    """The input violates a validation rule that the caller enabled."""


class LeakageError(DataError):
    """Data from at or after a cutoff or kickoff would have leaked into an earlier computation."""


class ConstraintError(DataError):
    """A commit would have written rows that violate their table's constraints."""


class ConflictError(RuntimeError):
    """A concurrent writer changed data that a commit depended on. Retrying the transaction may succeed."""


def raise_if_any_rows(
    invalid_df: DataFrame, description: str, error_type: type[DataError] = DataError
) -> None:
    """Raise ``error_type`` with the row count if ``invalid_df`` is not empty."""
    count = invalid_df.count()
    if count:
        raise error_type(f"{count} {description}")
