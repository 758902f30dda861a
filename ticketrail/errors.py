"""Job exceptions and the argument validation that runs before processing starts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class TicketrailError(Exception):
    """Base class for input or configuration errors that the user can correct."""


class MissingInputError(TicketrailError, FileNotFoundError):
    """A required input path does not exist or was not fully written."""


class InvalidInputError(TicketrailError, ValueError):
    """An argument or input table failed validation."""


def require_columns(*requirements: tuple[str, DataFrame, Iterable[str]]) -> None:
    """Validate (description, DataFrame, required columns) tuples and report all missing columns in one error."""
    errors = []
    for description, df, required_columns in requirements:
        if missing_columns := [
            name for name in required_columns if name not in df.columns
        ]:
            errors.append(
                f"{description} lacks the columns {', '.join(missing_columns)}"
            )
    if errors:
        raise InvalidInputError("; ".join(errors))


def require_positive(**settings: int) -> None:
    """Raise ``InvalidInputError`` if any count, size or duration is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise InvalidInputError(f"{name} must be at least 1, not {value}")
