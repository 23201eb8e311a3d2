"""Exceptions raised by the library."""

from py4j.protocol import Py4JJavaError


class MigrationError(Exception):
    """A job cannot continue without manual intervention."""


class TargetError(MigrationError):
    """The target is missing or is not in the state the job requires."""


class ReconciliationError(MigrationError):
    """The written data does not match the source data; the result was not published."""


class DatabaseConnectionError(MigrationError):
    """A database connection could not be opened."""


class StatementError(MigrationError):
    """The database rejected a SQL statement."""


def summarise_error(error: BaseException) -> str:
    """Return the first line of the error message, for reports that must not include full stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    lines = message.strip().splitlines()
    return lines[0] if lines else type(error).__name__
