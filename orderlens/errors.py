"""Exceptions that abort a job."""


class OrderlensError(Exception):
    """Base class for this library's exceptions."""


class SchemaError(OrderlensError):
    """A table does not match its declared schema."""


class DataQualityError(OrderlensError):
    """The data violates a quality rule that blocks publishing."""


class ReconciliationError(OrderlensError):
    """Two values that must match, such as the row counts of two stages, differ."""


class TableError(OrderlensError):
    """A stored table is missing, exists already or was written by someone else meanwhile."""


def reconcile(check_name: str, actual: object, expected: object) -> None:
    """Raise ``ReconciliationError`` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise ReconciliationError(f"{check_name}: found {actual}, expected {expected}")
