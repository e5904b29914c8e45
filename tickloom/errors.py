"""Exceptions raised by tickloom jobs."""


class TickloomError(Exception):
    """Base class for all tickloom exceptions."""


class UsageError(TickloomError):
    """A command received incompatible options."""


class EmptyBatchError(TickloomError):
    """A load found no landed fetches of the expected type."""


class MissingTableError(TickloomError):
    """A required table does not exist."""


class TableConflictError(TickloomError):
    """A write is incompatible with the stored table or conflicts with a concurrent write."""


class DataQualityError(TickloomError):
    """A data quality test failed or a source is stale."""


class NotConvergedError(TickloomError):
    """A model fit did not converge within the iteration limit."""
