"""Exceptions raised to abort a job on invalid data."""


class DataError(RuntimeError):
    """Raised when continuing with the current data would write incorrect results."""


class CorruptInputError(DataError):
    """Raised when the raw zone contains a malformed document."""


class KeyCollisionError(DataError):
    """Raised when two members of a dimension share a key."""
