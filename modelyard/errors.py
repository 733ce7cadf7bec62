"""Custom exceptions raised by the library."""


class InvalidInput(ValueError):
    """Raised when an argument, configuration or table is invalid for the requested job."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already created the file or committed the table version."""
