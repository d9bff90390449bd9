"""Exceptions raised by Tidebook jobs."""


class TidebookError(Exception):
    """Base class that lets a scheduler distinguish expected failures from crashes."""


class ConfigurationError(TidebookError, ValueError):
    """A job parameter has an invalid value."""


class SchemaError(TidebookError):
    """The input columns do not match the expected schema."""


class MissingStoreError(TidebookError):
    """Nothing has been written at the location yet."""


class EmptyStoreError(TidebookError):
    """The store exists but has no dated rows to resume from."""


class ConcurrentWriteError(TidebookError):
    """The write was not committed because another writer modified the table concurrently."""


class SourceOutageError(TidebookError):
    """Fetching failed for stored weeks, so continuing would delete them from the store."""


class ValidationError(TidebookError):
    """Strict validation found data that violates a hard rule."""
