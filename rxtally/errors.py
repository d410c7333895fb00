"""Custom exceptions raised by rxtally jobs."""


class MissingInputError(RuntimeError):
    """A required input namespace, table or directory does not exist yet."""


class VerificationError(RuntimeError):
    """The data read back after a write does not match what was written."""


class InvalidQueryError(RuntimeError):
    """A SQL file or lookup cannot be run against the stored tables."""


class InvalidCsvError(RuntimeError):
    """A CSV header is missing or does not match the expected columns."""
