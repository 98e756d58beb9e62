"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Raised when a job cannot continue. The message explains how to fix the problem."""


class MissingInputError(JobError):
    """Raised when a required dump, table or column is missing."""


class NotFittedError(JobError):
    """Raised when a model is used before it has been trained."""


class DataTestError(JobError):
    """Raised when a table fails a data test that downstream steps rely on."""
