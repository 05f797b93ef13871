"""Exceptions that abort a job. The CLI maps them to exit codes."""


class JobError(RuntimeError):
    """A job aborted deliberately, leaving the stored tables in a consistent state."""

    exit_code = 1


class NotPublishedError(JobError):
    """The publisher has not released the requested files yet, so a later retry may succeed."""

    exit_code = 2


class LoadError(JobError):
    """A published file could not be fully loaded."""


class QualityError(JobError):
    """A data quality check with severity ``error`` found violations."""
