"""Exceptions raised to abort a job."""


class JobError(Exception):
    """A job aborted deliberately before publishing any output."""


class MissingInput(JobError):
    """A required input table is missing, unreadable or empty."""


class ConstraintViolation(JobError):
    """Rows violate a constraint declared on their table."""


class ConcurrentChange(JobError):
    """Another job modified a table between this job's read and write. It is safe to retry."""


class UnsafeOverwrite(JobError):
    """A write would destroy files that are not an earlier version of the same output."""
