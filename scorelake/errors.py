"""Exceptions that jobs report as an error message instead of a stack trace."""


class ScorelakeError(Exception):
    """Base class for all scorelake exceptions."""


class MissingInputError(ScorelakeError):
    """A required table, directory or saved model does not exist."""


class EmptyResultError(ScorelakeError):
    """A step has no rows to process, so continuing would publish meaningless output."""


class OutputPathConflictError(ScorelakeError):
    """The output path contains something other than a previous version of the table."""


class TooManyValuesError(ScorelakeError):
    """A collection that must be small, such as the class labels, exceeds its size limit."""
