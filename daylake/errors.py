"""Exceptions for failures that a job operator can act on."""


class DaylakeError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SettingsError(DaylakeError, ValueError):
    """A feed setting, date or option is invalid."""


class MissingSourceError(DaylakeError):
    """A source table, folder or column doesn't exist."""


class StoreError(DaylakeError):
    """The store is missing required data or can't accept a write."""


class ConcurrentModificationError(StoreError):
    """Another run has modified a table since this run read it."""
