"""Exceptions for job failures that the user can act on."""


class NicheGridError(Exception):
    """Base class for errors raised explicitly by this package."""


class MissingInputError(NicheGridError):
    """A required table, document or folder is missing or contains no usable data."""


class SchemaError(NicheGridError):
    """An input is missing a required column or does not match the expected schema."""


class StorageError(NicheGridError):
    """A file could not be read completely. This does not imply that it is corrupt, and a retry may succeed."""


class StageFailedError(NicheGridError):
    """A refresh failed to publish its outputs."""
