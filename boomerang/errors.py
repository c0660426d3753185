"""Custom exceptions raised by Boomerang jobs."""


class BoomerangError(Exception):
    """Base class for errors the caller can fix. The message explains how."""


class MissingInputError(BoomerangError, FileNotFoundError):
    """A required table, model or statistics file does not exist."""


class ChangedInputError(BoomerangError):
    """An input has changed since the existing outputs were generated."""


class SchemaError(BoomerangError, ValueError):
    """A table is missing required columns or contains disallowed columns."""


class ModelError(BoomerangError, ValueError):
    """A model cannot be fitted or loaded, or fails validation."""
