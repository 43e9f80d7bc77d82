"""Exceptions raised for invalid job input."""


class InvalidRecordError(ValueError):
    """Raised in strict mode when an input line is not a valid record."""


class ModelError(ValueError):
    """Raised when a saved model is corrupt or incompatible with the given records or settings."""
