"""Exceptions for invalid job input or configuration."""


class BlockweirError(Exception):
    """Base class for all blockweir exceptions."""


class ConfigurationError(BlockweirError):
    """Raised when the session configuration, manifest or job arguments are invalid."""


class SchemaDriftError(BlockweirError):
    """Raised when the stored columns do not match the declared schema."""


class RefusedRequestError(BlockweirError):
    """Raised when a lookup or query is malformed, references an unknown object, or is not read-only."""


class BrokenViewError(BlockweirError):
    """Raised when a view file cannot be loaded."""
