"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """Raised for unusable input, or in strict mode for a row that would be quarantined."""
