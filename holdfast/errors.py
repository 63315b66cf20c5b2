"""Exception types that callers may want to handle separately."""

from collections.abc import Collection, Iterable


class MissingInputError(FileNotFoundError):
    """Raised when a required table, column, saved model or upstream output is missing."""


class InvalidDataError(ValueError):
    """Raised when the input exists but cannot produce a valid result."""


def validate_choices(
    kind: str, values: Iterable[str], allowed: Collection[str]
) -> None:
    """Raise a ValueError listing the valid choices if any value is not in `allowed`."""
    if unknown := [repr(value) for value in values if value not in allowed]:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
