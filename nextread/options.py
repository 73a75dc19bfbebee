"""Validation of named options such as modes and variants."""

from collections.abc import Collection


def require_option(value: str, choices: Collection[str], option_name: str) -> str:
    """Return `value` if it is in `choices`; otherwise raise a ValueError listing the valid choices."""
    if value not in choices:
        raise ValueError(
            f"Unknown {option_name} {value!r}; expected one of: {', '.join(choices)}"
        )
    return value
