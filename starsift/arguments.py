"""Argument validation that fails a job before it reads or overwrites any data."""


def require_at_least(minimum: float, **values: float) -> None:
    """Raise ``ValueError`` naming the first value that is below ``minimum``."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_one_of(choices, **values) -> None:
    """Raise ``ValueError`` naming the first value that is not among ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(f"{name} must be one of {list(choices)}, got {value!r}")
