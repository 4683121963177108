"""Numeric literals, validation and strict parsing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept forms such as "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def array_literal(values: Iterable[float], data_type: str) -> Column:
    """Build an array literal, avoiding the several JVM calls per element that ``lit`` makes."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast(
        f"array<{data_type}>"
    )


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def is_vector(values: Column | str, width: int) -> Column:
    """Check whether an array contains exactly ``width`` finite numbers. Never returns null."""
    is_valid = (F.array_size(values) == width) & F.forall(
        values, lambda x: is_finite(x)
    )
    return F.coalesce(is_valid, F.lit(False))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer string, returning null if it is malformed or overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
