"""Hash families for sketches, and deterministic pseudorandom values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.sharing import evaluate_once

MERSENNE_PRIME = 2**31 - 1
_DIGIT_BYTES = 7


class LinearHash(NamedTuple):
    """The hash ``(a * x + b) mod p``, where ``x`` is the key's UTF-8 bytes read as an integer."""

    a: int
    b: int
    p: int


class HashFamily(NamedTuple):
    """A family of linear hash functions, each mapping a key to a position in ``[0, size)``."""

    hashes: tuple[LinearHash, ...]
    size: int

    def with_residues(self, df: DataFrame, key: str) -> DataFrame:
        """Add the columns ``positions_sql`` requires: the key's integer value modulo each ``p``."""
        moduli = sorted({p for _, _, p in self.hashes})
        residues = {f"_residue_{p}": digits_mod(F.col("_digits"), p) for p in moduli}
        return df.withColumn("_digits", key_to_digits(key)).withColumns(residues)

    def positions_sql(self) -> list[str]:
        """Return one SQL expression per hash, to evaluate on the output of ``with_residues``."""
        return [
            f"int(({a % p}L * _residue_{p} + {b % p}L) % {p}L % {self.size}L)"
            for a, b, p in self.hashes
        ]


def generate_hashes(count: int) -> tuple[LinearHash, ...]:
    """Generate hashes whose coefficients are powers of the two MINSTD multipliers."""
    return tuple(
        LinearHash(
            pow(48271, i, MERSENNE_PRIME), pow(16807, i, MERSENNE_PRIME), MERSENNE_PRIME
        )
        for i in range(1, count + 1)
    )


def key_to_digits(key: str) -> Column:
    """Encode a key's UTF-8 bytes as an arbitrary-length big-endian array of seven-byte digits."""
    padded_length = (
        F.expr(f"int(octet_length(`{key}`) div {_DIGIT_BYTES} + 1)") * _DIGIT_BYTES
    )
    padded = F.lpad(F.col(key).cast("binary"), padded_length, F.lit(b"\0"))

    def split_into_digits(data: Column) -> Column:
        start_positions = F.sequence(F.lit(1), F.length(data), F.lit(_DIGIT_BYTES))
        return F.transform(
            start_positions,
            lambda pos: F.conv(
                F.hex(F.substring(data, pos, _DIGIT_BYTES)), 16, 10
            ).cast("long"),
        )

    return evaluate_once(padded, split_into_digits)


def digits_mod(digits: Column, modulus: int) -> Column:
    """Return the integer encoded by a ``key_to_digits`` array, modulo ``modulus``."""
    if not 0 < modulus <= 2**31:
        raise ValueError(f"modulus must be between 1 and 2^31, got {modulus}")
    base = pow(256, _DIGIT_BYTES, modulus)
    zero = F.lit(0).cast("long")
    return F.aggregate(digits, zero, lambda acc, digit: (acc * base + digit) % modulus)


def trailing_zeros(value: Column) -> Column:
    """Count the trailing zero bits of ``value``. Returns 0 when the value is 0."""
    return F.when(value == 0, 0).otherwise(F.bit_count(value.bitwiseAND(-value) - 1))


def seeded_random(number: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom value: the top 60 bits of the MD5 of ``seed:number``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), number.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
