"""Sizing and bit addressing for a blocked Bloom filter."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.arguments import require_at_least

_MAX_KEYS_PER_WORD = 128


@dataclass(frozen=True)
class SizedFilter:
    """A blocked Bloom filter. All of a key's bits share one 64-bit word, so a probe is one join."""

    n_words: int
    n_hashes: int

    @classmethod
    def for_traffic(cls, expected_keys: int, error_rate: float) -> "SizedFilter":
        """Return a near-minimal filter that meets ``error_rate`` for up to ``expected_keys``."""
        require_at_least(1, expected_keys=expected_keys)
        if not 0 < error_rate < 1:
            raise ValueError(f"error_rate must lie between 0 and 1, got {error_rate}")
        keys_per_word = 32.0
        while True:
            rate, n_hashes = min(
                (_word_error_rate(keys_per_word, k), k) for k in range(1, 11)
            )
            if rate <= error_rate:
                return cls(math.ceil(expected_keys / keys_per_word), n_hashes)
            keys_per_word *= 0.9

    def word(self, key: str) -> Column:
        """Return the index of the word that holds the key's bits."""
        return F.pmod(F.xxhash64(F.lit(1), key), F.lit(self.n_words))

    def mask(self, key: str) -> Column:
        """Return the key's bitmask within its word."""
        bits = (
            f"shiftright(xxhash64(2, `{key}`), {6 * i}) & 63"
            for i in range(self.n_hashes)
        )
        return F.expr(" | ".join(f"shiftleft(1L, int({bit}))" for bit in bits))


def _word_error_rate(keys_per_word: float, n_hashes: int) -> float:
    """Return the false-positive rate for Poisson-distributed keys per word (Putze et al., 2007)."""
    ratios = keys_per_word / np.arange(1, _MAX_KEYS_PER_WORD + 1)
    return float(
        math.exp(-keys_per_word) * np.cumprod(ratios) @ _error_rates_by_load(n_hashes)
    )


@cache
def _error_rates_by_load(n_hashes: int) -> list[float]:
    """Return the false-positive rates of a word holding 1 to ``_MAX_KEYS_PER_WORD`` keys."""
    fill_ratios = np.arange(65) / 64
    fill_probs = (fill_ratios == 0).astype(float)
    rates = []
    for _ in range(_MAX_KEYS_PER_WORD):
        for _ in range(n_hashes):
            fill_probs = fill_probs * fill_ratios + np.roll(
                fill_probs * (1 - fill_ratios), 1
            )
        rates.append(fill_probs @ fill_ratios**n_hashes)
    return rates
