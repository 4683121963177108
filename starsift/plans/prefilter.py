"""Bloom filter prefiltering to avoid shuffling most of a large table in a selective join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.word_filter import SizedFilter
from starsift.plans.checkpoints import row_count
from starsift.plans.joins import fits_broadcast

KEYS_PER_WORD = 2
# The filter is broadcast, so cap its size in 64-bit words. Past the cap, false positives increase.
MAX_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in materialized ``lookup_keys``."""
    n_words = min(row_count(lookup_keys) // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    filter_spec = SizedFilter(n_words, n_hashes=4)
    word_index = filter_spec.word(key)
    mask = filter_spec.mask(key)
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def prefiltered_anti_join(
    rows: DataFrame, excluded_keys: DataFrame, key: str
) -> DataFrame:
    """Anti-join with a materialized table of distinct keys, shuffling only possible matches."""
    candidates, non_matches = split_by_bloom_filter(rows, excluded_keys, key)
    return non_matches.union(
        candidates.join(excluded_keys.hint("shuffle_hash"), key, "anti").select(
            *rows.columns
        )
    )


def prefilter_for_join(
    rows: DataFrame, lookup_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` with no match in ``lookup_keys``, so a subsequent join shuffles less.

    If ``lookup_keys`` can be broadcast, the join needs no shuffle and ``rows`` is returned unchanged.
    Null keys are treated as equal, so no potential match is dropped.
    """
    if fits_broadcast(lookup_keys):
        return rows
    key = F.struct(*keys).alias("_key")
    # Hashes depend on the data type, so cast both sides to the type a comparison would widen them to.
    common_type = rows.select(key).union(lookup_keys.select(key)).schema[0].dataType
    key = key.cast(common_type).alias("_key")
    candidates, _ = split_by_bloom_filter(
        rows.select("*", key), lookup_keys.select(key), "_key"
    )
    return candidates.drop("_key")
