"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

Spark counts every n-gram in the corpus and derives discounts and probabilities with joins. The
model is stored in additive form: a context's weight is its log back-off, and an n-gram's weight is
its log probability gain over backing off. The log probability of a text is then the sum of the
weights of all its n-grams and contexts, with 0 for unseen ones, so each weight can be looked up
independently, wherever it is stored.

Each key is the XOR of the language hash and one hash per (symbol, position) pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of
from starsift.functions.numbers import array_literal
from starsift.llm import arrays
from starsift.llm.rows import prepare_documents
from starsift.plans.checkpoints import materialize, scratch_broadcast
from starsift.plans.joins import lookup
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNITS = ("character", "word")
ARRAY_ENTRIES = 8_192
MAX_BROADCAST_ENTRIES = 4_000_000
# Weights are quantized to multiples of this many nats, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-20
# Cap the log perplexity, since a long text with no letters would otherwise overflow a double.
_MAX_LOG = 100.0
_BEGIN, _END = 2**64 - 1, 2**64 - 2


class KneserNeyModel(NamedTuple):
    """A fitted model. ``table`` has ``tier, keys, weights`` rows, with both arrays sorted by key.

    Tier ``t`` holds the entries whose corpus frequency is in ``[2**t, 2**(t + 1))``.
    """

    table: DataFrame
    order: int
    unit: str


def fit_kneser_ney(
    docs: DataFrame, order: int = 4, unit: str = "character"
) -> KneserNeyModel:
    """Fit an unpruned character or word n-gram model to all ``doc_id, text, lang`` rows.

    A null text is treated as empty, and a null language is treated as a separate language.
    """
    require_at_least(1, order=order)
    require_one_of(UNITS, unit=unit)
    ngrams = _compute_adjusted_counts(_with_language_hash(docs), order, unit)
    discounted = lookup(
        ngrams, materialize(_estimate_discounts(ngrams)), ["language", "order"]
    ).withColumn("discount", F.col("discounts")[F.least("count", F.lit(3)) - 1])
    contexts = materialize(
        discounted.groupBy("context").agg(
            F.sum("frequency").alias("context_frequency"),
            F.sum("count").alias("total"),
            (F.sum("discount") / F.sum("count") * F.max("base")).alias("backoff"),
        )
    )
    discounted_prob = (F.col("count") - F.col("discount")) / F.col("total")
    terms = lookup(discounted, contexts, "context", keys_like=ngrams)
    terms = materialize(
        terms.select(
            "order",
            "key",
            "suffix",
            "frequency",
            discounted_prob.alias("own"),
            "backoff",
        )
    )

    weight_dfs = [contexts.select("context", "context_frequency", F.log("backoff"))]
    current_terms = terms.filter(F.col("order") == 1).withColumn("lower", F.lit(1.0))
    for length in range(1, order + 1):
        backoff_prob = F.col("backoff") * F.col("lower")
        weight_dfs.append(
            current_terms.select(
                "key", "frequency", F.log1p(F.col("own") / backoff_prob)
            )
        )
        if length < order:
            lower_order_probs = materialize(
                current_terms.select("key", F.col("own") + backoff_prob).toDF(
                    "suffix", "lower"
                )
            )
            current_terms = lookup(
                terms.filter(F.col("order") == length + 1), lower_order_probs, "suffix"
            )
    weights = reduce(DataFrame.union, weight_dfs).toDF("key", "frequency", "weight")
    return KneserNeyModel(_pack_sorted_weights(weights), order, unit)


def compute_perplexities(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id, perplexity``, with a null perplexity for languages not in the model.

    Perplexity is normalized by the number of words or letters, plus one for the end-of-text symbol.
    Other characters add to the log loss but not to the length, so that highly predictable markup
    does not score as well as prose.

    The most frequent tiers are broadcast, up to ``MAX_BROADCAST_ENTRIES`` entries. Keys missing
    from the broadcast are joined to the remaining tiers. Keys in those tiers are rare, so the join
    has few matches and no hot keys.
    """
    tier_sizes = dict(model.table.groupBy("tier").agg(F.sum(F.size("keys"))).collect())
    tiers = sorted(tier_sizes, reverse=True)
    cumulative_sizes = accumulate(tier_sizes[tier] for tier in tiers)
    frequent_tiers = [
        tier
        for tier, total in zip(tiers, cumulative_sizes)
        if total <= MAX_BROADCAST_ENTRIES
    ]
    is_frequent = F.col("tier").isin(frequent_tiers)
    is_whole = frequent_tiers == tiers

    frequent_entries = model.table.filter(is_frequent).toArrow()
    keys = arrays.flatten_values(frequent_entries["keys"])
    sort_indices = np.argsort(keys, kind="stable")
    broadcast_model = scratch_broadcast(
        docs.sparkSession,
        (
            keys[sort_indices],
            arrays.flatten_values(frequent_entries["weights"])[sort_indices],
        ),
    )
    score_fn = partial(
        _score_block, order=model.order, unit=model.unit, is_whole=is_whole
    )
    scored = _with_language_hash(docs).mapInArrow(
        lambda batches: (
            score_fn(block, *broadcast_model.value)
            for block in arrays.iter_blocks(batches)
        ),
        "doc_id bigint, length bigint, weight bigint, missed array<bigint>",
    )
    if not is_whole:
        scored = _with_rare_weights(
            materialize(scored), model.table.filter(~is_frequent)
        )
    perplexity = F.exp(
        F.least(-F.col("weight") * WEIGHT_UNIT / F.col("length"), F.lit(_MAX_LOG))
    )
    return scored.select(
        "doc_id", F.when(F.col("weight") != 0, perplexity).alias("perplexity")
    )


def _with_language_hash(docs: DataFrame) -> DataFrame:
    rows = prepare_documents(docs, F.col("lang").cast("string").alias("lang"))
    return rows.select("doc_id", "text", F.xxhash64("lang").alias("language"))


def _compute_adjusted_counts(rows: DataFrame, order: int, unit: str) -> DataFrame:
    """Count the n-grams of every order up to ``order``.

    Below the highest order, ``count`` is the continuation count: the number of distinct symbols
    that precede the n-gram.
    """
    hash_cols = ["language", *(f"back_{distance}" for distance in range(order))]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            ngrams = _extract_ngrams(block, order, unit)
            yield pa.record_batch(
                [*ngrams.parts, np.bincount(ngrams.codes)], [*hash_cols, "frequency"]
            )

    schema = ", ".join(f"{name} bigint" for name in (*hash_cols, "frequency"))
    partial_counts = rows.drop("doc_id").mapInArrow(count_ngrams, schema)
    highest_order_counts = partial_counts.groupBy(*hash_cols).agg(
        F.sum("frequency").alias("frequency")
    )
    keys = list(
        accumulate(map(F.col, hash_cols), lambda acc, part: acc.bitwiseXOR(part))
    )
    suffixes = [
        F.struct(
            F.lit(length).alias("order"),
            keys[length].alias("key"),
            keys[length].bitwiseXOR(F.col("back_0")).alias("context"),
            keys[length - 1].alias("suffix"),
        )
        for length in range(1, order + 1)
    ]
    ngrams = materialize(
        highest_order_counts.select(
            "language", "frequency", F.inline(F.array(*suffixes))
        )
        .groupBy("language", "order", "key", "context", "suffix")
        .agg(F.sum("frequency").alias("frequency"))
    )
    continuation_counts = ngrams.groupBy(F.col("suffix").alias("key")).count()
    joined = ngrams.join(continuation_counts, "key", "left")
    return materialize(joined.withColumn("count", F.coalesce("count", "frequency")))


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate ``discounts`` for counts 1, 2 and 3+ per language and order, from counts of counts.

    A discount that is undefined or out of range on a small corpus falls back to half its count.
    ``base`` is the uniform probability that unigrams back off to, allowing for one unknown symbol.
    """
    n = {count: F.count_if(F.col("count") == count) for count in range(1, 5)}

    def estimate_discount(count: int) -> Column:
        ratio = F.try_divide(n[1], n[1] + 2 * n[2]) * F.try_divide(
            n[count + 1], n[count]
        )
        estimate = count - (count + 1) * ratio
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    return ngrams.groupBy("language", "order").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts"),
        F.when(F.col("order") == 1, 1 / (F.count("*") + 1))
        .otherwise(1.0)
        .alias("base"),
    )


def _pack_sorted_weights(weights: DataFrame) -> DataFrame:
    entries = materialize(
        weights.select(
            F.log2("frequency").cast("int").alias("tier"),
            "key",
            F.rint(F.col("weight") / WEIGHT_UNIT).cast("int").alias("weight"),
        )
    )
    tier_sizes = dict(entries.groupBy("tier").count().collect())
    n_arrays = array_literal(
        (tier_sizes.get(tier, 0) // ARRAY_ENTRIES + 1 for tier in range(64)), "bigint"
    )
    hash_range = F.floor((F.col("key") / 2.0**64 + 0.5) * n_arrays[F.col("tier")])
    packed = entries.groupBy("tier", hash_range).agg(
        F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("entries")
    )
    return materialize(
        packed.select("tier", "entries.key", "entries.weight").toDF(
            "tier", "keys", "weights"
        )
    )


def _with_rare_weights(scored: DataFrame, rare: DataFrame) -> DataFrame:
    entries = materialize(
        rare.select(F.inline(F.arrays_zip("keys", "weights"))).toDF("key", "rare")
    )
    matched = lookup(
        scored.select("doc_id", F.explode("missed").alias("key")), entries, "key"
    )
    joined = scored.join(
        matched.groupBy("doc_id").agg(F.sum("rare").alias("rare")), "doc_id", "left"
    )
    return joined.withColumn("weight", F.col("weight") + F.coalesce("rare", F.lit(0)))


class _Ngrams(NamedTuple):
    """The dictionary-encoded n-grams of a block.

    Each column of ``parts`` holds the hashes of one distinct n-gram: the language hash, then the
    symbol hashes from last to first. ``codes`` indexes the n-gram that ends at each position, and
    ``offsets`` marks where each text starts in ``codes``.
    """

    parts: np.ndarray
    last_symbols: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def _extract_ngrams(block: pa.RecordBatch, order: int, unit: str) -> _Ngrams:
    if unit == "word":
        words = arrays.split_words(block["text"])
        symbols, offsets = words.hashes(), words.offsets
    else:
        symbols, offsets = arrays.to_code_points(block["text"])
    lengths = np.diff(offsets) + 1
    starts = arrays.lengths_to_offsets(lengths + order - 1)
    padded = np.full(starts[-1], _BEGIN, np.uint64)
    padded[arrays.concat_ranges(starts[:-1] + order - 1, lengths - 1)] = symbols
    padded[starts[1:] - 1] = _END
    symbol_hashes = arrays.splitmix64(padded)

    languages = block["language"].to_numpy()
    window_starts = arrays.concat_ranges(starts[:-1], lengths)
    hashes = arrays.window_hashes(symbol_hashes, order)[window_starts].view(
        np.int64
    ) ^ languages.repeat(lengths)
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    ngram_starts = np.empty(len(encoded.dictionary), np.int64)
    ngram_starts[codes] = window_starts
    parts = [languages[starts.searchsorted(ngram_starts, "right") - 1]] + [
        arrays.splitmix64(
            symbol_hashes[ngram_starts + order - 1 - distance] + np.uint64(distance)
        ).view(np.int64)
        for distance in range(order)
    ]
    return _Ngrams(
        np.stack(parts),
        padded[ngram_starts + order - 1],
        codes,
        arrays.lengths_to_offsets(lengths),
    )


def _score_block(
    block: pa.RecordBatch,
    keys: np.ndarray,
    weights: np.ndarray,
    order: int,
    unit: str,
    is_whole: bool,
) -> pa.RecordBatch:
    parts, last_symbols, codes, offsets = _extract_ngrams(block, order, unit)
    suffix_keys = np.bitwise_xor.accumulate(parts)[1:]
    lookup_keys = np.concatenate([suffix_keys, suffix_keys ^ parts[1]]).T
    found = np.zeros(lookup_keys.shape, bool)
    ngram_weights = np.zeros(len(lookup_keys), np.int64)
    if len(keys):
        indices = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
        found = keys[indices] == lookup_keys
        ngram_weights = (weights[indices] * found).sum(axis=1, dtype=np.int64)

    missing_keys = arrays.list_array(np.int64([]), np.zeros_like(offsets))
    if not is_whole:
        missing_per_ngram = arrays.list_array(
            lookup_keys[~found], arrays.lengths_to_offsets((~found).sum(axis=1))
        )
        missing_per_symbol = missing_per_ngram.take(codes)
        missing_keys = arrays.list_array(
            missing_per_symbol.flatten(), missing_per_symbol.offsets.to_numpy()[offsets]
        )
    lengths = np.diff(offsets)
    if unit == "character":
        letters = [
            code_point
            for code_point in np.unique(last_symbols)[:-1].tolist()
            if chr(code_point).isalpha()
        ]
        lengths = (
            arrays.range_sums(np.isin(last_symbols, np.uint64(letters))[codes], offsets)
            + 1
        )
    columns = [
        block["doc_id"],
        lengths,
        arrays.range_sums(ngram_weights[codes], offsets),
        missing_keys,
    ]
    return pa.record_batch(columns, ["doc_id", "length", "weight", "missed"])
