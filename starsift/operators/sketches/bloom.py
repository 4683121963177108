"""Bloom filters (Bloom, 1970) stored as DataFrames, so they need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import HashFamily, LinearHash
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.ordering import with_running_aggregates

# Default filter for user ids: the (a, b, p) parameters of four hashes and the size in bits.
DEFAULT_BLOOM_HASHES = HashFamily(
    hashes=(
        LinearHash(9030, 9008, 14323),
        LinearHash(4854, 14309, 14327),
        LinearHash(11313, 856, 14341),
        LinearHash(3864, 13519, 14347),
    ),
    size=69997,
)
BLOOM_BITS_SCHEMA = "bloom_bit int, first_batch_end timestamp"


def hash_keys(
    df: DataFrame, key: str, family: HashFamily = DEFAULT_BLOOM_HASHES
) -> DataFrame:
    """Explode each row per hash, adding a 1-based ``hash_no`` and the key's bit ``position``."""
    indexed_positions = enumerate(family.positions_sql(), start=1)
    stack_args = ", ".join(
        f"{hash_no}, {position}" for hash_no, position in indexed_positions
    )
    positions = F.expr(
        f"stack({len(family.hashes)}, {stack_args}) AS (hash_no, position)"
    )
    return family.with_residues(df, key).select(*df.columns, positions)


def first_batch_per_user(batch_counts: DataFrame) -> DataFrame:
    """Return the earliest ``user_id, batch_end, n_rows`` row for each user."""
    return batch_counts.groupBy("user_id").agg(
        F.min("batch_end").alias("batch_end"),
        F.min_by("n_rows", "batch_end").alias("n_rows"),
    )


def count_user_rows_per_batch(batched_df: DataFrame) -> DataFrame:
    """Count rows per user and batch, returning ``user_id, batch_end, n_rows``."""
    return batched_df.groupBy("user_id", "batch_end").agg(F.count("*").alias("n_rows"))


def build_bloom_filter(
    batched_df: DataFrame, family: HashFamily = DEFAULT_BLOOM_HASHES
) -> DataFrame:
    """Build a filter with one ``bloom_bit, first_batch_end`` row per set bit. Supports streams."""
    positions = hash_keys(batched_df.select("user_id", "batch_end"), "user_id", family)
    return positions.groupBy(F.col("position").alias("bloom_bit")).agg(
        F.min("batch_end").alias("first_batch_end")
    )


def update_bloom_filter(
    bits: DataFrame, batched_df: DataFrame, family: HashFamily = DEFAULT_BLOOM_HASHES
) -> DataFrame:
    """Merge new rows into the filter. ``brought_forward`` flags existing bits now set earlier."""
    existing_bits = bits.withColumn("known", F.col("first_batch_end"))
    combined = existing_bits.unionByName(
        build_bloom_filter(batched_df, family), allowMissingColumns=True
    )
    return combined.groupBy("bloom_bit").agg(
        F.min("first_batch_end").alias("first_batch_end"),
        (F.min("first_batch_end") < F.min("known")).alias("brought_forward"),
    )


def with_covering_batch(
    users: DataFrame, bits: DataFrame, family: HashFamily
) -> DataFrame:
    """Add ``covered_at``, the batch that set the last of a user's bits, or null if any is unset."""
    positions = hash_keys(users, "user_id", family).withColumnRenamed(
        "position", "bloom_bit"
    )
    all_bits_set = F.count("first_batch_end") == F.count("*")
    return (
        lookup(positions, bits, "bloom_bit", "left")
        .groupBy(*users.columns)
        .agg(F.when(all_bits_set, F.max("first_batch_end")).alias("covered_at"))
    )


def probe_bloom_filter(
    batched_df: DataFrame, family: HashFamily = DEFAULT_BLOOM_HASHES
) -> DataFrame:
    """Add ``maybe_seen`` (filter result over earlier batches) and ``seen_before`` (exact result)."""
    users = materialize(
        batched_df.groupBy("user_id").agg(F.min("batch_end").alias("batch_end"))
    )
    covered = with_covering_batch(
        users, materialize(build_bloom_filter(users, family)), family
    )
    history = materialize(covered.withColumnRenamed("batch_end", "first_at"))
    return lookup(batched_df, history, "user_id").select(
        *batched_df.columns,
        (F.col("covered_at") < F.col("batch_end")).alias("maybe_seen"),
        (F.col("first_at") < F.col("batch_end")).alias("seen_before"),
    )


def flag_false_positives(
    first_batches: DataFrame, bits: DataFrame, family: HashFamily
) -> DataFrame:
    """Add ``mistaken``: whether the filter gave a false positive in the user's first batch."""
    is_false_positive = F.coalesce(
        F.col("covered_at") < F.col("batch_end"), F.lit(False)
    )
    covered = with_covering_batch(first_batches, bits, family)
    return covered.select(*first_batches.columns, is_false_positive.alias("mistaken"))


def count_probe_outcomes(flagged_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Count false positives and true negatives per batch, with zeros for the other ``batches``.

    A user's rows in later batches are true positives, so only their first batch is counted.
    """
    combined = flagged_df.unionByName(
        batches.select("batch_end"), allowMissingColumns=True
    )
    is_false_positive = F.col("mistaken")
    return combined.groupBy("batch_end").agg(
        F.sum(F.when(is_false_positive, F.col("n_rows")).otherwise(0)).alias(
            "false_positives"
        ),
        F.sum(F.when(~is_false_positive, F.col("n_rows")).otherwise(0)).alias(
            "true_negatives"
        ),
    )


def accumulate_false_positive_rate(
    outcome_counts: DataFrame, false_positives: int = 0, true_negatives: int = 0
) -> DataFrame:
    """Compute running totals of per-batch counts from the given initial values, and add ``fpr``."""
    initial_counts = {
        "false_positives": false_positives,
        "true_negatives": true_negatives,
    }
    totals = with_running_aggregates(
        outcome_counts, ["batch_end"], {name: name for name in initial_counts}
    )
    totals = totals.withColumns(
        {name: F.col(name) + count for name, count in initial_counts.items()}
    )
    fp, tn = map(F.col, initial_counts)
    return totals.withColumn("fpr", fp / (fp + tn))


def bloom_false_positive_rate(
    batched_df: DataFrame, family: HashFamily = DEFAULT_BLOOM_HASHES
) -> DataFrame:
    """Compute the cumulative false-positive rate of probing each batch against all earlier ones."""
    batch_counts = materialize(count_user_rows_per_batch(batched_df))
    first_batches = materialize(first_batch_per_user(batch_counts))
    flagged_df = flag_false_positives(
        first_batches, materialize(build_bloom_filter(first_batches, family)), family
    )
    return accumulate_false_positive_rate(
        count_probe_outcomes(flagged_df, batch_counts)
    )
