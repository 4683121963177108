"""Fixed-size uniform sampling. Randomness is hash-based, so rows can be processed in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.hashing import seeded_random
from starsift.operators.sketches.traffic import (
    REPORT_EVERY,
    number_arrivals,
    report_points,
)
from starsift.plans.ordering import top_k_rows

SAMPLE_SIZE = 100
SAMPLE_SEED = 553
REPORTED_SLOTS = (0, 20, 40, 60, 80)


def reservoir_writes(numbered_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the arrivals written to the reservoir, with their ``slot`` (Vitter's algorithm R).

    Row ``n`` is selected with probability ``size / (n + 1)`` regardless of its contents, so only
    about ``size * ln(N / size)`` of ``N`` rows are written.
    """
    require_at_least(1, size=size)
    n = F.col("arrival_no")
    slot = F.when(n < size, n).otherwise(seeded_random(n, seed) % (n + 1))
    return numbered_df.filter(slot < size).withColumn("slot", slot.cast("int"))


def latest_write_per_slot(writes: DataFrame) -> DataFrame:
    """Return the latest row for each slot, which is the reservoir state after ``writes``."""
    return writes.groupBy("slot").agg(
        *[
            F.max_by(name, "arrival_no").alias(name)
            for name in writes.columns
            if name != "slot"
        ]
    )


def reservoir_sample(
    arrivals: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the final reservoir as ``slot, seq, user_id, arrival_no``."""
    return latest_write_per_slot(
        reservoir_writes(number_arrivals(arrivals), size, seed)
    )


def reservoir_snapshots(
    arrivals: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    interval: int = REPORT_EVERY,
    slots: Sequence[int] = REPORTED_SLOTS,
) -> DataFrame:
    """Return ``seqnum`` and the user ids in ``slots`` after every ``interval`` arrivals."""
    numbered_df = number_arrivals(arrivals)
    return snapshots(
        reservoir_writes(numbered_df, size, seed),
        range(numbered_df.count()),
        interval,
        slots,
    )


def snapshots(
    writes: DataFrame, arrival_range: range, interval: int, slots: Sequence[int]
) -> DataFrame:
    """Return the snapshots within ``arrival_range``, given all writes visible to them.

    Each slot is written about ``ln N`` times, so the full history of the reported slots is small
    enough to collect in a scalar subquery.
    """
    entry = F.struct("arrival_no", "slot", "user_id")
    history = (
        writes.filter(F.col("slot").isin(*slots)).agg(F.collect_list(entry)).scalar()
    )

    def get_latest_user_id(slot: int) -> Column:
        prior_writes = F.filter(
            "history",
            lambda write: (write["slot"] == slot)
            & (write["arrival_no"] < F.col("seqnum")),
        )
        return F.array_max(prior_writes)["user_id"].alias(f"id_{slot}")

    snapshot_points = report_points(
        writes.sparkSession, arrival_range, interval
    ).withColumn("history", history)
    return snapshot_points.select("seqnum", *map(get_latest_user_id, slots))


def bottom_k_sample(arrivals: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the rows with the smallest hashes, by ``slot``: an order-independent uniform sample.

    Sampling the union of two samples equals sampling all their source rows, so the sample can be
    maintained incrementally.
    """
    require_at_least(1, size=size)
    sort_keys = [F.xxhash64(F.lit(seed), "seq", "user_id"), "seq"]
    ranked = top_k_rows(arrivals.select("seq", "user_id"), sort_keys, size)
    return ranked.select((F.col("place") - 1).alias("slot"), "seq", "user_id")
