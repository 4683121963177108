"""Approximate distinct user counts with Flajolet-Martin and HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import HashFamily, generate_hashes
from starsift.operators.sketches.traffic import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    sliding_window,
    filter_valid_arrivals,
)
from starsift.plans.ordering import with_running_aggregates

# With hash values below 1,024 the Flajolet-Martin estimate cannot exceed 512.
DEFAULT_FM_HASHES = HashFamily(generate_hashes(100), size=1024)
# 2^13 HyperLogLog registers take at most 8 KB and give a standard error of about 1.2%.
HLL_BITS = 13


def user_sketch() -> Column:
    """Aggregate ``user_id`` into a HyperLogLog sketch, hashing first so empty ids are counted."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_BITS)


def union_sketches(sketch: str) -> Column:
    """Return an aggregate expression that merges the HyperLogLog sketches in a column."""
    return F.hll_union_agg(sketch, allowDifferentLgConfigK=True)


def fm_registers(window_users: DataFrame, family: HashFamily) -> DataFrame:
    """Compute ``ground_truth`` and ``registers`` per window from distinct ``window_end, user_id``.

    Each register is 2 to the power of the maximum trailing-zero count for one hash function, that
    is, the maximum of the values' lowest set bits. The value 0 counts as having no trailing zeros.
    """
    registers_sql = ", ".join(
        f"greatest(max({h} & -{h}), 1)" for h in family.positions_sql()
    )
    return (
        family.with_residues(window_users, "user_id")
        .groupBy("window_end")
        .agg(
            F.count("*").alias("ground_truth"),
            F.expr(f"array({registers_sql})").alias("registers"),
        )
    )


def fm_report(registers: DataFrame) -> DataFrame:
    """Return each window's ``ground_truth``, mean register value and estimate-to-actual ratio."""
    total = F.aggregate("registers", F.lit(0.0), lambda acc, register: acc + register)
    estimate = total / F.size("registers")
    return registers.select(
        "window_end",
        "ground_truth",
        estimate.alias("estimation"),
        (estimate / F.col("ground_truth")).alias("ratio"),
    )


def fm_estimate(
    arrivals: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    family: HashFamily = DEFAULT_FM_HASHES,
) -> DataFrame:
    """Estimate distinct users per sliding window (Flajolet and Martin, 1985), uncorrected for bias.

    The estimate is only accurate when the hash range is a few times the number of users. Use
    ``user_sketch`` when the cardinality is unknown.
    """
    windowed = filter_valid_arrivals(arrivals).select(
        sliding_window(window_seconds, slide_seconds), "user_id"
    )
    window_users = windowed.select(
        F.col("window.end").alias("window_end"), "user_id"
    ).distinct()
    return fm_report(fm_registers(window_users, family))


def build_minute_sketches(arrivals: DataFrame) -> DataFrame:
    """Return ``minute_start, n_rows, sketch`` per minute, which can roll up to longer windows."""
    return (
        filter_valid_arrivals(arrivals)
        .groupBy(F.window("ts", "1 minute")["start"].alias("minute_start"))
        .agg(F.count("*").alias("n_rows"), user_sketch().alias("sketch"))
    )


def estimate_cumulative_users(sketches: DataFrame) -> DataFrame:
    """Estimate per-minute and cumulative distinct users from ``build_minute_sketches`` output."""
    return with_running_aggregates(
        sketches, ["minute_start"], {"so_far": "sketch"}, union_sketches
    ).select(
        "minute_start",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_users"),
        F.hll_sketch_estimate("so_far").alias("approx_users_so_far"),
    )


def estimate_users_per_span(sketches: DataFrame, span: str) -> DataFrame:
    """Roll up ``build_minute_sketches`` output to row and user counts per span (``"1 hour"``, etc.)."""
    return sketches.groupBy(
        F.window("minute_start", span)["start"].alias("span_start")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(union_sketches("sketch")).alias("approx_users"),
    )
