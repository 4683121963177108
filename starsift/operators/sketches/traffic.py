"""Exact arrival metrics: batches, sliding windows, first-seen times and arrival numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import BATCH_SECONDS, batch_end
from starsift.plans.ordering import number_rows, with_running_aggregates

WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
REPORT_EVERY = 100


def filter_valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the arrivals with a non-null ``ts`` and ``user_id``."""
    return arrivals.filter(F.isnotnull("ts") & F.isnotnull("user_id"))


def assign_batches(
    arrivals: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Add ``batch_end`` by event time, so late rows are still assigned to the correct batch."""
    return filter_valid_arrivals(arrivals).withColumn(
        "batch_end", batch_end("ts", batch_seconds)
    )


def sliding_window(
    window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> Column:
    """Return epoch-aligned sliding windows over ``ts`` as a grouping column named ``window``."""
    return F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")


def first_seen(arrivals: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Return each user's earliest timestamp, its batch and their row count. Supports streaming."""
    return (
        filter_valid_arrivals(arrivals)
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            batch_end(F.min("ts"), batch_seconds).alias("first_batch_end"),
            F.count("*").alias("n_rows"),
        )
    )


def count_distinct_per_window(
    arrivals: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Return exact distinct user and row counts for every non-empty sliding window."""
    counts = (
        filter_valid_arrivals(arrivals)
        .groupBy(sliding_window(window_seconds, slide_seconds))
        .agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_rows"))
    )
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select(*bounds, "n_users", "n_rows")


def traffic_profile(
    arrivals: DataFrame, batch_seconds: int = BATCH_SECONDS, watermark_seconds: int = 30
) -> DataFrame:
    """Count rows, distinct users and late rows per batch.

    A row is late if an earlier arrival's event time is more than ``watermark_seconds`` ahead of its
    own, which shows how much data a watermark with that delay could drop.
    """
    with_max_ts = with_running_aggregates(
        assign_batches(arrivals, batch_seconds), ["seq"], {"newest": "ts"}, F.max
    )
    is_late = F.col("newest") - F.col("ts") > F.expr(
        f"INTERVAL {watermark_seconds} SECONDS"
    )
    return with_max_ts.groupBy("batch_end").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(is_late).alias("n_late"),
    )


def number_arrivals(arrivals: DataFrame, start: int = 0) -> DataFrame:
    """Return ``seq, user_id, arrival_no`` for rows with a user, numbered consecutively by ``seq``."""
    user_arrivals = arrivals.select("seq", "user_id").filter(F.isnotnull("user_id"))
    return number_rows(user_arrivals, ["seq"], "arrival_no", start)


def report_points(
    spark: SparkSession, arrival_range: range, interval: int
) -> DataFrame:
    """Return as ``seqnum`` each multiple of ``interval`` the arrival count reaches in ``arrival_range``."""
    first_point = arrival_range.start // interval * interval + interval
    return spark.range(first_point, arrival_range.stop + 1, interval).toDF("seqnum")


def first_arrivals(numbered_arrivals: DataFrame) -> DataFrame:
    """Return ``user_id, arrival_no`` for each user's first row."""
    return numbered_arrivals.groupBy("user_id").agg(
        F.min("arrival_no").alias("arrival_no")
    )


def running_distinct_users(
    arrivals: DataFrame, interval: int = REPORT_EVERY
) -> DataFrame:
    """Return ``seqnum, n_users``: the cumulative distinct user count every ``interval`` arrivals."""
    numbered_arrivals = number_arrivals(arrivals)
    return accumulate_new_users(
        first_arrivals(numbered_arrivals), range(numbered_arrivals.count()), interval
    )


def accumulate_new_users(
    new_users: DataFrame, arrival_range: range, interval: int, n_prior_users: int = 0
) -> DataFrame:
    """Compute ``running_distinct_users`` over ``arrival_range``, starting from ``n_prior_users``."""
    next_report_point = F.expr(f"(arrival_no div {interval} + 1) * {interval}").alias(
        "seqnum"
    )
    increments = (
        new_users.select(next_report_point, F.lit(1).alias("gained"))
        .filter(F.col("seqnum") <= arrival_range.stop)
        .union(
            report_points(new_users.sparkSession, arrival_range, interval).withColumn(
                "gained", F.lit(0)
            )
        )
        .groupBy("seqnum")
        .agg(F.sum("gained").alias("gained"))
    )
    totals = with_running_aggregates(increments, ["seqnum"], {"n_users": "gained"})
    return totals.select("seqnum", (F.col("n_users") + n_prior_users).alias("n_users"))
