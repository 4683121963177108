"""Streaming jobs that aggregate user events over sliding windows.

Spark's state store holds the open windows, and a window's stored row is upserted whenever a
micro-batch updates it. By default there is no watermark, so late rows are always accepted. Setting
``lateness``, such as ``"1 hour"``, adds a watermark: older windows are closed, their state is
evicted, and late rows for them are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import HashFamily
from starsift.operators.sketches import distinct
from starsift.operators.sketches.traffic import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    sliding_window,
    filter_valid_arrivals,
)
from starsift.plans.checkpoints import materialize
from starsift.plans.ordering import top_k_per_group
from starsift.sources.files import validate_output_path
from starsift.sources.versioned import UpsertTable
from starsift.streaming.feeds import Feed, SourceLike, run_foreach_batch, resolve_source
from starsift.streaming.reports import USER_COUNT_HEADERS, rewrite_changed_hours


def count_window_users(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain exact distinct user and row counts for each window."""
    schema = (
        "window_start timestamp, window_end timestamp, n_users bigint, n_rows bigint"
    )
    window_table = UpsertTable(
        spark, output, schema, keys=["window_start", "window_end"]
    )
    stream = resolve_source(spark, source, "user_stream")
    # Duplicate each row with a null user_id, so the null group holds the window's total row count.
    user_and_null = F.explode(F.array("user_id", F.lit(None)))
    exploded_events = _prepare_events(stream, lateness).withColumn(
        "user_id", user_and_null
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        window_updates = batch_df.groupBy("window_start", "window_end").agg(
            F.count_if(F.col("is_new") & F.isnotnull("user_id")).alias("n_users"),
            F.max("n_rows").alias("n_rows"),
        )
        window_table.accumulate(window_updates, version, n_rows=F.max)

    counts = _count_by_window_and_user(exploded_events, seconds, slide)
    run_foreach_batch(
        stream, checkpoint, upsert_batch, counts, {"seconds": seconds, "slide": slide}
    )
    return window_table.read()


def rank_window_users(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    k: int = 10,
    seconds: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain the top ``k`` users by row count for each window.

    Counts only increase, so a window's new top k can be computed from its previous top k and the
    users whose counts changed.
    """
    entry_type = "struct<place: int, user_id: string, n_rows: bigint>"
    schema = f"window_end timestamp, entries array<{entry_type}>"
    ranking_table = UpsertTable(spark, output, schema, keys=["window_end"])

    def select_top_k(counts: DataFrame) -> DataFrame:
        return top_k_per_group(counts, ["window_end"], [F.desc("n_rows"), "user_id"], k)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        batch_top_k = materialize(
            select_top_k(batch_df.select("window_end", "user_id", "n_rows"))
        )
        previous_top_k = ranking_table.matching(batch_top_k, before=version).select(
            "window_end", F.inline("entries")
        )
        candidates = (
            previous_top_k.unionByName(batch_top_k)
            .groupBy("window_end", "user_id")
            .agg(F.max("n_rows").alias("n_rows"))
        )
        entries = F.sort_array(F.collect_list(F.struct("place", "user_id", "n_rows")))
        ranking_table.write(
            select_top_k(candidates)
            .groupBy("window_end")
            .agg(entries.alias("entries")),
            version,
        )

    stream = resolve_source(spark, source, "user_stream")
    counts = _count_by_window_and_user(
        _prepare_events(stream, lateness), seconds, slide
    )
    run_foreach_batch(
        stream,
        checkpoint,
        upsert_batch,
        counts,
        {"k": k, "seconds": seconds, "slide": slide},
    )
    return ranking_table.read().select("window_end", F.inline("entries"))


def estimate_window_users(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain HyperLogLog distinct user estimates, using a few kilobytes of state per window."""
    schema = "window_end timestamp, n_rows bigint, approx_users bigint"
    window_table = UpsertTable(spark, output, schema, keys=["window_end"])
    stream = resolve_source(spark, source, "user_stream")
    estimates = (
        _prepare_events(stream, lateness)
        .groupBy(sliding_window(seconds, slide))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(distinct.user_sketch()).alias("approx_users"),
        )
        .withColumn("window_end", F.col("window.end"))
    )
    run_foreach_batch(
        stream,
        checkpoint,
        window_table.write,
        estimates,
        {"seconds": seconds, "slide": slide},
    )
    return window_table.read()


def track_flajolet_martin(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    lateness: str | None = None,
    family: HashFamily = distinct.DEFAULT_FM_HASHES,
) -> DataFrame:
    """Write each window's Flajolet-Martin distinct user estimate alongside the exact count."""
    schema = "window_end timestamp, ground_truth bigint, registers array<int>"
    window_table = UpsertTable(
        spark, f"{checkpoint}/windows", schema, keys=["window_end"]
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        window_updates = distinct.fm_registers(batch_df.filter("is_new"), family)
        window_table.accumulate(window_updates, version, registers=_merge_registers)

    def publish_report() -> DataFrame:
        report = distinct.fm_report(window_table.read())
        rewrite_changed_hours(
            report, USER_COUNT_HEADERS, window_table, output, checkpoint
        )
        return report

    stream = resolve_source(spark, source, "user_stream")
    counts = _count_by_window_and_user(
        _prepare_events(stream, lateness), seconds, slide
    )
    settings = {"seconds": seconds, "slide": slide, "family": family}
    validate_output_path(spark, output, checkpoint, *stream.folders)
    run_foreach_batch(
        stream, checkpoint, upsert_batch, counts, settings, publish_report
    )
    return publish_report()


def _prepare_events(stream: Feed, lateness: str | None) -> DataFrame:
    events = filter_valid_arrivals(stream.rows)
    return events.withWatermark("ts", lateness) if lateness else events


def _count_by_window_and_user(events: DataFrame, seconds: int, slide: int) -> DataFrame:
    """Count streaming events per window and user; ``is_new`` flags a group's first micro-batch.

    Unlike ``dropDuplicates``, this partially aggregates rows for a hot key before the shuffle.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp, stable across retries.
    return (
        events.withColumn("delivered", F.unix_millis(F.current_timestamp()))
        .groupBy(sliding_window(seconds, slide), "user_id")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("delivered") == F.max("delivered")).alias("is_new"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )


def _merge_registers(registers: str) -> Column:
    """Aggregate a window's stored and incoming register arrays into their element-wise maximum."""
    return F.zip_with(F.min(registers), F.max(registers), lambda a, b: F.greatest(a, b))
