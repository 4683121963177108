"""Streaming jobs that maintain a Bloom filter of user IDs."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import HashFamily
from starsift.functions.times import BATCH_SECONDS
from starsift.functions.word_filter import SizedFilter
from starsift.operators.sketches import bloom
from starsift.operators.sketches.traffic import assign_batches
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.prefilter import prefilter_for_join
from starsift.sources.files import validate_output_path
from starsift.sources.versioned import AppendTable, StateTable, TimedTable, UpsertTable
from starsift.streaming.feeds import SourceLike, run_foreach_batch, resolve_source
from starsift.streaming.reports import FPR_HEADERS, rewrite_changed_hours


def track_filter_bits(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
    family: HashFamily = bloom.DEFAULT_BLOOM_HASHES,
) -> DataFrame:
    """Track the Bloom filter's set bits and the earliest batch that set each one."""
    bits = UpsertTable(spark, output, bloom.BLOOM_BITS_SCHEMA, keys=["bloom_bit"])
    stream = resolve_source(spark, source, "user_stream")
    bit_updates = bloom.build_bloom_filter(
        assign_batches(stream.rows, batch_seconds), family
    )
    settings = {"batch_seconds": batch_seconds, "family": family}
    run_foreach_batch(stream, checkpoint, bits.write, bit_updates, settings)
    return bits.read()


def track_false_positive_rate(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
    family: HashFamily = bloom.DEFAULT_BLOOM_HASHES,
) -> DataFrame:
    """Probe each batch against the filter of earlier ones; write the running false positive rate.

    Spark's keyed state tracks each user's first event-time batch, and only rows in that batch are
    classified. Late data can change probe results from its own batch onward, so each micro-batch
    reads stored results only as far back as its earliest first batch. It recomputes the results for
    its own users and, if it sets a bit earlier than previously recorded, the true negatives after
    that time. The report is rewritten only from the earliest changed hour onward.
    """
    bits = StateTable(spark, f"{checkpoint}/bits", bloom.BLOOM_BITS_SCHEMA)
    # A probe result is retracted by appending a row with n_rows negated.
    probe_results = TimedTable(
        spark,
        f"{checkpoint}/verdicts",
        "user_id string, batch_end timestamp, mistaken boolean, n_rows bigint, second bigint",
    )
    count_deltas = AppendTable(
        spark,
        f"{checkpoint}/totals",
        "batch_end timestamp, false_positives bigint, true_negatives bigint",
    )
    batch_end_seconds = F.unix_seconds("batch_end")

    def update_filter(
        first_seen: DataFrame, version: int
    ) -> tuple[DataFrame, int | None]:
        metrics = Observation()
        since = F.min(
            F.when(F.col("brought_forward"), F.unix_seconds("first_batch_end"))
        )
        updated = bloom.update_bloom_filter(
            bits.read(before=version), first_seen, family
        )
        return (
            bits.write(updated.observe(metrics, since.alias("since")), version),
            metrics.get["since"],
        )

    def find_stale_results(
        recent: DataFrame, first_seen: DataFrame, since: int | None
    ) -> DataFrame:
        needs_recheck = (
            F.lit(False)
            if since is None
            else ~F.col("mistaken") & (batch_end_seconds > since)
        )
        user_results = prefilter_for_join(
            recent.filter(~needs_recheck), first_seen, ["user_id"]
        ).join(first_seen, "user_id", "semi")
        return materialize(
            _aggregate_verdict_deltas(recent.filter(needs_recheck).union(user_results))
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrival_counts, stats = measure(
            batch_df.groupBy("user_id", "batch_end")
            .agg(
                F.count_if("is_arrival").alias("n_rows"),
                F.expr("NOT every(is_arrival) is_first"),
            )
            .filter("n_rows > 0"),
            earliest=F.min(F.when(F.col("is_first"), batch_end_seconds)),
        )
        first_seen = arrival_counts.filter("is_first").drop("is_first")
        current_bits, since = update_filter(first_seen, version)
        if version and stats["earliest"] is not None:
            stale = find_stale_results(
                probe_results.since(stats["earliest"], before=version),
                first_seen,
                since,
            )
            grouped = first_seen.unionByName(stale.drop("mistaken")).groupBy(
                "user_id", "batch_end"
            )
            first_seen = bloom.first_batch_per_user(
                grouped.agg(F.sum("n_rows").alias("n_rows"))
            )
            deltas = bloom.flag_false_positives(first_seen, current_bits, family)
            deltas = _aggregate_verdict_deltas(
                deltas.unionByName(stale.withColumn("n_rows", -F.col("n_rows")))
            )
        else:
            deltas = bloom.flag_false_positives(first_seen, current_bits, family)
        stored_deltas = probe_results.write(
            deltas.withColumn("second", batch_end_seconds), version
        )
        count_deltas.write(
            bloom.count_probe_outcomes(stored_deltas, arrival_counts), version
        )

    def publish_report() -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in ("false_positives", "true_negatives")
        ]
        rates = bloom.accumulate_false_positive_rate(
            count_deltas.read().groupBy("batch_end").agg(*totals)
        )
        rewrite_changed_hours(rates, FPR_HEADERS, count_deltas, output, checkpoint)
        return rates

    stream = resolve_source(spark, source, "user_stream")
    settings = {"batch_seconds": batch_seconds, "family": family}
    validate_output_path(spark, output, checkpoint, *stream.folders)
    arrivals = assign_batches(stream.rows, batch_seconds).select("user_id", "batch_end")
    first_batches = arrivals.groupBy("user_id").agg(F.min("batch_end"), F.lit(False))
    transformed = arrivals.withColumn("is_arrival", F.lit(True)).union(first_batches)
    run_foreach_batch(
        stream, checkpoint, process_batch, transformed, settings, publish_report
    )
    return publish_report()


def flag_returning_users(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    expected_users: int,
    error_rate: float = 0.01,
) -> DataFrame:
    """Flag each arrival as ``maybe_seen`` or new, keeping filter words rather than IDs as state.

    There are no false negatives. For up to ``expected_users`` users, the false positive rate is at
    most about ``error_rate``. Micro-batches must arrive in ``seq`` order.
    """
    filter_spec = SizedFilter.for_traffic(expected_users, error_rate)
    flags = AppendTable(spark, output, "seq bigint, user_id string, maybe_seen boolean")
    words = UpsertTable(
        spark, f"{checkpoint}/filter", "word bigint, bits bigint", keys=["word"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrivals = batch_df.select("seq", "user_id").filter(F.isnotnull("user_id"))
        first_arrivals = materialize(
            arrivals.groupBy("user_id")
            .agg(F.min("seq").alias("seq"))
            .withColumns(
                {
                    "word": filter_spec.word("user_id"),
                    "mask": filter_spec.mask("user_id"),
                }
            )
        )
        updated_bits = F.col("bits").bitwiseOR(F.col("mask"))
        new_users = materialize(
            first_arrivals.join(
                words.matching(first_arrivals, before=version), "word", "left"
            )
            .fillna(0, ["bits"])
            .filter(updated_bits != F.col("bits"))
        )
        words.write(
            new_users.groupBy("word").agg(F.bit_or(updated_bits).alias("bits")), version
        )
        joined = arrivals.join(new_users, ["seq", "user_id"], "left")
        flags.write(joined.withColumn("maybe_seen", F.isnull("word")), version)

    stream = resolve_source(spark, source, "user_stream")
    run_foreach_batch(stream, checkpoint, process_batch, settings=vars(filter_spec))
    return flags.read()


def _aggregate_verdict_deltas(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy("user_id", "batch_end", "mistaken")
    return grouped.agg(F.sum("n_rows").alias("n_rows")).filter("n_rows != 0")
