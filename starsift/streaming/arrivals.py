"""Streaming jobs that ingest user arrivals, track distinct users and maintain uniform samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import BATCH_SECONDS
from starsift.operators.ingest import OK, REJECTED
from starsift.operators.sketches import sampling, traffic
from starsift.plans.checkpoints import materialize, row_count
from starsift.plans.tasks import run_concurrently
from starsift.sources.schemas import TABLE_SCHEMAS
from starsift.sources.versioned import (
    AppendTable,
    StateTable,
    UpsertTable,
    VersionedCounters,
)
from starsift.sources.writers import write_stream_csv
from starsift.streaming.feeds import (
    SourceLike,
    run_foreach_batch,
    resolve_source,
    read_id_text_stream,
)
from starsift.streaming.memory import run_foreach_batch_with_new_users


def land_arrivals(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Ingest each arrival once with its batch; quarantine rows with a null timestamp or user ID."""
    schema = TABLE_SCHEMAS["user_stream"]
    landing_table = AppendTable(
        spark, f"{output}/table", f"{schema}, batch_end timestamp"
    )
    quarantine_table = AppendTable(spark, f"{output}/quarantine", schema)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        landing_table.write(traffic.assign_batches(batch_df, batch_seconds), version)
        quarantine_table.write(
            batch_df.filter(F.isnull("ts") | F.isnull("user_id")), version
        )

    stream = resolve_source(spark, source, "user_stream")
    run_foreach_batch(
        stream, checkpoint, process_batch, settings={"batch_seconds": batch_seconds}
    )
    accepted = landing_table.read().withColumn("status", F.lit(OK))
    rejected = quarantine_table.read().withColumn("status", F.lit(REJECTED))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def track_first_seen(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Maintain each user's exact first-seen timestamp, accounting for late-arriving rows."""
    schema = (
        "user_id string, first_ts timestamp, first_batch_end timestamp, n_rows bigint"
    )
    users = UpsertTable(spark, output, schema, keys=["user_id"])
    stream = resolve_source(spark, source, "user_stream")
    first_seen = traffic.first_seen(stream.rows, batch_seconds)
    run_foreach_batch(
        stream,
        checkpoint,
        users.write,
        first_seen,
        settings={"batch_seconds": batch_seconds},
    )
    return users.read()


def track_running_distinct(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    every: int = traffic.REPORT_EVERY,
) -> DataFrame:
    """Report the running distinct user count at intervals of ``every`` arrivals."""
    reports = AppendTable(spark, output, "seqnum bigint, n_users bigint")
    totals = VersionedCounters(spark, f"{checkpoint}/totals")

    def process_batch(batch_df: DataFrame, new_users: DataFrame, version: int) -> None:
        previous = totals.read(before=version)
        numbered, span = _assign_arrival_numbers(batch_df, previous["arrivals"])
        first_arrivals = materialize(_get_first_arrivals(numbered, new_users))
        reports.write(
            traffic.accumulate_new_users(
                first_arrivals, span, every, previous["users"]
            ),
            version,
        )
        totals.add(version, arrivals=len(span), users=row_count(first_arrivals))

    stream = resolve_source(spark, source, "user_stream")
    run_foreach_batch_with_new_users(
        stream, checkpoint, process_batch, {"every": every}
    )
    return reports.read()


def track_reservoir_snapshots(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
    every: int = traffic.REPORT_EVERY,
) -> DataFrame:
    """Maintain a reservoir sample, appending five slots to a CSV once per ``every`` arrivals."""
    reservoir = _Reservoir(spark, output, checkpoint, size, seed, every)
    totals = VersionedCounters(spark, f"{checkpoint}/totals")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        numbered, span = _assign_arrival_numbers(
            batch_df, totals.read(before=version)["arrivals"]
        )
        reservoir.add(numbered, span, version)
        totals.add(version, arrivals=len(span))

    run_foreach_batch(
        resolve_source(spark, source, "user_stream"),
        checkpoint,
        process_batch,
        settings=reservoir.settings,
    )
    return reservoir.snapshots.read()


def follow_id_lines(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
    every: int = traffic.REPORT_EVERY,
) -> DataFrame:
    """Number the lines of user ID text files, flag returning IDs and maintain a reservoir sample.

    Lines are appended to the ``lines`` table under ``output``, and five reservoir slots to the
    ``snapshots`` CSV once per ``every`` arrivals. The result includes each line's current ``slot``,
    or null if it is not in the sample.
    """
    schema = "arrival_no bigint, user_id string, seen_before boolean"
    lines = AppendTable(spark, f"{output}/lines", schema)
    reservoir = _Reservoir(spark, f"{output}/snapshots", checkpoint, size, seed, every)
    totals = VersionedCounters(spark, f"{checkpoint}/totals")

    def write_flagged_lines(
        numbered: DataFrame, new_users: DataFrame, version: int
    ) -> None:
        first_arrivals = _get_first_arrivals(numbered, new_users).withColumn(
            "seen_before", F.lit(False)
        )
        lines.write(
            numbered.join(first_arrivals, "arrival_no", "left").fillna(
                {"seen_before": True}
            ),
            version,
        )

    def process_batch(batch_df: DataFrame, new_users: DataFrame, version: int) -> None:
        numbered, span = _assign_arrival_numbers(
            batch_df, totals.read(before=version)["arrivals"]
        )
        run_concurrently(
            spark,
            lambda: write_flagged_lines(numbered, new_users, version),
            lambda: reservoir.add(numbered, span, version),
        )
        totals.add(version, arrivals=len(span))

    stream = read_id_text_stream(spark, source) if isinstance(source, str) else source
    run_foreach_batch_with_new_users(
        stream, checkpoint, process_batch, reservoir.settings
    )
    return lines.read().join(
        reservoir.slots.read().select("arrival_no", "slot"), "arrival_no", "left"
    )


def track_sample(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Maintain a uniform bottom-k sample of ``size`` arrivals, independent of input order."""
    sample = StateTable(
        spark, output, "slot int, seq bigint, user_id string, n_seen bigint"
    )
    totals = VersionedCounters(spark, f"{checkpoint}/totals")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrivals = batch_df.select("seq", "user_id").filter(F.isnotnull("user_id"))
        n_seen = totals.add(version, arrivals=arrivals.count())["arrivals"]
        candidates = arrivals.union(
            sample.read(before=version).select("seq", "user_id")
        )
        sampled = sampling.bottom_k_sample(candidates, size, seed)
        sample.write(sampled.withColumn("n_seen", F.lit(n_seen)), version)

    settings = {"size": size, "seed": seed}
    run_foreach_batch(
        resolve_source(spark, source, "user_stream"),
        checkpoint,
        process_batch,
        settings=settings,
    )
    return sample.read()


class _Reservoir:
    """A reservoir sample persisted in a checkpoint directory, with a CSV report of snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        report_path: str,
        checkpoint: str,
        size: int,
        seed: int,
        every: int,
    ):
        self.report = report_path
        self.size = size
        self.seed = seed
        self.every = every
        self.settings = {"size": size, "seed": seed, "every": every}
        slot_schema = "slot int, seq bigint, user_id string, arrival_no bigint"
        id_fields = ", ".join(f"id_{slot} string" for slot in sampling.REPORTED_SLOTS)
        self.slots = StateTable(spark, f"{checkpoint}/reservoir", slot_schema)
        self.snapshots = AppendTable(
            spark, f"{checkpoint}/snapshots", f"seqnum bigint, {id_fields}"
        )

    def add(self, numbered: DataFrame, span: range, version: int) -> None:
        """Update the reservoir with one micro-batch and write any snapshots that are due."""
        new_writes = sampling.reservoir_writes(numbered, self.size, self.seed)
        writes = materialize(new_writes.unionByName(self.slots.read(before=version)))
        self.slots.write(sampling.latest_write_per_slot(writes), version)
        reported_slots = sampling.REPORTED_SLOTS
        snapshots = self.snapshots.write(
            sampling.snapshots(writes, span, self.every, reported_slots), version
        )
        columns = [
            "seqnum",
            *[F.col(f"id_{slot}").alias(f"{slot}_id") for slot in reported_slots],
        ]
        write_stream_csv(snapshots, self.report, version, columns, order_by=["seqnum"])


def _get_first_arrivals(numbered: DataFrame, new_users: DataFrame) -> DataFrame:
    """Return the ``arrival_no`` of each new user's first row."""
    return (
        traffic.first_arrivals(numbered).join(new_users, "user_id").select("arrival_no")
    )


def _assign_arrival_numbers(batch_df: DataFrame, start: int) -> tuple[DataFrame, range]:
    """Number arrivals in micro-batch order, then by ``seq``; return the rows and their range."""
    numbered = traffic.number_arrivals(batch_df, start)
    return numbered, range(start, start + row_count(numbered))
