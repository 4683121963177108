"""Streaming sources and the ``foreachBatch`` runner that processes their micro-batches."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.plans.checkpoints import new_checkpoint_path, scratch_space
from starsift.plans.ordering import number_rows
from starsift.plans.tasks import task_count
from starsift.session import clone_session
from starsift.sources import files
from starsift.sources.readers import read_key_stream, read_table, scan_table

MIN_PARTITION_ROWS = 20_000
# Sequence numbers reserved per micro-batch when the source does not provide its own.
SEQ_RANGE_PER_BATCH = 1 << 38


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and its run configuration.

    Attributes:
        rows: The streaming DataFrame.
        interval: Trigger interval, such as ``"10 seconds"``. If set, the job runs until stopped.
            Otherwise it processes the available data and returns.
        folders: Input directories, used to prevent reports from overwriting them.
        landings: Callbacks that add files to the source. The job catches up after each one.
    """

    rows: DataFrame
    interval: str | None = None
    folders: Sequence[str] = ()
    landings: Sequence[Callable[[], None]] = ()


SourceLike = Feed | str


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> Feed:
    """Stream Parquet files with the schema of ``table``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return Feed(scan_table(reader, folder, table), interval, folders=[folder])


def read_id_text_stream(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> Feed:
    """Stream text files with one user ID per line, in the order they were written."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return Feed(
        read_key_stream(spark, "text", path=str(folder), **options),
        interval,
        folders=[folder],
    )


def resolve_source(spark: SparkSession, source: SourceLike, table: str) -> Feed:
    """Return a ``Feed`` unchanged, or open a path as a Parquet stream of ``table`` rows."""
    return (
        source
        if isinstance(source, Feed)
        else read_parquet_stream(spark, source, table)
    )


def backfill(spark: SparkSession, path: str, table: str, deliveries: int = 3) -> Feed:
    """Create a source that replays a stored table in several micro-batches.

    The table's files are streamed directly. If there are too few, a copy is first written with
    smaller files.
    """
    require_at_least(2, deliveries=deliveries)
    rows = read_table(spark, path, table)
    n_rows = rows.count()
    if len(rows.inputFiles()) < deliveries:
        path = new_checkpoint_path(spark, "inbox")
        rows.write.option("maxRecordsPerFile", math.ceil(n_rows / deliveries)).parquet(
            path
        )
        rows = read_table(spark, path, table)
    # Spark cannot resize streaming state partitions; their count comes from the session config.
    n_partitions = task_count(spark, n_rows, MIN_PARTITION_ROWS)
    session = clone_session(spark, {"spark.sql.shuffle.partitions": n_partitions})
    return read_parquet_stream(
        session, path, table, math.ceil(len(rows.inputFiles()) / deliveries)
    )


def backfill_in_order(rows: DataFrame, order_by: str, deliveries: int = 3) -> Feed:
    """Create a backfill source whose micro-batches cover ascending ranges of a numeric column."""
    require_at_least(2, deliveries=deliveries)
    spark = rows.sparkSession
    probabilities = [step / deliveries for step in range(1, deliveries)]
    boundaries = [
        None,
        *map(int, rows.approxQuantile(order_by, probabilities, 0.01)),
        None,
    ]
    staging_path = new_checkpoint_path(spark, "inbox")
    files.create_folder(spark, staging_path)

    def stage_batch(lower_bound: int | None, upper_bound: int | None) -> None:
        remaining = (
            rows if lower_bound is None else rows.filter(F.col(order_by) > lower_bound)
        )
        batch_df = (
            remaining
            if upper_bound is None
            else remaining.filter(F.col(order_by) <= upper_bound)
        )
        batch_df.write.parquet(staging_path, mode="append")

    staging_steps = [partial(stage_batch, *bounds) for bounds in pairwise(boundaries)]
    return Feed(
        spark.readStream.schema(rows.schema).parquet(staging_path),
        landings=staging_steps,
    )


def run_foreach_batch(
    stream: Feed,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    transformed: DataFrame | None = None,
    settings: dict | None = None,
    publish: Callable[[], object] | None = None,
) -> None:
    """Call ``process_batch(rows, version)`` per micro-batch, replaying a failed one on restart.

    If ``transformed``, a streaming DataFrame derived from ``stream``, is given, ``process_batch``
    receives its rows instead. For an aggregation, these are the groups updated by the micro-batch.
    ``settings`` holds the parameters that the state depends on and must not change for a given
    checkpoint. Jobs with a trigger interval call ``publish`` after each micro-batch.
    """
    spark = stream.rows.sparkSession
    files.record_or_validate_settings(spark, checkpoint, settings or {})

    def handle_batch(rows: DataFrame, version: int) -> None:
        with scratch_space(spark):
            process_batch(with_numeric_seq(rows, version), version)
            if publish and stream.interval:
                publish()

    trigger = (
        {"processingTime": stream.interval}
        if stream.interval
        else {"availableNow": True}
    )
    writer = (
        (stream.rows if transformed is None else transformed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    for stage_batch in stream.landings or [None]:
        if stage_batch:
            stage_batch()
        writer.start().awaitTermination()


def with_numeric_seq(rows: DataFrame, version: int) -> DataFrame:
    """Convert ``read_key_stream`` positions to numbers that increase across micro-batches."""
    if not dict(rows.dtypes).get("seq", "").startswith("struct"):
        return rows
    return number_rows(rows, ["seq"], "seq", start=version * SEQ_RANGE_PER_BATCH)
