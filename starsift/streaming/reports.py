"""Streaming CSV reports, either overwritten by hourly partition or append-only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import BATCH_SECONDS, format_utc, parse_utc
from starsift.operators.sketches import bloom, distinct
from starsift.operators.sketches.traffic import assign_batches, filter_valid_arrivals
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.ordering import with_running_aggregates
from starsift.plans.tasks import run_concurrently
from starsift.sources import files
from starsift.sources.versioned import AppendTable, StateTable, VersionedCounters
from starsift.sources.writers import write_csv_by_period, write_stream_csv
from starsift.streaming.feeds import SourceLike, resolve_source
from starsift.streaming.memory import run_foreach_batch_with_new_users

# The CSV headers that follow ``Time`` in each report, mapped to their source columns.
FPR_HEADERS = {"FPR": "fpr"}
USER_COUNT_HEADERS = {"Ground Truth": "ground_truth", "Estimation": "estimation"}
BATCHES_PER_WINDOW = 3
_OUTCOME_COLUMNS = ("false_positives", "true_negatives")


def rewrite_changed_hours(
    report: DataFrame,
    headers: dict[str, str],
    changes: AppendTable,
    output: str,
    checkpoint: str,
) -> None:
    """Rewrite a report from the earliest hour modified in ``changes`` since the last call.

    Both tables have the timestamp as their first column. Each hour is a folder, replaced as a unit.
    """
    spark = report.sparkSession
    time_col = report.columns[0]
    marker_path = f"{checkpoint}/published"
    start_version = int(files.read_text_file(spark, marker_path) or 0)
    end_version = changes.next_version()
    if start_version:
        updates = changes.ever_stored(end_version).filter(
            F.col("version") >= start_version
        )
        report = report.filter(
            _format_hour(time_col)
            >= F.lit(updates.agg(F.min(_format_hour(time_col))).first()[0])
        )
    write_csv_by_period(
        report,
        output,
        _format_hour(time_col),
        _build_report_columns(time_col, headers),
        time_col,
        bool(start_version),
    )
    files.write_text_file(spark, marker_path, str(end_version))


def append_live_reports(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    batch_seconds: int = BATCH_SECONDS,
    ended: bool = False,
) -> DataFrame:
    """Append the Bloom filter's false positive rate and per-window user counts to two CSV reports.

    A row's arrival time is the maximum timestamp so far, so a window is final once that time reaches
    its end. Its rows are then written once, to ``rate`` and ``users`` under ``output``. Micro-batches
    must arrive in ``seq`` order. ``ended`` marks the end of the stream and flushes the open windows.
    """
    stream = resolve_source(spark, source, "user_stream")
    reports = _LiveReportState(spark, output, checkpoint, batch_seconds)
    end_marker_path = f"{checkpoint}/closing"

    def process_batch(batch_df: DataFrame, new_users: DataFrame, version: int) -> None:
        if files.exists(spark, end_marker_path):
            raise ValueError(f"The stream of {checkpoint} was declared to have ended")
        reports.advance(batch_df, new_users, version)

    settings = {"batch_seconds": batch_seconds}
    run_foreach_batch_with_new_users(
        stream, checkpoint, process_batch, settings, filter_valid_arrivals(stream.rows)
    )
    if ended:
        if not files.read_text_file(spark, end_marker_path):
            files.write_text_file(
                spark, end_marker_path, str(reports.recent.next_version())
            )
        empty_df = spark.createDataFrame([], stream.rows.schema).limit(0)
        version = int(files.read_text_file(spark, end_marker_path))
        reports.advance(
            empty_df, empty_df.select("user_id"), version, BATCHES_PER_WINDOW
        )
    return reports.stored_lines()


class _LiveReportState:
    """State kept between micro-batches. Each batch interval is evaluated once, when it closes."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, batch_seconds: int
    ):
        self.spark = spark
        self.output = output
        self.seconds = batch_seconds
        counts_schema = (
            "user_id string, batch_end timestamp, n_rows bigint, is_first boolean"
        )
        self.recent = StateTable(spark, f"{checkpoint}/recent", counts_schema)
        self.bits = StateTable(spark, f"{checkpoint}/bits", bloom.BLOOM_BITS_SCHEMA)
        self.totals = VersionedCounters(spark, f"{checkpoint}/totals")

    def advance(
        self,
        batch_df: DataFrame,
        new_users: DataFrame,
        version: int,
        idle_batches: int = 0,
    ) -> None:
        """Process a micro-batch, advance ``idle_batches`` more intervals, and write closed windows."""
        recent = self.recent.read(before=version)
        batch_end = F.unix_seconds("batch_end")
        prev_open_end = recent.agg(F.max(batch_end)).first()[0]
        events = assign_batches(
            with_running_aggregates(batch_df, ["seq"], {"ts": "ts"}, F.max),
            self.seconds,
        )
        clamped_end = F.timestamp_seconds(F.greatest(batch_end, F.lit(prev_open_end)))
        first_seen = events.groupBy("user_id").agg(
            F.min(clamped_end), F.lit(0), F.lit(True)
        )
        counts, stats = measure(
            recent.union(events.select("user_id", clamped_end, F.lit(1), F.lit(False)))
            .union(first_seen.join(new_users, "user_id"))
            .groupBy("user_id", "batch_end")
            .agg(
                F.sum("n_rows").alias("n_rows"), F.bool_or("is_first").alias("is_first")
            ),
            first=F.min(batch_end),
            last=F.max(batch_end),
        )
        open_end = (stats["last"] or 0) + idle_batches * self.seconds
        closed_range = range(
            (stats["first"] or 0) if prev_open_end is None else prev_open_end, open_end
        )
        retained_counts = counts.filter(
            batch_end > open_end - BATCHES_PER_WINDOW * self.seconds
        )
        outcomes, user_counts, _ = run_concurrently(
            self.spark,
            lambda: self._judge(
                counts.filter(_in_time_range("batch_end", closed_range)), version
            ),
            lambda: self._count_windows(counts, closed_range),
            lambda: self.recent.write(retained_counts, version),
        )
        self._append(
            self._rates(outcomes, user_counts, version), "rate", FPR_HEADERS, version
        )
        self._append(user_counts, "users", USER_COUNT_HEADERS, version)

    def stored_lines(self) -> DataFrame:
        """Read ``window_end, fpr, ground_truth, estimation`` back from the two CSV reports."""

        def read_report(name: str, schema: str) -> DataFrame:
            files.create_folder(self.spark, folder := f"{self.output}/{name}")
            reader = self.spark.read.schema(f"window_end string, {schema}")
            report = reader.csv(folder, header=True, recursiveFileLookup=True)
            return report.withColumn("window_end", parse_utc(F.col("window_end")))

        user_counts = read_report("users", "ground_truth bigint, estimation double")
        return read_report("rate", "fpr double").join(user_counts, "window_end")

    def _judge(self, closed_batches: DataFrame, version: int) -> DataFrame:
        new_users = closed_batches.filter("is_first").drop("is_first")
        bits = self.bits.write(
            bloom.update_bloom_filter(self.bits.read(before=version), new_users),
            version,
        )
        flagged = bloom.flag_false_positives(
            new_users, bits, bloom.DEFAULT_BLOOM_HASHES
        )
        sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in _OUTCOME_COLUMNS}
        outcomes, totals = measure(
            bloom.count_probe_outcomes(flagged, closed_batches.limit(0)), **sums
        )
        self.totals.add(version, **{name: totals[name] for name in _OUTCOME_COLUMNS})
        return outcomes

    def _count_windows(self, counts: DataFrame, closed_range: range) -> DataFrame:
        window_ends = [
            F.unix_seconds("batch_end") + step * self.seconds
            for step in range(BATCHES_PER_WINDOW)
        ]
        window_end = F.explode(F.array(*map(F.timestamp_seconds, window_ends))).alias(
            "window_end"
        )
        window_users = (
            counts.select(window_end, "user_id")
            .filter(_in_time_range("window_end", closed_range))
            .distinct()
        )
        return materialize(
            distinct.fm_report(
                distinct.fm_registers(window_users, distinct.DEFAULT_FM_HASHES)
            )
        )

    def _rates(
        self, outcomes: DataFrame, windows: DataFrame, version: int
    ) -> DataFrame:
        batch_ends = windows.select(F.col("window_end").alias("batch_end"))
        batch_outcomes = batch_ends.join(outcomes, "batch_end", "left").fillna(0)
        return bloom.accumulate_false_positive_rate(
            batch_outcomes, **self.totals.read(before=version)
        )

    def _append(
        self, report: DataFrame, name: str, headers: dict[str, str], version: int
    ) -> None:
        time_col = report.columns[0]
        write_stream_csv(
            report,
            f"{self.output}/{name}",
            version,
            _build_report_columns(time_col, headers),
            [time_col],
        )


def _in_time_range(time_col: str, seconds: range) -> Column:
    return F.unix_seconds(time_col).between(seconds.start, seconds.stop - 1)


def _format_hour(time_col: str) -> Column:
    return F.translate(
        F.substring(format_utc(time_col), 1, len("YYYY-MM-DD HH")), " ", "T"
    )


def _build_report_columns(time_col: str, headers: dict[str, str]) -> Sequence[Column]:
    return [
        format_utc(time_col).alias("Time"),
        *[F.col(c).alias(h) for h, c in headers.items()],
    ]
