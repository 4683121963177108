"""Sketches and exact metrics for the user stream, as batch queries and streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import MERSENNE_PRIME, trailing_zeros
from starsift.jobs.traffic import store_user_sketches
from starsift.operators.sketches import bloom, distinct, sampling, traffic
from starsift.plans.checkpoints import new_checkpoint_path
from starsift.sources.readers import load_table, table_path
from starsift.streaming import arrivals, reports, windows
from starsift.streaming import bloom as bloom_jobs
from starsift.streaming.feeds import backfill, backfill_in_order

_BATCH_END = "make_timestamp((floor(epoch_us(ts) / 1e7)::BIGINT + 1) * 10000000)"
_BATCHED_CTE = f"""
    WITH batched AS (
        SELECT *, {_BATCH_END} AS batch_end
        FROM user_stream WHERE ts IS NOT NULL AND user_id IS NOT NULL
    )
"""
_WINDOWED_CTE = f"""{_BATCHED_CTE}, windowed AS (
        SELECT user_id, batch_end + to_seconds(unnest([0, 10, 20])) AS window_end FROM batched
    )
"""
_NUMBERED_CTE = """
    WITH numbered AS (
        SELECT seq, user_id, row_number() OVER (ORDER BY seq) - 1 AS arrival_no
        FROM user_stream WHERE user_id IS NOT NULL
    )
"""


def _build_hash_values_sql(hash_params) -> str:
    """Build a ``user_id, hash_no, value`` subquery that hashes each user id byte by byte."""
    rows = ", ".join(
        str((hash_no, *coefficients))
        for hash_no, coefficients in enumerate(hash_params, 1)
    )
    return f"""(
        SELECT user_id, hash_no,
            (a * list_reduce(bytes, lambda rest, byte: (rest * 256 + byte) % p, 0::BIGINT) + b) % p
                AS value
        FROM (
            SELECT user_id,
                [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(user_id), '..')] AS bytes
            FROM user_stream WHERE user_id IS NOT NULL GROUP BY user_id
        ), (VALUES {rows}) AS hashes(hash_no, a, b, p)
    )"""


HASH_POSITIONS_SQL = f"""
    SELECT user_id, hash_no, (value % 69997)::INTEGER AS bloom_bit,
        (value % 1024)::INTEGER AS sketch_value,
        if(sketch_value = 0, 0, length(regexp_extract(bin(sketch_value), '0*$')))::INTEGER
            AS trailing_zeros
    FROM {_build_hash_values_sql(bloom.DEFAULT_BLOOM_HASHES.hashes)}
"""


def user_hash_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bloom filter bit, sketch value and trailing zeros of each user's four hashes."""
    users = _load_user_stream(spark, folder).select("user_id").dropna().distinct()
    full_range_hashes = bloom.DEFAULT_BLOOM_HASHES._replace(size=MERSENNE_PRIME)
    sketch_value = F.col("position") % distinct.DEFAULT_FM_HASHES.size
    return bloom.hash_keys(users, "user_id", full_range_hashes).select(
        "user_id",
        "hash_no",
        (F.col("position") % bloom.DEFAULT_BLOOM_HASHES.size).alias("bloom_bit"),
        sketch_value.alias("sketch_value"),
        trailing_zeros(sketch_value).alias("trailing_zeros"),
    )


_BLOOM_BITS_CTE = f"""{_BATCHED_CTE}, positions AS MATERIALIZED ({HASH_POSITIONS_SQL}), bits AS (
        SELECT bloom_bit, min(batch_end) AS first_batch_end
        FROM batched JOIN positions USING (user_id) GROUP BY bloom_bit
    )
"""
BLOOM_FILTER_BITS_SQL = f"{_BLOOM_BITS_CTE} SELECT * FROM bits"


def filter_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Build a Bloom filter over all recorded users and return its set bits."""
    return bloom.build_bloom_filter(
        traffic.assign_batches(_load_user_stream(spark, folder))
    )


def filter_bits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``filter_bits`` incrementally per micro-batch."""
    return _run_streaming_job(bloom_jobs.track_filter_bits, spark, folder)


_BLOOM_PROBES_CTE = f"""{_BLOOM_BITS_CTE}, probed AS (
        SELECT seq, batch_end, bool_and(first_batch_end < batch_end) AS maybe_seen,
            min(batch_end) OVER (PARTITION BY user_id) < batch_end AS seen_before
        FROM batched JOIN positions USING (user_id) JOIN bits USING (bloom_bit)
        GROUP BY seq, user_id, batch_end
    )
"""
BLOOM_PROBES_SQL = (
    f"{_BLOOM_PROBES_CTE} SELECT seq, maybe_seen, seen_before FROM probed"
)


def probe_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's Bloom filter result and whether its user was actually seen before."""
    probed = bloom.probe_bloom_filter(
        traffic.assign_batches(_load_user_stream(spark, folder))
    )
    return probed.select("seq", "maybe_seen", "seen_before")


FALSE_POSITIVE_RATE_SQL = f"""{_BLOOM_PROBES_CTE}, totals AS (
        SELECT batch_end,
            (sum(count(*) FILTER (maybe_seen AND NOT seen_before)) OVER so_far)::BIGINT
                AS false_positives,
            (sum(count(*) FILTER (NOT maybe_seen)) OVER so_far)::BIGINT AS true_negatives
        FROM probed GROUP BY batch_end WINDOW so_far AS (ORDER BY batch_end)
    )
    SELECT *, false_positives / (false_positives + true_negatives) AS fpr FROM totals
"""


def false_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Bloom filter's cumulative false-positive rate after each batch of events."""
    return bloom.bloom_false_positive_rate(
        traffic.assign_batches(_load_user_stream(spark, folder))
    )


def false_positive_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``false_positive_rate`` incrementally per micro-batch and write it as CSV."""
    return _run_streaming_job(bloom_jobs.track_false_positive_rate, spark, folder)


def returning_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each event's user as returning or new, using a Bloom filter sized for the data."""
    [estimated_users] = (
        _load_user_stream(spark, folder)
        .agg(F.hll_sketch_estimate(distinct.user_sketch()))
        .first()
    )
    return _run_ordered_streaming_job(
        bloom_jobs.flag_returning_users, spark, folder, max(estimated_users, 1_000)
    )


TRAILING_ZERO_ESTIMATES_SQL = f"""{_WINDOWED_CTE}, registers AS (
        SELECT window_end, count(*) AS ground_truth,
            max(if(value % 1024 = 0, 1, gcd(value, 1024))) AS register
        FROM (SELECT DISTINCT * FROM windowed)
        JOIN {_build_hash_values_sql(distinct.DEFAULT_FM_HASHES.hashes)} USING (user_id)
        GROUP BY window_end, hash_no
    )
    SELECT window_end, ground_truth, avg(register) AS estimation,
        avg(register) / ground_truth AS ratio
    FROM registers GROUP BY window_end, ground_truth
"""


def trailing_zero_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Flajolet-Martin estimate and the exact count of distinct users per window."""
    return distinct.fm_estimate(_load_user_stream(spark, folder))


def trailing_zero_estimates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``trailing_zero_estimates`` incrementally per micro-batch and write it as CSV."""
    return _run_streaming_job(windows.track_flajolet_martin, spark, folder)


_ARRIVAL_TIME_CTE = f"""
    WITH batched AS (
        SELECT *, {_BATCH_END} AS batch_end FROM (
            SELECT seq, user_id, max(ts) OVER (ORDER BY seq) AS ts
            FROM user_stream WHERE ts IS NOT NULL AND user_id IS NOT NULL
        )
    )
"""
LIVE_REPORTS_SQL = f"""
    SELECT window_end, last_value(fpr IGNORE NULLS) OVER (ORDER BY window_end) AS fpr,
        ground_truth, estimation
    FROM ({TRAILING_ZERO_ESTIMATES_SQL.replace(_BATCHED_CTE, _ARRIVAL_TIME_CTE)})
    LEFT JOIN ({FALSE_POSITIVE_RATE_SQL.replace(_BATCHED_CTE, _ARRIVAL_TIME_CTE)}) ON batch_end = window_end
"""


def live_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the live false-positive rate and distinct-user reports per arrival-time window."""
    return _run_ordered_streaming_job(
        partial(reports.append_live_reports, ended=True), spark, folder
    )


WINDOW_USERS_SQL = f"""{_WINDOWED_CTE}
    SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end,
        count(DISTINCT user_id) AS n_users, count(*) AS n_rows
    FROM windowed GROUP BY window_end
"""


def window_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct-user and row counts for each sliding window."""
    return traffic.count_distinct_per_window(_load_user_stream(spark, folder))


def window_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``window_users`` incrementally per micro-batch."""
    return _run_streaming_job(windows.count_window_users, spark, folder)


def approx_window_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per window, with an error that does not grow with traffic volume."""
    return _run_streaming_job(windows.estimate_window_users, spark, folder)


WINDOW_TOP_USERS_SQL = f"""{_WINDOWED_CTE}
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, user_id)::INTEGER
            AS place,
        user_id, count(*) AS n_rows
    FROM windowed GROUP BY window_end, user_id QUALIFY place <= 10
"""


def window_top_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 users in each window by event count."""
    return _run_streaming_job(windows.rank_window_users, spark, folder)


def distinct_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct users from stored sketches."""
    output_path = new_checkpoint_path(spark, "sketches")
    return store_user_sketches(spark, table_path(folder, "user_stream"), output_path)


TRAFFIC_PROFILE_SQL = f"""{_BATCHED_CTE}
    SELECT batch_end, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(*) FILTER (epoch_us(ts) < newest - 30000000) AS n_late
    FROM (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq) AS newest FROM batched) GROUP BY batch_end
"""


def traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, distinct users and late rows in each 10-second batch."""
    return traffic.traffic_profile(_load_user_stream(spark, folder))


LANDED_ARRIVALS_SQL = f"""
    SELECT seq, make_timestamp(epoch_us(ts)) AS ts, user_id,
        if(user_id IS NULL, NULL, {_BATCH_END}) AS batch_end,
        if(ts IS NULL OR user_id IS NULL, 'rejected', 'ok') AS status
    FROM user_stream
"""


def land_user_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the user stream and return every event with its status, stored or quarantined."""
    return _run_streaming_job(arrivals.land_arrivals, spark, folder)


FIRST_SEEN_SQL = f"""{_BATCHED_CTE}
    SELECT user_id, make_timestamp(min(epoch_us(ts))) AS first_ts,
        min(batch_end) AS first_batch_end, count(*) AS n_rows
    FROM batched GROUP BY user_id
"""


def first_seen_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's first-seen timestamp incrementally per micro-batch."""
    return _run_streaming_job(arrivals.track_first_seen, spark, folder)


ARRIVAL_NUMBERS_SQL = f"{_NUMBERED_CTE} SELECT * FROM numbered"


def number_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a gapless sequence number to each event in arrival order."""
    return traffic.number_arrivals(_load_user_stream(spark, folder))


RUNNING_DISTINCT_SQL = f"""{_NUMBERED_CTE}, flagged AS (
        SELECT arrival_no + 1 AS seqnum, seq = min(seq) OVER (PARTITION BY user_id) AS is_first
        FROM numbered
    )
    SELECT seqnum, count(*) FILTER (is_first) OVER (ORDER BY seqnum) AS n_users
    FROM flagged QUALIFY seqnum % 100 = 0
"""


def running_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of distinct users after every 100 events."""
    return traffic.running_distinct_users(_load_user_stream(spark, folder))


def running_distinct_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``running_distinct`` incrementally per micro-batch."""
    return _run_ordered_streaming_job(arrivals.track_running_distinct, spark, folder)


_RESERVOIR_WRITES_CTE = f"""{_NUMBERED_CTE}, writes AS (
        SELECT *, if(arrival_no < 100, arrival_no,
            ('0x' || md5('553:' || arrival_no)[1:15])::BIGINT % (arrival_no + 1)) AS slot
        FROM numbered
    )
"""
RESERVOIR_SQL = f"""{_RESERVOIR_WRITES_CTE}
    SELECT slot::INTEGER AS slot, seq, user_id, arrival_no FROM writes WHERE slot < 100
    QUALIFY seq = max(seq) OVER (PARTITION BY slot)
"""


def reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final reservoir sample of 100 events from the recorded stream."""
    return sampling.reservoir_sample(_load_user_stream(spark, folder))


_RESERVOIR_SLOT_COLUMNS = ", ".join(
    f"last_value(if(slot = {slot}, user_id, NULL) IGNORE NULLS) OVER (ORDER BY seq) AS id_{slot}"
    for slot in sampling.REPORTED_SLOTS
)
RESERVOIR_SNAPSHOTS_SQL = f"""{_RESERVOIR_WRITES_CTE}
    SELECT arrival_no + 1 AS seqnum, {_RESERVOIR_SLOT_COLUMNS} FROM writes QUALIFY seqnum % 100 = 0
"""


def reservoir_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of five reservoir slots after every 100 events."""
    return sampling.reservoir_snapshots(_load_user_stream(spark, folder))


def reservoir_snapshots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``reservoir_snapshots`` incrementally, appending to a CSV in each micro-batch."""
    return _run_ordered_streaming_job(arrivals.track_reservoir_snapshots, spark, folder)


def sample_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a uniform sample of 100 events, updating it in each micro-batch."""
    return _run_streaming_job(arrivals.track_sample, spark, folder)


def _load_user_stream(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_stream")


def _run_streaming_job(job: Callable, spark: SparkSession, folder: str) -> DataFrame:
    source = backfill(spark, table_path(folder, "user_stream"), "user_stream")
    return job(
        spark,
        source,
        new_checkpoint_path(spark, "output"),
        new_checkpoint_path(spark, "checkpoint"),
    )


def _run_ordered_streaming_job(
    job: Callable, spark: SparkSession, folder: str, *job_args
) -> DataFrame:
    source = backfill_in_order(_load_user_stream(spark, folder), "seq")
    return job(
        spark,
        source,
        new_checkpoint_path(spark, "output"),
        new_checkpoint_path(spark, "checkpoint"),
        *job_args,
    )
