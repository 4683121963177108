"""Test that streaming jobs write the expected output and resume without data loss or duplicates."""

import csv
import hashlib
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.functions.hashing import HashFamily, LinearHash
from starsift.operators.ratings.model import MODEL_SCHEMA
from starsift.operators.sketches.bloom import bloom_false_positive_rate
from starsift.operators.sketches.traffic import assign_batches
from starsift.queries import clustering, graph, itemsets, traffic
from starsift.queries import reviews as review_queries
from starsift.sources.readers import read_key_stream
from starsift.sources.schemas import TABLE_SCHEMAS
from starsift.sources.versioned import TimedTable, open_table
from starsift.streaming import (
    arrivals,
    bloom,
    feeds,
    interactions,
    points,
    reports,
    reviews,
    windows,
)
from tests.helpers import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_report_text,
    count_decoded_rows,
    run_sql,
    read_table_rows,
)

BASE_TIME = datetime(2020, 1, 1, 12)


def write_batch_files(input_dir, table, *batches):
    """Write each batch as one Parquet file, with increasing modification times."""
    input_dir.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(input_dir.iterdir()))):
        path = input_dir / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table]), path)
        os.utime(path, (1_000_000 + file_index, 1_000_000 + file_index))
    return str(input_dir)


def make_events_at(seconds, *users):
    return [(0, BASE_TIME + timedelta(seconds=seconds), user) for user in users]


def write_id_files(input_dir, *id_batches):
    """Write one text file per ID list, with increasing modification times but decreasing names."""
    input_dir.mkdir(exist_ok=True)
    for file_index, ids in enumerate(id_batches, start=len(list(input_dir.iterdir()))):
        path = input_dir / f"{99 - file_index}.txt"
        path.write_text("".join(f"{user}\n" for user in ids))
        os.utime(path, (1_000_000 + file_index, 1_000_000 + file_index))
    return str(input_dir)


def read_part_files(path):
    return {part: part.read_text() for part in path.rglob("part-*")}


def read_csv_rows(path):
    return list(csv.reader(read_report_text(path).splitlines()))


@pytest.fixture
def run_with_a_crash(spark, awkward_folder, tmp_path, monkeypatch):
    """Fail a job between writing and committing its second micro-batch, then restart it."""
    batch_writes = []
    scratch_space = feeds.scratch_space

    @contextmanager
    def crash_once(session):
        with scratch_space(session):
            yield
        batch_writes.append(True)
        if len(batch_writes) == 2:
            raise InterruptedError("stopped by the test")

    def run_job(job, table, rows=None):
        rows = rows or read_table_rows(awkward_folder, table)
        if table == "user_stream":
            rows.sort(key=lambda row: row[0])
        batch_size = len(rows) // 3
        input_dir = write_batch_files(
            tmp_path / "in",
            table,
            rows[:batch_size],
            rows[batch_size:-batch_size],
            rows[-batch_size:],
        )
        source = feeds.read_parquet_stream(spark, input_dir, table, max_files=1)
        paths = {
            "output": str(tmp_path / "out"),
            "checkpoint": str(tmp_path / "checkpoint"),
        }
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, source, **paths)
        result_df = job(spark, source, **paths)
        assert len(batch_writes) == 4
        return result_df

    monkeypatch.setattr(feeds, "scratch_space", crash_once)
    return run_job


RESUMABLE_JOBS = {
    "landing": (arrivals.land_arrivals, "user_stream", traffic.LANDED_ARRIVALS_SQL),
    "first seen": (arrivals.track_first_seen, "user_stream", traffic.FIRST_SEEN_SQL),
    "users so far": (
        arrivals.track_running_distinct,
        "user_stream",
        traffic.RUNNING_DISTINCT_SQL,
    ),
    "filter bits": (
        bloom.track_filter_bits,
        "user_stream",
        traffic.BLOOM_FILTER_BITS_SQL,
    ),
    "error rate": (
        bloom.track_false_positive_rate,
        "user_stream",
        traffic.FALSE_POSITIVE_RATE_SQL,
    ),
    "window users": (
        windows.count_window_users,
        "user_stream",
        traffic.WINDOW_USERS_SQL,
    ),
    "top users": (
        windows.rank_window_users,
        "user_stream",
        traffic.WINDOW_TOP_USERS_SQL,
    ),
    "zeros": (
        windows.track_flajolet_martin,
        "user_stream",
        traffic.TRAILING_ZERO_ESTIMATES_SQL,
    ),
    "live reports": (
        partial(reports.append_live_reports, ended=True),
        "user_stream",
        traffic.LIVE_REPORTS_SQL,
    ),
    "groups": (
        interactions.track_user_groups,
        "interactions",
        graph.COMPONENT_MEMBERS_SQL,
    ),
    "pairs": (
        partial(interactions.track_frequent_pairs, support=itemsets.MIN_SUPPORT),
        "interactions",
        itemsets.FREQUENT_PAIRS_SQL,
    ),
}


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_batch_replay_is_idempotent(run_with_a_crash, awkward_folder, name):
    job, table, sql = RESUMABLE_JOBS[name]
    assert_matches_sql(run_with_a_crash(job, table), awkward_folder, sql)


def test_city_totals_resume(run_with_a_crash, awkward_folder):
    job = partial(
        reviews.track_city_stars, businesses=f"{awkward_folder}/businesses.parquet"
    )
    result_df = run_with_a_crash(job, "reviews")
    assert_matches_sql(result_df, awkward_folder, review_queries.CITY_TOTALS_SQL)


def test_snapshots_resume_without_duplicate_csv_rows(
    run_with_a_crash, awkward_folder, tmp_path
):
    result_df = run_with_a_crash(arrivals.track_reservoir_snapshots, "user_stream")
    assert_matches_sql(result_df, awkward_folder, traffic.RESERVOIR_SNAPSHOTS_SQL)
    header, *lines = read_csv_rows(tmp_path / "out")
    assert header == ["seqnum", "0_id", "20_id", "40_id", "60_id", "80_id"]
    expected = [list(map(str, row)) for row in sorted(result_df.collect())]
    assert [line for line in lines if line != header] == expected


def test_window_estimates_resume(run_with_a_crash, awkward_folder):
    exact_counts = {
        row[1]: row[2:] for row in run_sql(awkward_folder, traffic.WINDOW_USERS_SQL)[1]
    }
    rows = run_with_a_crash(windows.estimate_window_users, "user_stream").collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_users, n_rows = exact_counts[row.window_end]
        assert row[1:] == (n_rows, pytest.approx(n_users, rel=0.05, abs=2))


def test_sample_resumes_and_covers_entire_stream(run_with_a_crash, awkward_folder):
    rows = read_table_rows(awkward_folder, "user_stream")
    valid_events = sorted((seq, user) for seq, _, user in rows if user is not None)
    sample = run_with_a_crash(arrivals.track_sample, "user_stream").collect()
    assert sorted(row.slot for row in sample) == list(range(100))
    assert {row.n_seen for row in sample} == {len(valid_events)}
    positions = {valid_events.index((row.seq, row.user_id)) for row in sample}
    quartile_counts = Counter(
        4 * position // len(valid_events) for position in positions
    )
    assert len(positions) == 100 and all(
        8 <= quartile_counts[quartile] <= 42 for quartile in range(4)
    )


def test_sized_bloom_filter_has_no_false_negatives_and_low_fpr(
    spark, run_with_a_crash, tmp_path
):
    rows = [(seq, None, f"user{seq % 20_000}") for seq in range(27_000)] + [
        (27_000, None, None)
    ]
    job = partial(bloom.flag_returning_users, expected_users=20_000, error_rate=0.01)
    flags = dict(run_with_a_crash(job, "user_stream", rows).drop("user_id").collect())
    assert len(flags) == 27_000 and all(flags[seq] for seq in range(20_000, 27_000))
    assert sum(flags[seq] for seq in range(20_000)) <= 200
    filter_df = open_table(spark, f"{tmp_path}/checkpoint/filter").read()
    assert {data_type for _, data_type in filter_df.dtypes} == {"bigint"}


def test_cluster_updates_count_each_point_once(
    spark, run_with_a_crash, awkward_folder, tmp_path
):
    summaries_df = clustering.label_summaries(spark, awkward_folder).filter(
        "label < 10"
    )
    summaries_df.withColumnRenamed("label", "cluster").write.parquet(
        str(tmp_path / "known")
    )
    job = partial(points.grow_clusters, summaries=str(tmp_path / "known"), width=10)
    unlabelled_rows = [
        row for row in read_table_rows(awkward_folder, "points") if row[1] is None
    ]
    updated_df = run_with_a_crash(job, "points", unlabelled_rows)
    columns = "cluster AS label", "n_added", "n_points", "sums", "sum_squares"
    assert_matches_sql(
        updated_df.selectExpr(*columns), awkward_folder, clustering.UPDATED_CLUSTERS_SQL
    )
    _, routes = run_sql(awkward_folder, clustering.ROUTES_SQL)
    retained_ids = [(point_id,) for point_id, route, *_ in routes if route != "main"]
    assert_same_rows(
        open_table(spark, f"{tmp_path}/out/retained").read().select("point_id"),
        retained_ids,
    )


def test_clustering_resumes_with_every_point_labelled_once(run_with_a_crash):
    """Every vector is duplicated within its micro-batch, so none becomes a singleton outlier."""
    rows = [(n, None, [n % 2 * 500.0 + n % 4, n % 5 * 1.0]) for n in range(150)]
    labels_df = run_with_a_crash(
        partial(points.cluster_deliveries, k=2, width=2), "points", rows
    )
    even_id_cluster = labels_df.filter("point_id = 0").first().cluster
    assert_same_rows(labels_df, [(n, (even_id_cluster + n) % 2) for n in range(150)])


def test_scoring_uses_original_model_after_restart(spark, run_with_a_crash, tmp_path):
    weights = iter([2.0, 100.0])

    def retrain_and_score(*args, **paths):
        model = [
            ("user", "u", 1, [next(weights), 1.0]),
            ("business", "b", 1, [1.5, 1.0]),
        ]
        pq.write_table(
            create_arrow_table(model, MODEL_SCHEMA), tmp_path / "model.parquet"
        )
        return reviews.score_requests(*args, str(tmp_path / "model.parquet"), **paths)

    requests = [("u", "b"), ("new", "b"), ("u", None)] * 3
    scores_df = run_with_a_crash(retrain_and_score, "rating_requests", requests)
    assert_same_rows(scores_df, [("u", "b", 3, 4.0)])
    assert open_table(spark, f"{tmp_path}/out/unscored").read().count() == 6


def test_late_event_updates_false_positive_rate(spark, tmp_path):
    """Under ``x mod 5``, "f" and "a" hash to the same bit."""
    run_job = partial(
        bloom.track_false_positive_rate,
        output=str(tmp_path / "out"),
        checkpoint=str(tmp_path / "checkpoint"),
        family=HashFamily((LinearHash(1, 0, 5),), size=5),
    )
    run_job(
        spark,
        write_batch_files(
            tmp_path / "in",
            "user_stream",
            make_events_at(0, *"aab") + make_events_at(10, *"afc"),
        ),
    )
    expected = ["Time,FPR", "2020-01-01 12:00:10,0.0", "2020-01-01 12:00:20,0.2"]
    assert read_report_text(tmp_path / "out").splitlines() == expected

    updated_df = run_job(
        spark, write_batch_files(tmp_path / "in", "user_stream", make_events_at(5, "h"))
    )
    assert_same_rows(updated_df.drop("batch_end", "fpr"), [(0, 4), (2, 4)])


def test_history_scan_is_bounded_by_batch_lateness(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starsift.sources.versioned.MERGE_FACTOR", 4)
    decoded_counts = []
    original_since = TimedTable.since

    def since_spy(*args, **kwargs):
        df = original_since(*args, **kwargs)
        decoded_counts.append(count_decoded_rows(df))
        return df

    monkeypatch.setattr(TimedTable, "since", since_spy)
    batches = [
        [
            row
            for n in range(3_000)
            for row in make_events_at(
                60 * batch_id + n % 60, f"user{2_500 * batch_id + n}"
            )
        ]
        + make_events_at(
            60 * batch_id - 25, *(f"user{2_500 * batch_id + n}" for n in range(-50, 50))
        )
        for batch_id in range(7)
    ]
    input_dir = write_batch_files(tmp_path / "in", "user_stream", *batches)
    source = feeds.read_parquet_stream(spark, input_dir, "user_stream", max_files=1)
    rates_df = bloom.track_false_positive_rate(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/state"
    )
    assert_same_rows(
        rates_df,
        bloom_false_positive_rate(assign_batches(spark.read.parquet(input_dir))),
    )
    assert len(decoded_counts) == 6 and max(decoded_counts) < 3_000


@pytest.mark.parametrize(
    "job", [bloom.track_false_positive_rate, windows.track_flajolet_martin]
)
def test_batch_rewrites_only_affected_hourly_partitions(spark, tmp_path, job):
    def run_job(*rows):
        input_dir = write_batch_files(tmp_path / "in", "user_stream", rows)
        n_lines = job(spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/state").count()
        assert (
            sum(line[0] != "Time" for line in read_csv_rows(tmp_path / "out"))
            == n_lines
        )
        return read_part_files(tmp_path / "out").keys()

    initial_files = run_job(
        *make_events_at(0, "a"),
        *make_events_at(3_600, "b"),
        *make_events_at(7_200, "c"),
    )
    second_run_files = run_job(*make_events_at(7_300, "d"))
    late_run_files = run_job(*make_events_at(3_700, "e"))
    assert (
        len(initial_files) == 3
        and len(initial_files & second_run_files) == 2
        and len(second_run_files & late_run_files) == 1
    )


def test_live_reports_append_each_row_once_when_window_closes(spark, tmp_path):
    def run_job(*event_seconds, ended=False):
        rows = [
            (seq, BASE_TIME + timedelta(seconds=s), f"user{s}")
            for seq, s in enumerate(event_seconds)
        ]
        input_dir = write_batch_files(
            tmp_path / "in", "user_stream", *filter(None, [rows])
        )
        existing_files = read_part_files(tmp_path / "out")
        reports.append_live_reports(
            spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/state", ended=ended
        )
        assert existing_files.items() <= read_part_files(tmp_path / "out").items()
        return [
            (timestamp[-2:], n)
            for timestamp, n, _ in read_csv_rows(tmp_path / "out/users")
            if timestamp != "Time"
        ]

    assert run_job(0, 10, 5) == [("10", "1")]
    assert run_job(1, 21) == [("10", "1"), ("20", "4")]
    final_counts = [("10", "1"), ("20", "4"), ("30", "5"), ("40", "4"), ("50", "1")]
    assert run_job(ended=True) == run_job(ended=True) == final_counts
    assert read_csv_rows(tmp_path / "out/rate")[:2] == [
        ["Time", "FPR"],
        ["2020-01-01 12:00:10", "0.0"],
    ]
    with pytest.raises(StreamingQueryException, match="declared to have ended"):
        run_job(99)


def test_flajolet_martin_report_includes_final_windows(spark, tmp_path):
    hash_family = traffic.bloom.DEFAULT_BLOOM_HASHES._replace(size=1024)
    input_dir = write_batch_files(
        tmp_path / "in", "user_stream", make_events_at(0, "a", "42", "a")
    )
    paths = f"{tmp_path}/out", f"{tmp_path}/state"
    windows.track_flajolet_martin(spark, input_dir, *paths, family=hash_family)
    expected = [[f"2020-01-01 12:00:{end}", "2", "3.0"] for end in (10, 20, 30)]
    assert read_csv_rows(tmp_path / "out") == [
        ["Time", "Ground Truth", "Estimation"],
        *expected,
    ]


def test_watermark_closes_expired_windows(spark, tmp_path):
    batches = (
        make_events_at(0, "a"),
        make_events_at(600, "b"),
        make_events_at(601, "b"),
        make_events_at(1, "too late") + make_events_at(590, "late"),
    )
    input_dir = write_batch_files(tmp_path / "in", "user_stream", *batches)
    source = feeds.read_parquet_stream(spark, input_dir, "user_stream", max_files=1)
    counts_df = windows.count_window_users(
        spark,
        source,
        f"{tmp_path}/out",
        f"{tmp_path}/state",
        seconds=10,
        lateness="1 minute",
    )
    assert [row[2:] for row in sorted(counts_df.collect())] == [(1, 1), (1, 1), (1, 2)]


def test_connected_components_merge_across_batches(spark, tmp_path):
    edge_batches = [["cd", "ef", "xy"], ["de"], ["ab"], ["bf"]]
    batches = [
        [(user, edge) for edge in edges for user in edge] for edges in edge_batches
    ]
    input_dir = write_batch_files(tmp_path / "in", "interactions", *batches)
    source = feeds.read_parquet_stream(spark, input_dir, "interactions", max_files=1)
    components_df = interactions.track_user_groups(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/state", 1
    )
    assert_same_rows(
        components_df, [("a", list("abcdef"), 6, 5), ("x", ["x", "y"], 2, 1)]
    )


def test_rejects_checkpoint_config_mismatch_and_output_reuse(spark, tmp_path):
    input_dir = write_batch_files(
        tmp_path / "in", "user_stream", make_events_at(0, "a"), make_events_at(1, "b")
    )
    source = feeds.read_parquet_stream(spark, input_dir, "user_stream", 1)
    output_dir = f"{tmp_path}/out"
    arrivals.track_sample(spark, source, output_dir, f"{tmp_path}/state", size=5)
    with pytest.raises(ValueError, match="was built with"):
        arrivals.track_sample(spark, source, output_dir, f"{tmp_path}/state", size=6)
    with pytest.raises(StreamingQueryException, match="another run has written it"):
        arrivals.track_sample(
            spark, source, output_dir, f"{tmp_path}/other-state", size=5
        )


def test_backfill_reads_partitioned_table_in_place(spark, small_folder, tmp_path):
    path = f"{tmp_path}/table"
    events_df = spark.read.parquet(f"{small_folder}/user_stream.parquet").repartition(2)
    events_df.selectExpr("*", "year(ts) AS year").write.partitionBy("year").parquet(
        path
    )
    source = feeds.backfill(spark, path, "user_stream")
    assert source.folders == [path]
    first_seen_df = arrivals.track_first_seen(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/state"
    )
    assert_matches_sql(first_seen_df, small_folder, traffic.FIRST_SEEN_SQL)
    assert open_table(spark, f"{tmp_path}/out").next_version() > 1


def test_streams_raw_ids_from_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ids.txt").write_text("b\né\nb\n")
    source = feeds.Feed(read_key_stream(spark, "text", path=str(tmp_path / "in")))
    first_seen_df = arrivals.track_first_seen(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/state"
    )
    assert_same_rows(first_seen_df.select("user_id", "n_rows"), [("b", 2), ("é", 1)])


def test_duplicate_raw_ids_are_sampled_uniformly_and_flagged(spark, tmp_path):
    ids = [f"user{n % 20}" for n in range(3_000)]
    source = feeds.read_id_text_stream(
        spark, write_id_files(tmp_path / "in", ids[:2_000], ids[2_000:]), 1
    )
    sample = arrivals.track_sample(
        spark, source, f"{tmp_path}/sample", f"{tmp_path}/one"
    ).collect()
    assert len({row.seq for row in sample}) == 100
    assert max(Counter(row.user_id for row in sample).values()) < 15
    flags_df = bloom.flag_returning_users(
        spark, source, f"{tmp_path}/flags", f"{tmp_path}/two", 1_000
    )
    assert [row[1:] for row in sorted(flags_df.collect())] == [
        (u, n >= 20) for n, u in enumerate(ids)
    ]


def test_id_line_order_is_preserved_across_splits_files_and_restart(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    ids = [["", " é", f"user{n * n % 97}"][min(n % 50, 2)] for n in range(450)]
    reservoir, snapshots = {}, []
    for n in range(len(ids)):
        candidate_slot = int(hashlib.md5(f"553:{n}".encode()).hexdigest()[:15], 16) % (
            n + 1
        )
        reservoir[n if n < 100 else candidate_slot] = n
        if n % 100 == 99:
            snapshots.append(
                [str(n + 1), *(ids[reservoir[slot]] for slot in range(0, 100, 20))]
            )
    slot_by_seq = {reservoir[slot]: slot for slot in range(100)}

    paths = f"{tmp_path}/out", f"{tmp_path}/state"
    arrivals.follow_id_lines(
        spark, write_id_files(tmp_path / "in", ids[:130], ids[130:250]), *paths
    )
    lines_df = arrivals.follow_id_lines(
        spark, write_id_files(tmp_path / "in", ids[250:]), *paths
    )
    assert_same_rows(
        lines_df,
        [(n, user, user in ids[:n], slot_by_seq.get(n)) for n, user in enumerate(ids)],
    )
    assert [
        row for row in read_csv_rows(tmp_path / "out/snapshots") if row[0] != "seqnum"
    ] == snapshots


def test_processing_time_trigger_writes_reports_while_running(spark, tmp_path):
    input_dir = write_batch_files(
        tmp_path / "in", "user_stream", make_events_at(0, "a")
    )
    source = feeds.read_parquet_stream(
        spark, input_dir, "user_stream", interval="200 milliseconds"
    )
    paths = f"{tmp_path}/out", f"{tmp_path}/state"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(bloom.track_false_positive_rate, spark, source, *paths)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert read_csv_rows(tmp_path / "out") == [
                ["Time", "FPR"],
                ["2020-01-01 12:00:10", "0.0"],
            ]
            assert not future.done()
        finally:
            query.stop()
    assert future.result().count() == 1
