"""Tests for sketch error bounds and sampling uniformity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.functions.word_filter import SizedFilter
from starsift.operators.sketches import bloom, distinct, sampling
from starsift.queries import reviews, traffic
from starsift.sources.readers import load_table
from tests import brute_force
from tests.helpers import assert_matches_sql, create_df, run_sql, read_table_rows


def test_default_bloom_filter_hash_positions(spark):
    expected = {
        "a": [11215, 12356, 8301, 958],
        "user_0000000000000001x": [10311, 5657, 2940, 4032],
    }
    rows = sorted(
        bloom.hash_keys(create_df(spark, zip(expected), "key string"), "key").collect()
    )
    assert [row.position for row in rows] == [
        bit for bits in expected.values() for bit in bits
    ]


@pytest.mark.parametrize("error_rate", [0.1, 0.01, 0.001])
def test_sized_filter_meets_false_positive_rate_at_capacity(spark, error_rate):
    sized_filter = SizedFilter.for_traffic(200_000, error_rate)
    keys = spark.range(1_200_000).withColumns(
        {"word": sized_filter.word("id"), "mask": sized_filter.mask("id")}
    )
    words = (
        keys.filter("id < 200000").groupBy("word").agg(F.bit_or("mask").alias("bits"))
    )
    n_false_positives = (
        keys.filter("id >= 200000")
        .join(words, "word")
        .filter("bits & mask = mask")
        .count()
    )
    assert error_rate / 3 < n_false_positives / 1_000_000 <= error_rate


def test_reservoir_sample_is_uniform(spark):
    events = spark.range(40_000).selectExpr("id AS seq", "'same' AS user_id")
    sample = sampling.reservoir_sample(events, size=4_000).collect()
    decile_counts = Counter(row.seq // 4_000 for row in sample)
    assert len(sample) == 4_000 and all(
        330 < decile_counts[decile] < 470 for decile in range(10)
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (traffic.traffic_profile, traffic.TRAFFIC_PROFILE_SQL),
        (traffic.false_positive_rate, traffic.FALSE_POSITIVE_RATE_SQL),
        (traffic.probe_arrivals, traffic.BLOOM_PROBES_SQL),
        (traffic.running_distinct, traffic.RUNNING_DISTINCT_SQL),
    ],
    ids=["lateness", "error rate", "probes", "distinct so far"],
)
def test_order_dependent_queries_match_sql_across_partitions(
    spark, awkward_folder, at_scale, query, sql
):
    assert_matches_sql(query(spark, awkward_folder), awkward_folder, sql)


def test_minute_sketches_roll_up_to_longer_windows(spark, folder, at_scale):
    rows = [
        row[1:] for row in read_table_rows(folder, "user_stream") if None not in row
    ]
    events = [
        (ts.replace(second=0, microsecond=0, tzinfo=None), user) for ts, user in rows
    ]
    users_by_minute = brute_force.group_by_key(events)
    counts = Counter(m for m, _ in events)
    seen_users = set()
    estimates = sorted(traffic.distinct_users_rollup(spark, folder).collect())
    assert {row.minute_start: row.n_rows for row in estimates} == counts
    for row in estimates:
        seen_users |= users_by_minute[row.minute_start]
        exact = len(users_by_minute[row.minute_start]), len(seen_users)
        assert row[2:] == pytest.approx(exact, rel=0.05, abs=2)

    sketches = distinct.build_minute_sketches(load_table(spark, folder, "user_stream"))
    [total] = distinct.estimate_users_per_span(sketches, "1000 days").collect()
    assert total[1:] == (len(rows), pytest.approx(len(seen_users), rel=0.05))


@pytest.mark.parametrize("data", ["folder", "awkward_folder"])
def test_approx_users_per_city_within_tolerance(spark, request, data):
    path = request.getfixturevalue(data)
    sql = """
        SELECT city, count(*), count(DISTINCT user_id)
        FROM reviews JOIN businesses USING (business_id) WHERE user_id IS NOT NULL GROUP BY city
    """
    expected = {
        city: (n, pytest.approx(n_users, rel=0.05))
        for city, n, n_users in run_sql(path, sql)[1]
    }
    estimates = reviews.approx_users_by_city(spark, path).collect()
    assert {row.city: row[1:] for row in estimates} == expected


def test_approx_users_per_window_within_tolerance(spark, folder):
    expected = {
        end: (n_rows, pytest.approx(n_users, rel=0.05, abs=2))
        for _, end, n_users, n_rows in run_sql(folder, traffic.WINDOW_USERS_SQL)[1]
    }
    estimates = traffic.approx_window_users_stream(spark, folder).collect()
    assert {row.window_end: row[1:] for row in estimates} == expected
