"""Test queries against independently computed results to catch changes to constants."""

from datetime import datetime, timedelta

import pytest

from starsift.queries import graph, itemsets, ratings, traffic
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows

BASE_TIME = datetime(2020, 1, 1, 12)


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def test_association_rules_require_min_support_of_eight(ask):
    baskets = ["ab"] * 8 + ["a"] * 2 + ["b"] * 12 + ["cd"] * 7 + ["e"] * 11
    rows = [
        (f"user{n}", business)
        for n, basket in enumerate(baskets)
        for business in basket
    ]
    assert_same_rows(
        ask(itemsets.business_rules, interactions=rows), [(["a"], "b", 8, 0.8, 1.6)]
    )


def test_modularity_of_two_cities_joined_by_one_edge(ask):
    """Each user pair shares its own seven businesses, except "af", one below the edge threshold."""
    cities = {
        edge: "North" if edge < "d" else "South"
        for edge in "ab ac af bc cd de df ef".split()
    }
    business_edges = [
        (f"{edge}{n}", edge) for edge in cities for n in range(7 - (edge == "af"))
    ]
    actual = ask(
        graph.home_city_modularity,
        interactions=[
            (user, business) for business, edge in business_edges for user in edge
        ],
        businesses=[
            (business, None, cities[edge], None) for business, edge in business_edges
        ],
    )
    assert_same_rows(
        actual, [(city, 3, 3, 7, 5 / 28, 5 / 14) for city in ("North", "South")]
    )


def test_trailing_zero_estimates_with_100_hashes(ask):
    rows = [
        (0, BASE_TIME, "a"),
        (1, timestamp_at(9), "é42"),
        (2, timestamp_at(10), ""),
        (3, timestamp_at(10), "a"),
    ]
    assert_same_rows(
        ask(traffic.trailing_zero_estimates, user_stream=rows).drop("ratio"),
        [
            (timestamp_at(10), 2, 10.2),
            (timestamp_at(20), 3, 11.19),
            (timestamp_at(30), 3, 11.19),
            (timestamp_at(40), 2, 7.66),
        ],
    )


def test_bloom_filter_bits_for_single_user(ask):
    actual = ask(traffic.filter_bits, user_stream=[(0, timestamp_at(10), "user")])
    assert_same_rows(
        actual, [(bit, timestamp_at(20)) for bit in (2226, 1187, 2081, 7407)]
    )


def test_reservoir_sample_after_200_events(ask):
    actual = ask(
        traffic.reservoir_snapshots, user_stream=[(n, None, str(n)) for n in range(250)]
    )
    assert_same_rows(
        actual,
        [(100, "0", "20", "40", "60", "80"), (200, "179", "110", "159", "60", "189")],
    )


def test_cold_start_blends_user_and_business_averages_with_scale_midpoint(ask):
    actual = ask(
        ratings.cold_start_predictions,
        rating_requests=[("u", "b")],
        reviewers=[("u", 3.5)],
        businesses=[("b", None, None, 4.5)],
    )
    assert_same_rows(actual, [("u", "b", 1, "both", 3.5, 4.5, 3.5)])
