"""Test biconnected components, bridges and cut vertices against brute-force edge/vertex removal."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.jobs.graph import store_blocks
from starsift.operators.graph import bridges, tours
from starsift.operators.graph.articulation import decompose_into_blocks
from starsift.operators.graph.cutting import block_scores
from starsift.plans.joins import fits_broadcast
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, count_started_jobs
from tests.test_graph import (
    EDGE_SCHEMA,
    SQUARE,
    TWO_TRIANGLES,
    random_graph,
    prefix_vertices,
)

EDGE_STRATEGY = (
    st.sets(st.integers(0, 11), min_size=2, max_size=2).map(sorted).map(tuple)
)


@given(st.lists(EDGE_STRATEGY, min_size=1, max_size=18, unique=True))
def test_weighted_block_scores_match_edge_betweenness(edges):
    endpoints = np.array(edges).T
    block_ids, _, weights = decompose_into_blocks(*endpoints, np.ones(12, np.int64))
    labels = {row[:2]: row[2:4] for row in brute_force.biconnected_components(edges)}
    assert (
        len({*zip(block_ids, map(labels.get, edges))})
        == len({*block_ids})
        == len({*labels.values()})
    )
    expected = brute_force.betweenness(edges)
    assert block_scores(block_ids, endpoints, weights) == pytest.approx(
        [expected[edge] for edge in edges]
    )


@pytest.mark.parametrize("task_edges", [200_000, 5], ids=["tasks", "joins"])
def test_task_and_join_strategies_match_brute_force(
    spark, at_scale, monkeypatch, task_edges
):
    monkeypatch.setattr(bridges, "MAX_TASK_EDGES", task_edges)
    monkeypatch.setattr(bridges, "GROUP_EDGES", 50)
    monkeypatch.setattr(tours, "CELL_BITS", 2)
    hub_graph = [(f"b{n}", "hub") for n in range(12)] + [
        ("b0", "b1"),
        ("b2", "b3"),
        ("b3", "b4"),
    ]
    edges = (
        random_graph(1, 60, 72)
        + random_graph(2, 30, 36, "w")
        + hub_graph
        + TWO_TRIANGLES
    )
    edges += prefix_vertices(SQUARE, "s") + [("", "é")]
    result_df = bridges.biconnected_blocks(create_df(spark, edges, EDGE_SCHEMA))
    assert_same_rows(result_df, brute_force.biconnected_components(edges))


def test_job_count_is_bounded_for_long_cycle_with_long_tail(spark, monkeypatch):
    monkeypatch.setattr(bridges, "MAX_TASK_EDGES", 100)
    vertices = random.Random(0).sample(range(10**6), 6_000)
    path = [tuple(sorted(pair)) for pair in zip(vertices, vertices[1:])]
    cycle = [*path[:2_999], tuple(sorted([vertices[0], vertices[2_999]]))]
    tail = path[2_999:]
    jobs_before = count_started_jobs(spark)
    result_df = bridges.biconnected_blocks(
        create_df(spark, cycle + tail, "src bigint, dst bigint")
    )
    cut_vertices = set(vertices[2_999:-1])
    expected = [(*edge, *min(cycle), 3_000, 0) for edge in cycle]
    expected += [
        (*edge, *edge, 1, (3_000 + n) * (3_000 - n)) for n, edge in enumerate(tail)
    ]
    assert_same_rows(
        result_df,
        [(*row, row[0] in cut_vertices, row[1] in cut_vertices) for row in expected],
    )
    assert count_started_jobs(spark) - jobs_before < 300


def test_job_reads_csv_with_headers_and_overwrites_output(spark, tmp_path):
    lines = [f"{vertex},{a}{b},5" for a, b in TWO_TRIANGLES for vertex in (a, b)]
    source = tmp_path / "rated.csv"
    output = str(tmp_path / "blocks")
    source.write_text(
        "\n".join(["user,business,stars", *lines, "user,business,stars", *lines])
    )
    store_blocks(spark, str(source), output, min_common=1)
    assert_same_rows(
        spark.read.parquet(output), brute_force.biconnected_components(TWO_TRIANGLES)
    )
    assert store_blocks(spark, str(source), output).isEmpty()


def test_large_component_joins_use_lower_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(bridges, "MAX_TASK_EDGES", 1)
    rows_per_mb, broadcast_checks = 125_000, []

    def spanning_forest_spy(edges_df):
        broadcast_checks.append(
            fits_broadcast(edges_df.sparkSession.range(rows_per_mb))
        )
        return tours.spanning_forest(edges_df)

    monkeypatch.setattr(bridges, "spanning_forest", spanning_forest_spy)
    result_df = bridges.biconnected_blocks(create_df(spark, SQUARE, EDGE_SCHEMA))
    assert_same_rows(result_df, brute_force.biconnected_components(SQUARE))
    assert broadcast_checks == [False] and fits_broadcast(
        result_df.sparkSession.range(rows_per_mb)
    )
