"""Test HNSW nearest-neighbour search against a brute-force scan."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import neighbours, queries
from starsift.llm.hnsw import NO_NODE, Graph
from tests.helpers import assert_same_rows, create_df, read_table_rows
from tests.llm.corpora import CONFLICTING_COLUMNS

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbours(rows, query_ids, k):
    vectors = {vec_id: np.float32(v).astype(float) for vec_id, v in rows}
    expected = []
    for query_id in query_ids:
        candidate_ids = [
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        ]
        top_k = sorted(
            (-float(vectors[query_id] @ vectors[n]), n) for n in candidate_ids
        )[:k]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    return expected


def recall(actual, expected):
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def sample_vectors(distribution, n_vectors):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_vectors, 32))
    if distribution == "uneven lengths":
        return vectors * rng.lognormal(0, 1, size=(n_vectors, 1))
    if distribution == "clusters":
        vectors = (
            0.2 * vectors + rng.normal(size=(30, 32))[rng.integers(30, size=n_vectors)]
        )
    if distribution == "one dense spot":
        vectors[::3] = 1e-3 * vectors[::3] + 1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "clusters", "one dense spot"]
)
def test_graph_search_finds_nearest_neighbours(shape):
    vectors = sample_vectors(shape, 2_500)
    flat_neighbours = Graph.build(vectors, degree=16, beam=64).flat_neighbours()
    graph = Graph.from_flat(vectors, flat_neighbours, degree=16)
    assert [layer.shape for layer in graph.layers] == [(2_500, 32), (156, 16), (9, 16)]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbour_ids = row[row != NO_NODE].tolist()
            assert len({node, *neighbour_ids}) == len(neighbour_ids) + 1 and max(
                neighbour_ids
            ) < len(layer)
    expected = np.argsort(-vectors[::10] @ vectors.T)[:, :20]
    actual = graph.search(vectors[::10], beam=128)
    assert (
        np.mean([np.isin(top_k, nodes) for top_k, nodes in zip(expected, actual)])
        >= 0.95
    )


def test_merges_shard_and_block_results_and_measures_recall(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 25)
    rows = list(enumerate(sample_vectors("sphere", 1_500).tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDING_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, 4, shard_rows=500)
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    expected = exact_neighbours(rows, range(0, 1_500, 25), 5)
    shards = [row.ids for row in index_df.select("ids").collect()]
    assert len(shards) == 4 and sorted(sum(shards, [])) == list(range(1_500))
    assert_same_rows(
        neighbours.search_index(index_df, queries_df, k=5, beam=600), expected
    )
    narrow_beam_df = neighbours.search_index(index_df, queries_df, k=5, beam=1)
    measured_recall = neighbours.measure_recall(
        index_df, queries_df, narrow_beam_df, k=5
    )
    assert (
        measured_recall == pytest.approx(recall(narrow_beam_df.collect(), expected))
        and measured_recall < 1
    )


def test_probes_fewer_cells_for_clustered_than_uniform_vectors(spark, monkeypatch):
    probe_counts = []
    original_routed = neighbours._IndexSearch._routed

    def routed_spy(search, n_probes):
        probe_counts.append((routed_df := original_routed(search, n_probes)).count())
        return routed_df

    monkeypatch.setattr(neighbours._IndexSearch, "_routed", routed_spy)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 20)
    for distribution, n_vectors in (
        ("clusters", 1_000),
        ("clusters", 4_000),
        ("sphere", 1_000),
    ):
        rows = list(enumerate(sample_vectors(distribution, n_vectors).tolist()))
        embeddings_df = create_df(spark, rows, EMBEDDING_SCHEMA)
        index_df = neighbours.build_index(embeddings_df, shard_rows=150)
        actual = neighbours.search_index(
            index_df, embeddings_df.filter("vec_id % 20 = 0"), k=10
        ).collect()
        assert (
            recall(actual, exact_neighbours(rows, range(0, n_vectors, 20), 10)) >= 0.97
        )
    assert probe_counts[:2] == [50 * neighbours.MIN_PROBES, 200 * neighbours.MIN_PROBES]
    assert probe_counts[2] >= 50 * 7


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        (n, [3.0, 3.0] if n % 3 == 0 else rng.integers(1, 4, 2).tolist())
        for n in range(-9, 90)
    ]
    valid_rows += [(100, [1.0, 0.0, 0.0]), (101, [-1.0, 2.0, 0.0]), (102, [5.0])]
    invalid_vectors = [None, [], [0.0, -0.0], [9.0, None], [9.0, np.nan], [np.inf, 9.0]]
    embeddings_df = create_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 200),
            (None, [9.0, 9.0]),
        ],
        EMBEDDING_SCHEMA,
    )
    embeddings_df = embeddings_df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )
    result_df = neighbours.search_index(
        neighbours.build_index(embeddings_df, shard_rows=40), embeddings_df, k=4
    )
    assert_same_rows(result_df, exact_neighbours(valid_rows, dict(valid_rows), 4))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], EMBEDDING_SCHEMA)
    assert neighbours.search_index(neighbours.build_index(empty_df), empty_df).isEmpty()


def test_nearest_embeddings_query_meets_recall_target(spark, folder):
    rows = [row[:2] for row in read_table_rows(folder, "embeddings")]
    expected = exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, folder).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.99
