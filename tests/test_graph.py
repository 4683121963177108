"""Test graph operators against brute force under every size-dependent execution strategy."""

import random
from itertools import combinations, compress

import numpy as np
import pytest

from starsift.jobs.graph import (
    report_betweenness,
    report_communities,
    report_large_communities,
)
from starsift.operators.graph import (
    betweenness,
    communities,
    components,
    cutting,
    division,
    frontier,
    schedule,
)
from starsift.operators.graph.bridges import assign_edge_ids, assign_blocks
from starsift.operators.graph.louvain import louvain
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import plan_lookup
from starsift.queries import graph as queries
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    count_started_jobs,
    read_report_text,
    run_sql,
)

EDGE_SCHEMA = "src string, dst string"
TWO_TRIANGLES = [tuple(edge) for edge in "ab ac bc cd de df ef".split()]
SQUARE = [tuple(edge) for edge in "ab bc cd ad".split()]


def random_graph(seed, n_vertices, n_edges, prefix="v"):
    vertices = [f"{prefix}{i}" for i in range(n_vertices)]
    return random.Random(seed).sample(list(combinations(sorted(vertices), 2)), n_edges)


def prefix_vertices(edges, prefix):
    return [(prefix + a, prefix + b) for a, b in edges]


def mixed_graph(seed):
    """Build a graph with components of varying size, including duplicates with tied scores."""
    duplicated = random_graph(seed, 9, 13)
    others = (
        random_graph(seed + 1, 22, 34)
        + prefix_vertices(SQUARE, "s")
        + TWO_TRIANGLES
        + [("y", "z")]
    )
    return prefix_vertices(duplicated, "p") + prefix_vertices(duplicated, "q") + others


def take_until_modularity_drop(rounds):
    result = []
    for step in rounds:
        result.append(step)
        if len(result) > 1 and result[-1][3] < result[-2][3]:
            break
    return result


def expected_trace_rows(rounds):
    return [
        (round_no, top_betweenness, len(removed), len(set(labels.values())), modularity)
        for round_no, (top_betweenness, removed, labels, modularity) in enumerate(
            rounds, 1
        )
    ]


def expected_best_communities(rounds):
    *_, labels, modularity = max(reversed(list(rounds)), key=lambda step: step[3])
    return [(node, label, modularity) for node, label in labels.items()]


def expected_path_rows(edges, roots=None):
    adjacency = brute_force.build_adjacency(edges)
    return [
        (root, node, depth, float(n_paths), parents)
        for root in roots or list(adjacency)
        for node, (depth, n_paths, parents) in brute_force.shortest_paths_from(
            adjacency, root
        ).items()
    ]


def flatten_to_rows(mapping):
    return [(*key, value) for key, value in mapping.items()]


def patch_edge_scores(monkeypatch, relative_errors):
    """Patch in-task scoring to reduce each edge's score by its first endpoint's relative error.

    ``relative_errors`` has one entry per vertex, in ascending id order.
    """
    original_block_scores = cutting.block_scores

    def perturb_block_scores(block, endpoints, weights):
        return original_block_scores(block, endpoints, weights) * (
            1 - np.array(relative_errors)[endpoints[0]]
        )

    monkeypatch.setattr(cutting, "block_scores", perturb_block_scores)


@pytest.fixture(scope="module")
def user_graph(folder):
    return [row[:2] for row in run_sql(folder, queries.EDGES_SQL)[1]]


@pytest.fixture(scope="module")
def user_rounds(user_graph):
    return list(brute_force.girvan_newman_rounds(user_graph))


@pytest.fixture(params=["packed", "roots shared out", "joins"])
def any_route(request, monkeypatch):
    if request.param == "roots shared out":
        monkeypatch.setattr(betweenness, "TASK_WORK", 100)
        monkeypatch.setattr(betweenness, "MIN_TASK_ROOTS", 2)
    if request.param == "joins":
        monkeypatch.setattr(betweenness, "MAX_TASK_EDGES", 8)
        monkeypatch.setattr(frontier, "WAVE_ROWS", 240)


def test_shortest_paths_and_betweenness_match_brute_force(spark, any_route):
    edges = random_graph(4, 14, 30) + prefix_vertices(SQUARE, "s") + TWO_TRIANGLES
    df = create_df(spark, edges, EDGE_SCHEMA)
    roots = ["v3", "v7", "c"]
    roots_df = create_df(spark, zip([*roots, "absent"]), "node string")
    paths = betweenness.shortest_path_counts(df, roots_df)
    assert_same_rows(paths, expected_path_rows(edges, roots))
    assert_same_rows(
        betweenness.edge_credits(df), flatten_to_rows(brute_force.credits(edges))
    )
    scores = flatten_to_rows(brute_force.betweenness(edges))
    assert_same_rows(betweenness.edge_betweenness(df), scores)
    assert_same_rows(
        betweenness.approx_edge_betweenness(df, n_roots=14).drop("n_roots"), scores
    )


@pytest.mark.parametrize("shape", ["hub", "chain of circles", "random"])
def test_approx_betweenness_is_accurate_and_deterministic(spark, shape):
    subgraphs = [random_graph(n, 12, 25, f"c{n:02}_") for n in range(50)]
    edges = [edge for subgraph in subgraphs for edge in subgraph]
    if shape == "hub":
        edges += [(node, "hub") for node in brute_force.build_adjacency(edges)]
    elif shape == "chain of circles":
        edges += [(a[0][0], b[0][1]) for a, b in zip(subgraphs, subgraphs[1:])]
    else:
        edges = random_graph(0, 600, 1500)
    df = create_df(spark, edges, EDGE_SCHEMA)
    exact = {row[:2]: row[2] for row in betweenness.edge_betweenness(df).collect()}
    estimate = {
        row[:2]: row[2] for row in betweenness.approx_edge_betweenness(df).collect()
    }
    assert estimate.keys() == exact.keys()
    assert sum(abs(estimate[edge] - exact[edge]) for edge in exact) <= 0.15 * sum(
        exact.values()
    )
    for edge in sorted(exact, key=exact.get)[-10:]:
        assert estimate[edge] == pytest.approx(exact[edge], rel=0.4)
    rerun = betweenness.approx_edge_betweenness(
        create_df(spark, edges[::-1], EDGE_SCHEMA)
    )
    assert_same_rows(rerun.drop("n_roots"), flatten_to_rows(estimate))


def test_root_sample_size_can_be_fixed_and_no_root_is_searched_twice(
    spark, monkeypatch
):
    searched_roots = []
    original_search = betweenness._search

    def search_spy(edges, roots, *args):
        searched_roots.extend(row.node for row in roots.collect())
        return original_search(edges, roots, *args)

    monkeypatch.setattr(betweenness, "_search", search_spy)
    df = create_df(spark, random_graph(0, 600, 1500), EDGE_SCHEMA)
    fixed_size = (
        betweenness.approx_edge_betweenness(df, n_roots=40, tolerance=None)
        .first()
        .n_roots
    )
    assert fixed_size == len(searched_roots) < 60
    searched_roots.clear()
    adaptive_size = betweenness.approx_edge_betweenness(df, n_roots=40).first().n_roots
    assert fixed_size < adaptive_size == len(searched_roots) == len(set(searched_roots))


def test_connected_components_span_small_blocks(spark, at_scale, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 25)
    path = [(f"p{n:03}", f"p{n + 1:03}") for n in range(150)]
    edges = path + [("hub", f"leaf{n}") for n in range(60)] + random_graph(2, 90, 70)
    random.Random(0).shuffle(edges)
    labels = brute_force.connected_components(edges, ["alone"])
    vertices = create_df(spark, zip(labels), "node string")
    actual = components.connected_components(
        create_df(spark, edges, EDGE_SCHEMA), vertices
    )
    assert_same_rows(actual, labels.items())


@pytest.mark.parametrize("seed", range(3))
def test_parallel_component_cuts_match_sequential_girvan_newman(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(schedule, "TASK_WORK", 2_000)
    edges = mixed_graph(seed)
    trace = communities.trace_girvan_newman(
        create_df(spark, edges, EDGE_SCHEMA), stop="global"
    )
    assert_same_rows(
        trace, expected_trace_rows(brute_force.girvan_newman_rounds(edges))
    )


def test_girvan_newman_resumes_when_tasks_pause_too_early(spark, monkeypatch):
    """The first cut detaches a leaf from a clique and lowers modularity; the run must continue."""
    monkeypatch.setattr(communities, "PATIENCE", 1)
    edges = random_graph(0, 11, 55) + [("leaf", "v0")] + TWO_TRIANGLES
    rounds = take_until_modularity_drop(brute_force.girvan_newman_rounds(edges))
    assert_same_rows(
        communities.trace_girvan_newman(create_df(spark, edges, EDGE_SCHEMA)),
        expected_trace_rows(rounds),
    )


@pytest.mark.parametrize("gap, n_removed", [(5e-10, [2, 12]), (2e-9, [1, 1, 6, 6])])
def test_scores_tie_across_components_within_tolerance(
    spark, monkeypatch, gap, n_removed
):
    patch_edge_scores(monkeypatch, [0] * 6 + [gap] * 6)
    df = create_df(
        spark, TWO_TRIANGLES + prefix_vertices(TWO_TRIANGLES, "x"), EDGE_SCHEMA
    )
    rounds = sorted(communities.trace_girvan_newman(df, "global").collect())
    assert [row.n_removed for row in rounds] == n_removed


def test_tie_tolerance_is_relative_to_global_max_score(spark, monkeypatch):
    """The last edge ties with the other edge in its component, but not with the first edge."""
    patch_edge_scores(monkeypatch, [0, 0, 0, 6e-10, 12e-10, 0])
    df = create_df(spark, map(tuple, ["ab", "bc", "de", "ef"]), EDGE_SCHEMA)
    rounds = sorted(communities.trace_girvan_newman(df, "global").collect())
    assert [(row.n_removed, round(row.top_betweenness)) for row in rounds] == [
        (3, 2),
        (1, 1),
    ]


def test_removing_non_bridge_edge_rescores_only_its_block(monkeypatch):
    scored_edge_counts = []
    original_block_scores = cutting.block_scores

    def block_scores_spy(block, *args):
        scored_edge_counts.append(len(block))
        return original_block_scores(block, *args)

    monkeypatch.setattr(cutting, "block_scores", block_scores_spy)
    edges = [*combinations(range(5), 2), *combinations(range(4, 10), 2), (9, 10)]
    cache = cutting._BetweennessCache(np.array(edges).T, 11)
    active = np.ones(len(edges), bool)
    for removed_indices in [], [0], [len(edges) - 1]:
        active[removed_indices] = False
        expected = brute_force.betweenness(list(compress(edges, active)))
        assert cache.update(active) == pytest.approx(
            [expected[e] for e in compress(edges, active)]
        )
    assert scored_edge_counts == [26, 9, 24]


def test_join_strategy_scores_blocks_without_traversing_attached_subgraphs(
    spark, at_scale
):
    """Two blocks share the vertex ``c``, and each has an attached tree that is not traversed."""
    block_edges = [*SQUARE, ("a", "c"), *combinations("cxyz", 2)]
    path_edges = [("b", "t00"), *((f"t{n:02}", f"t{n + 1:02}") for n in range(30))]
    edges = block_edges + path_edges + [(f"leaf{n}", "x") for n in range(9)]
    edges_with_ids = assign_edge_ids(
        create_df(spark, edges, EDGE_SCHEMA).selectExpr("*", "0 AS piece")
    )
    blocks = materialize(
        assign_blocks(edges_with_ids, "piece").filter("length(src || dst) = 2")
    )
    scored = blocks.join(frontier.block_scores(blocks), "edge_no").select(
        "src", "dst", "score"
    )
    expected = brute_force.betweenness(edges)
    assert_same_rows(scored, [(*edge, expected[edge]) for edge in block_edges])


@pytest.mark.parametrize("seed", range(2))
def test_parallel_block_cuts_match_sequential_girvan_newman(spark, monkeypatch, seed):
    """Subgraphs attach to a cycle through shared vertices and bridges; two are isomorphic."""
    monkeypatch.setattr(schedule, "MAX_PIECE_EDGES", 22)
    monkeypatch.setattr(schedule, "_MAX_OPEN_TABLES", 1)
    edges = [
        ("a0", "b0"),
        ("b0", "c0"),
        ("c0", "d0"),
        ("a0", "d0"),
        ("b1", "e0"),
        ("y", "z"),
    ]
    for prefix, subgraph_seed in zip(
        "abcde", [seed, seed + 5, seed, seed + 6, seed + 7]
    ):
        edges += random_graph(subgraph_seed, 7, 13, prefix)
    trace = communities.trace_girvan_newman(
        create_df(spark, edges, EDGE_SCHEMA), stop="global"
    )
    assert_same_rows(
        trace, expected_trace_rows(brute_force.girvan_newman_rounds(edges))
    )


def test_large_block_roots_are_split_across_tasks_with_few_jobs_per_cut(
    spark, monkeypatch
):
    monkeypatch.setattr(schedule, "MAX_PIECE_EDGES", 25)
    monkeypatch.setattr(division, "TASK_WORK", 500)
    calls, original_next_cut = [], division._next_cut

    def next_cut_spy(state, n_tasks, leaders):
        calls.append((count_started_jobs(spark), n_tasks))
        return original_next_cut(state, n_tasks, leaders)

    monkeypatch.setattr(division, "_next_cut", next_cut_spy)
    edges = mixed_graph(0) + random_graph(7, 16, 36, "w")
    trace = communities.trace_girvan_newman(
        create_df(spark, edges, EDGE_SCHEMA), stop="global"
    )
    assert_same_rows(
        trace, expected_trace_rows(brute_force.girvan_newman_rounds(edges))
    )
    job_counts, n_tasks = zip(*calls)
    assert len(calls) > 4 and np.median(np.diff(job_counts)) <= 4 and min(n_tasks) > 1


def test_single_large_component_is_split_before_task_assignment(spark, monkeypatch):
    subgraphs = [random_graph(n, 12, 30, f"c{n:02}_") for n in range(100)]
    edges = [edge for subgraph in subgraphs for edge in subgraph]
    edges += [
        (subgraphs[(n - 1) // 3][0][0], subgraphs[n][1][0]) for n in range(1, 100)
    ]
    max_sizes = []
    original_cut_in_tasks = schedule._cut_in_tasks

    def cut_in_tasks_spy(edges_df, *args, **kwargs):
        max_sizes.append(
            edges_df.groupBy("piece").count().selectExpr("max(count)").first()[0] or 0
        )
        return original_cut_in_tasks(edges_df, *args, **kwargs)

    monkeypatch.setattr(schedule, "_cut_in_tasks", cut_in_tasks_spy)
    split_trace = communities.trace_girvan_newman(
        create_df(spark, edges, EDGE_SCHEMA)
    ).collect()
    assert max(max_sizes) < len(edges) / 2
    monkeypatch.setattr(schedule, "MIN_SHARED_EDGES", len(edges))
    assert_same_rows(
        split_trace,
        communities.trace_girvan_newman(create_df(spark, edges, EDGE_SCHEMA)),
    )
    assert max(max_sizes) == len(edges)


@pytest.mark.parametrize(
    "stop, largest, in_task", [("global", 6, 8), ("first_drop", 2, 100)]
)
def test_components_too_large_for_one_task_are_cut_by_spark_jobs(
    spark, monkeypatch, stop, largest, in_task
):
    monkeypatch.setattr(schedule, "MAX_PIECE_EDGES", largest)
    monkeypatch.setattr(betweenness, "MAX_TASK_EDGES", in_task)
    monkeypatch.setattr(communities, "PATIENCE", 1)
    edges = (
        TWO_TRIANGLES
        + [("a", "f"), ("f", "g"), ("e", "g"), ("g", "h")]
        + prefix_vertices(SQUARE, "s")
    )
    rounds = list(brute_force.girvan_newman_rounds(edges))
    expected = expected_trace_rows(
        rounds if stop == "global" else take_until_modularity_drop(rounds)
    )
    assert_same_rows(
        communities.trace_girvan_newman(create_df(spark, edges, EDGE_SCHEMA), stop),
        expected,
    )


def test_girvan_newman_never_returns_uncut_graph(spark):
    members = communities.girvan_newman(create_df(spark, SQUARE, EDGE_SCHEMA))
    assert_same_rows(members, [(node, node, -0.25) for node in "abcd"])


def test_reports_for_two_bridged_triangles(spark, tmp_path):
    lines = [
        "user,business",
        *[f"{node},{a}{b}" for a, b in TWO_TRIANGLES for node in (a, b)],
    ]
    source = tmp_path / "rated.csv"
    output = str(tmp_path / "report")
    source.write_text("\n".join(lines))
    report_betweenness(spark, str(source), output, min_common=1)
    assert read_report_text(output).splitlines() == [
        "('c', 'd'), 9.0",
        *[f"('{a}', '{b}'), 4.0" for a, b in ["ac", "bc", "de", "df"]],
        *[f"('{a}', '{b}'), 1.0" for a, b in ["ab", "ef"]],
    ]
    actual = report_communities(spark, str(source), output, min_common=1)
    assert read_report_text(output) == "'a', 'b', 'c'\n'd', 'e', 'f'\n"
    assert actual.first().modularity == pytest.approx(5 / 14)

    assert report_communities(spark, str(source), output).isEmpty()
    assert read_report_text(output) == ""


@pytest.mark.parametrize("n_circles, n_bridges", [(4, 500), (30, 900)])
def test_louvain_reaches_planted_partition_modularity(spark, n_circles, n_bridges):
    edges = [
        edge for n in range(n_circles) for edge in random_graph(n, 40, 250, f"c{n:02}_")
    ]
    nodes = sorted(brute_force.build_adjacency(edges))
    rng = random.Random(0)
    noise_edges = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(n_bridges)}
    edges = sorted({*edges, *noise_edges, *((node, "hub") for node in nodes)})
    labels = dict(
        louvain(create_df(spark, edges, EDGE_SCHEMA))
        .select("node", "community")
        .collect()
    )
    planted_modularity = brute_force.modularity(
        edges, {node: node[:3] for node in labels}
    )
    assert brute_force.modularity(edges, labels) >= planted_modularity - 0.02
    assert labels == brute_force.connected_components(
        [(a, b) for a, b in edges if labels[a] == labels[b]], labels
    )


def test_louvain_iterates_over_edges_without_string_ids(spark, monkeypatch):
    edge_dtypes = set()

    def plan_lookup_spy(edges_df, *args):
        edge_dtypes.update(dtype for _, dtype in edges_df.dtypes)
        return plan_lookup(edges_df, *args)

    monkeypatch.setattr("starsift.operators.graph.louvain.plan_lookup", plan_lookup_spy)
    actual = louvain(create_df(spark, TWO_TRIANGLES, EDGE_SCHEMA))
    assert_same_rows(actual, [(n, 2 + (n in "cd"), "ad"[n >= "d"]) for n in "abcdef"])
    assert edge_dtypes and "string" not in edge_dtypes


def test_large_graph_report_for_two_bridged_triangles(spark, tmp_path):
    lines = [
        "user,business",
        *[f"{node},{a}{b}" for a, b in TWO_TRIANGLES for node in (a, b)],
    ]
    (tmp_path / "rated.csv").write_text("\n".join(lines))
    actual = report_large_communities(
        spark, f"{tmp_path}/rated.csv", f"{tmp_path}/out", min_common=1
    )
    assert read_report_text(tmp_path / "out") == "'a', 'b', 'c'\n'd', 'e', 'f'\n"
    assert_same_rows(
        actual, [(n, 2 + (n in "cd"), "ad"[n >= "d"], 3, 5 / 14) for n in "abcdef"]
    )


def test_user_graph_shortest_paths_and_betweenness(spark, folder, user_graph):
    assert_same_rows(
        queries.shortest_path_counts(spark, folder), expected_path_rows(user_graph)
    )
    credits = flatten_to_rows(brute_force.credits(user_graph))
    assert_same_rows(queries.edge_credits(spark, folder), credits)
    scores = flatten_to_rows(brute_force.betweenness(user_graph))
    assert_same_rows(queries.edge_betweenness(spark, folder), scores)
    assert_same_rows(queries.approx_edge_betweenness(spark, folder), scores)


def test_user_graph_first_cut(spark, folder, user_graph, user_rounds):
    _, removed, labels, _ = user_rounds[0]
    expected = [
        (a, b, (a, b) in removed, labels[a] != labels[b]) for a, b in user_graph
    ]
    assert_same_rows(queries.remove_top_edges(spark, folder), expected)


def test_user_graph_communities_at_first_modularity_peak(spark, folder, user_rounds):
    rounds = take_until_modularity_drop(user_rounds)
    assert_same_rows(
        queries.community_cut_trace(spark, folder), expected_trace_rows(rounds)
    )
    *_, labels, modularity = rounds[-2]
    groups = brute_force.group_by_key((label, node) for node, label in labels.items())
    ranked = sorted(
        map(sorted, groups.values()), key=lambda members: (len(members), members)
    )
    expected = [(m[0], m, len(m), rank, modularity) for rank, m in enumerate(ranked, 1)]
    assert_same_rows(queries.detect_communities(spark, folder), expected)


def test_user_graph_communities_at_max_modularity(spark, folder, user_rounds):
    members = expected_best_communities(user_rounds)
    labels = [label for _, label, _ in members]
    expected = [
        (node, label, labels.count(label), modularity)
        for node, label, modularity in members
    ]
    assert_same_rows(queries.best_modularity_communities(spark, folder), expected)


def test_user_graph_communities_per_component(spark, folder, user_graph):
    component_ids = brute_force.connected_components(user_graph)
    expected = []
    for component_id, edges in brute_force.group_by_key(
        (component_ids[edge[0]], edge) for edge in user_graph
    ).items():
        initial_level = brute_force.connected_components(edges), 0.0
        levels = [
            initial_level,
            *[step[2:] for step in brute_force.girvan_newman_rounds(edges)],
        ]
        labels, modularity = max(levels, key=lambda level: level[1])
        expected += [
            (node, component_id, label, modularity) for node, label in labels.items()
        ]
    assert_same_rows(queries.communities_per_component(spark, folder), expected)
