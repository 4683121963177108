"""Test clustering steps against brute force, and full runs for invariants and quality."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.jobs.clustering import choose_cluster_count, report_clusters, store_kmeans
from starsift.operators.clustering import assign, bfr, kmeans, reach
from starsift.operators.clustering.summaries import (
    summarise_clusters,
    combine_summaries,
)
from starsift.plans.checkpoints import materialize
from starsift.queries import clustering as queries
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    count_started_jobs,
    read_report_text,
    run_sql,
    read_table_rows,
)

POINT_SCHEMA = "point_id bigint, features array<double>"
MEMBER_SCHEMA = "cluster int, features array<double>"
CORNERS = [[0.0, 0.0], [2.0, 0.0], [0.0, 2.0], [2.0, 2.0]]


def load_valid_points(folder):
    return [
        (point_id, label, features)
        for point_id, label, features in read_table_rows(folder, "points")
        if features
        and len(features) == 10
        and None not in features
        and np.isfinite(features).all()
    ]


def build_cluster_summaries(spark, clusters):
    rows = [(label, point) for label, points in clusters.items() for point in points]
    return summarise_clusters(create_df(spark, rows, MEMBER_SCHEMA))


def generate_clustered_points():
    """Generate three large clusters, a small distant cluster, outliers and duplicates.

    One of the large clusters has zero variance in one dimension.
    """
    rng = np.random.default_rng(0)
    clusters = [rng.normal(centre, 1, size=(200, 3)) for centre in (0, 300, 600)]
    clusters[2][:, 0] = 600.1
    distant = rng.normal([0, 60, 0], 1, size=(6, 3))
    outliers = rng.uniform(20, 90, size=(12, 3))
    return list(
        enumerate(np.vstack([*clusters, distant, outliers, clusters[0][:5]]).tolist())
    )


def assert_good_kmeans(vectors, labels, k, slack):
    points, labels = np.array(vectors), np.unique(labels, return_inverse=True)[1]
    centroids = np.array(
        [points[labels == label].mean(0) for label in range(labels.max() + 1)]
    )
    distances = brute_force.squared_distances(points, centroids)
    squared_errors = distances[np.arange(len(points)), labels]
    assert len(centroids) <= k and (squared_errors <= distances.min(1)).mean() >= 0.95
    assert squared_errors.sum() <= slack * brute_force.best_kmeans_cost(points, k)
    return np.sqrt(squared_errors)


def assert_good_bfr(labels, points):
    assert labels.keys() == points.keys() and set(labels.values()) <= set(range(-1, 10))
    members = defaultdict(list)
    for point_id, label in labels.items():
        members[label].append(points[point_id])
    assert len(members.pop(-1, [])) <= 0.15 * len(points)
    squared_errors = np.concatenate(
        [np.square(m - np.mean(m, 0)).sum(1) for m in members.values()]
    )
    best_cost = brute_force.best_kmeans_cost(np.array([*points.values()]), 10)
    assert squared_errors.mean() <= 4 * best_cost / len(points)


@pytest.fixture(scope="module")
def points(folder):
    return {point_id: features for point_id, _, features in load_valid_points(folder)}


def test_assign_nearest_uses_strict_threshold_and_breaks_ties_by_lowest_id(spark):
    summaries = build_cluster_summaries(spark, {7: CORNERS, 4: CORNERS})
    assert summaries.filter("cluster = 4").first() == (
        4,
        4,
        [4, 4],
        [8, 8],
        [1, 1],
        [1, 1],
    )
    points_df = create_df(
        spark, enumerate([[2.0, 3.0], [3.0, 3.0], [4.0, 4.0]]), POINT_SCHEMA
    )
    actual = assign.assign_nearest(points_df, summaries).drop("features")
    assert_same_rows(actual, [(0, 4, math.sqrt(5)), (1, None, None), (2, None, None)])


def test_combined_partial_summaries_match_full_summary(spark):
    rng = np.random.default_rng(0)
    vectors = [[0.1, 1.7e9 + rng.normal(), rng.normal()] for _ in range(30)]
    first = build_cluster_summaries(spark, {0: vectors[:7]})
    rest = build_cluster_summaries(spark, {0: vectors[7:]})
    combined = combine_summaries(first.union(rest))
    [combined], [full] = (
        combined.collect(),
        build_cluster_summaries(spark, {0: vectors}).collect(),
    )
    assert np.allclose(combined[2:], full[2:], rtol=1e-6) and combined.n_points == 30
    assert (
        (combined.centroid[0], combined.sd[0])
        == (full.centroid[0], full.sd[0])
        == (0.1, 0.0)
    )


@pytest.mark.parametrize("page", [7, 2_000])
def test_assignment_and_merging_are_independent_of_page_size(spark, monkeypatch, page):
    monkeypatch.setattr(assign, "PAGE_CLUSTERS", page)
    rng = np.random.default_rng(3)
    clusters = {
        n * 2: rng.normal(rng.uniform(0, 11, 2), 1, (6, 2)).tolist() for n in range(14)
    }
    summaries = build_cluster_summaries(spark, clusters)
    threshold = 2 * math.sqrt(2)
    targets = brute_force.merged_clusters(clusters, threshold)
    moves = [(label, target) for label, target in targets.items() if label != target]
    assert len(moves) > 7
    assert_same_rows(
        assign.get_cluster_moves(assign.merge_compressed(summaries)), moves
    )

    query_points = list(enumerate(rng.uniform(0, 14, size=(40, 2)).tolist()))
    expected = []
    for point_id, point in query_points:
        distances = [
            (brute_force.mahalanobis_distance(point, m), c) for c, m in clusters.items()
        ]
        distance, label = min(distances)
        expected.append(
            (point_id, label, distance)
            if distance < threshold
            else (point_id, None, None)
        )
    actual = assign.assign_nearest(
        create_df(spark, query_points, POINT_SCHEMA), summaries
    )
    assert_same_rows(actual.drop("features"), expected)


def test_cells_preserve_merges_of_wide_degenerate_and_duplicate_clusters(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(reach, "CELL_CLUSTERS", 6)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(0)
    distributions = zip(
        rng.uniform(0, 60, (60, 2)).round(), rng.choice([0, 0.3, 1, 2], (60, 2))
    )
    members = [rng.normal(centre, sd, (5, 2)).tolist() for centre, sd in distributions]
    members += [[[70.0, 70.0]]] * 5 + [rng.normal([-20, 30], [8, 12], (5, 2)).tolist()]
    targets = brute_force.merged_clusters(dict(enumerate(members)), 2 * math.sqrt(2))
    moves = [(label, target) for label, target in targets.items() if label != target]
    merged = assign.merge_compressed(
        build_cluster_summaries(spark, dict(enumerate(members)))
    )
    assert len(moves) > 10
    assert_same_rows(assign.get_cluster_moves(merged), moves)


def test_cells_prune_candidate_pairs_for_50k_clusters(spark):
    rng, n = np.random.default_rng(1), 50_000
    means = rng.uniform(0, 300, (n, 4))
    sds = rng.uniform(0.5, 3, (n, 4))
    rows = zip(range(n), means.tolist(), sds.tolist())
    summaries = materialize(
        create_df(spark, rows, "cluster int, centroid array<double>, sd array<double>")
    )
    cells = reach.plan_cells(summaries)
    _, cell_ids, is_home = cells.touched(means, 4 * sds, np.arange(n))
    assert np.bincount(cell_ids[is_home])[cell_ids].sum() < n * n / 50
    nearest = dict(reach.find_nearest_clusters(summaries, cells, alpha=2).collect())
    for i in range(0, n, 100):
        offsets = means - means[i]
        distances = np.minimum(
            *(np.linalg.norm(offsets / sd, axis=1) for sd in (sds, sds[i]))
        )
        distances[i] = np.inf
        assert nearest.get(i) == (distances.argmin() if distances.min() < 4 else None)
    assert len(nearest) > n / 20


def test_merges_are_exact_with_large_coordinates(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(0, 14, (18, 2)) + [1.7e9, 0]
    clusters = {
        n: rng.normal(centre, 1, (6, 2)).tolist() for n, centre in enumerate(centres)
    }
    targets = brute_force.merged_clusters(clusters, 2 * math.sqrt(2))
    moves = [(label, target) for label, target in targets.items() if label != target]
    assert 5 < len(moves) < 17
    summaries = build_cluster_summaries(spark, clusters)
    assert_same_rows(
        assign.get_cluster_moves(assign.merge_compressed(summaries)), moves
    )
    assert_same_rows(
        assign.get_cluster_moves(assign.merge_page(summaries, 0, 2.0, absorb=False)),
        moves,
    )


def test_bfr_stores_member_stddev_and_is_independent_of_page_size(spark, monkeypatch):
    rows = [(n, [x, y + 1.7e9, z]) for n, (x, y, z) in generate_clustered_points()]
    clustering = bfr.bfr_cluster(
        create_df(spark, rows, POINT_SCHEMA), k=2, rounds=3, alpha=1.0
    )
    labels = dict(clustering.labels().collect())
    assert not assign.get_cluster_moves(clustering.clusters.read()).isEmpty()
    for summary in clustering.clusters.read().filter("cluster < 2").collect():
        members = np.array(
            [features for n, features in rows if labels[n] == summary.cluster]
        )
        assert summary.n_points == len(members)
        assert summary.sd == pytest.approx((members - members[0]).std(axis=0), rel=1e-5)
    monkeypatch.setattr(assign, "PAGE_CLUSTERS", 9)
    paged = bfr.bfr_cluster(
        create_df(spark, rows, POINT_SCHEMA), k=2, rounds=3, alpha=1.0
    )
    assert dict(paged.labels().collect()) == labels


@pytest.mark.parametrize("data", ["folder", "awkward_folder"])
def test_merge_side_clusters_matches_brute_force(spark, request, data):
    path = request.getfixturevalue(data)
    clusters = defaultdict(list)
    for _, label, features in load_valid_points(path):
        if label is not None and label >= 10:
            clusters[label].append(features)
    targets = brute_force.merged_clusters(clusters, 2 * math.sqrt(10))
    expected = []
    for label, target in targets.items():
        members = [
            x for other in clusters if targets[other] == target for x in clusters[other]
        ]
        expected.append((label, target, len(members), np.mean(members, 0).tolist()))
    assert_same_rows(queries.merge_side_clusters(spark, path), expected)


def test_chunks_are_balanced_random_and_independent_of_row_order(
    spark, folder, points, at_scale
):
    chunks = dict(queries.point_chunks(spark, folder).collect())
    size = len(points) // 5
    median = np.median(list(points))
    sizes = [size] * 4 + [len(points) - 4 * size]
    assert Counter(chunks.values()) == dict(enumerate(sizes, 1))
    low_id_counts = Counter(
        chunk for point_id, chunk in chunks.items() if point_id < median
    )
    assert all(0.4 < low_id_counts[chunk] / size < 0.6 for chunk in range(1, 6))
    reversed_df = create_df(spark, zip(sorted(points, reverse=True)), "point_id bigint")
    assert_same_rows(bfr.assign_chunks(reversed_df), chunks.items())
    assert {row.chunk for row in bfr.assign_chunks(reversed_df.limit(4)).collect()} == {
        5
    }


def test_kmeans_clusters(spark, folder, points):
    ids, labels, distances = zip(*queries.kmeans_clusters(spark, folder).collect())
    assert sorted(ids) == sorted(points)
    expected = assert_good_kmeans([points[n] for n in ids], labels, k=10, slack=4)
    assert distances == pytest.approx(expected)


def test_kmeans_outliers(spark, folder, points):
    rows = queries.kmeans_outliers(spark, folder).collect()
    sizes = Counter(row.cluster for row in rows)
    assert sorted(row.point_id for row in rows) == sorted(points)
    assert all(row[2:] == (sizes[row.cluster], sizes[row.cluster] == 1) for row in rows)
    assert_good_kmeans(
        [points[r.point_id] for r in rows], [r.cluster for r in rows], k=50, slack=3
    )


def test_kmeans_logs_dropped_points_and_non_convergence(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(kmeans, "MIN_SAVING", 0.0)
    vectors = np.random.default_rng(0).normal(size=(2_000, 2))
    lines = [f"{n},,{x},{y}" for n, (x, y) in enumerate(vectors)] + [
        "x,,1,2",
        "-1,,1",
        "-2,,1,nan",
    ]
    (tmp_path / "points.csv").write_text("\n".join(lines))
    assigned = store_kmeans(
        spark, f"{tmp_path}/points.csv", 5, f"{tmp_path}/out", max_passes=1
    )
    assert assigned.count() == 2_000
    assert "3 of 2003 points" in caplog.text and "stopped after 1 passes" in caplog.text


def entropy(values):
    probabilities = np.array(list(Counter(values).values())) / len(values)
    return -(probabilities * np.log(probabilities)).sum()


def test_cluster_count_scores_match_brute_force(spark, small_folder):
    _, labels, vectors = zip(*load_valid_points(small_folder))
    vectors = np.array(vectors)
    rows = sorted(queries.cluster_count_scores(spark, small_folder).collect())
    pairwise_distances, expected = brute_force.squared_distances(vectors, vectors), []
    for k in (5, 10, 20, 40):
        centres = [row.centre for row in rows if row.k == k]
        distances = brute_force.squared_distances(vectors, np.array(centres))
        assignments, cost = distances.argmin(axis=1), distances.min(axis=1).sum()
        assert_good_kmeans(vectors, assignments, k, slack=4)
        sizes, silhouettes = np.bincount(assignments), []
        for point_distances, cluster in zip(pairwise_distances, assignments):
            totals = np.bincount(assignments, point_distances)
            a = totals[cluster] / max(sizes[cluster] - 1, 1)
            b = np.delete(totals / sizes, cluster).min()
            silhouettes.append((b - a) / max(a, b) if sizes[cluster] > 1 else 0)
        pairs = [pair for pair in zip(assignments, labels) if pair[1] is not None]
        entropy_sum = sum(map(entropy, zip(*pairs)))
        scores = (
            float(cost),
            float(np.mean(silhouettes)),
            float(2 - 2 * entropy(pairs) / entropy_sum),
        )
        expected += [
            (k, n, centre, int(sizes[n]), *scores) for n, centre in enumerate(centres)
        ]
    best_k = max(expected, key=lambda row: row[5])[0]
    assert_same_rows(rows, [(*row, row[0] == best_k) for row in expected])


def test_identical_points_yield_one_cluster_with_zero_or_null_scores(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1,4,0.1\n2,4,0.1\n3,,0.1\n")
    choose_cluster_count(
        spark, f"{tmp_path}/points.csv", f"{tmp_path}/out", counts=(3, 2)
    )
    lines = ["k,cost,silhouette,nmi,is_best", "2,0.0,0.0,,true", "3,0.0,0.0,,false"]
    assert read_report_text(tmp_path / "out").splitlines() == lines


def test_retained_points_are_compressed_into_groups_of_two_or_more(
    spark, folder, points
):
    groups = dict(queries.compress_retained_points(spark, folder).collect())
    _, routes = run_sql(folder, queries.ROUTES_SQL)
    assert groups.keys() == {
        point_id for point_id, route, *_ in routes if route != "main"
    }
    assert (
        min(Counter(group for group in groups.values() if group is not None).values())
        >= 2
    )
    labels = [
        -1 - point_id if group is None else group for point_id, group in groups.items()
    ]
    assert_good_kmeans([points[point_id] for point_id in groups], labels, k=50, slack=4)


@pytest.mark.parametrize("query", [queries.bfr_clusters, queries.bfr_clusters_stream])
def test_bfr_assigns_most_points_to_compact_clusters(spark, folder, points, query):
    rows = query(spark, folder).collect()
    assert len(rows) == len(points)
    assert_good_bfr(dict(rows), points)


def test_bfr_spark_job_count_is_bounded(spark, folder):
    jobs_before = count_started_jobs(spark)
    queries.bfr_clusters(spark, folder)
    assert count_started_jobs(spark) - jobs_before <= 64


def test_every_point_is_in_exactly_one_set_after_each_chunk(spark, awkward_folder):
    stats = sorted(queries.bfr_round_stats(spark, awkward_folder).collect())
    n = len(load_valid_points(awkward_folder))
    assert [row.n_loaded for row in stats] == [
        n // 5 * round_no for round_no in range(1, 5)
    ] + [n]
    assert [row.main_points for row in stats] == sorted(
        row.main_points for row in stats
    )
    for row in stats:
        assert row.n_loaded == row.main_points + row.side_points + row.retained_points
        assert row.side_points >= 2 * row.side_clusters and row.retained_points <= 50


def test_interrupted_run_resumes_and_reports_ground_truth_clusters(
    spark, tmp_path, monkeypatch
):
    rows = generate_clustered_points()
    source = tmp_path / "points.csv"
    lines = [f"{n},,{','.join(map(str, x))}" for n, x in rows]
    source.write_text("\n".join([*lines, "9999,1,nan,0,0"]))
    kwargs = {
        "k": 3,
        "output": f"{tmp_path}/out",
        "rounds": 3,
        "state": f"{tmp_path}/state",
    }
    started_rounds = []
    original_add_round = bfr.ClusteringState.add_round

    def interrupt_once(self, chunk, version, absorb):
        started_rounds.append(version)
        if started_rounds == [0, 1]:
            raise InterruptedError
        original_add_round(self, chunk, version, absorb)

    monkeypatch.setattr(bfr.ClusteringState, "add_round", interrupt_once)
    with pytest.raises(InterruptedError):
        report_clusters(spark, str(source), **kwargs)
    with pytest.raises(ValueError, match="was built with"):
        report_clusters(spark, str(source), **kwargs, seed=1)
    labels = dict(report_clusters(spark, str(source), **kwargs).collect())
    assert started_rounds == [0, 1, 1, 2]

    labels_by_group = [
        [labels[n] for n in range(start, start + 200)] for start in (0, 200, 400)
    ]
    majorities = [Counter(group).most_common(1)[0] for group in labels_by_group]
    assert {label for label, _ in majorities} == {0, 1, 2} and min(
        n for _, n in majorities
    ) > 180
    assert Counter(labels[n] for n in range(606, 618))[-1] >= 6
    rounds, results = read_report_text(kwargs["output"]).split(
        "\n\nThe clustering results:\n"
    )
    assert re.fullmatch(
        r"The intermediate results:(\nRound [123]: \d+,\d+,\d+,\d+){3}", rounds
    )
    assert results.splitlines() == [f"{n},{labels[n]}" for n in range(len(rows))]
