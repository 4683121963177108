"""Tests for the rating model: optimality conditions, holdout accuracy and brute-force top-k."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.jobs import ratings as jobs
from starsift.operators.ratings import evaluate, model, predict, recommend
from starsift.operators.ratings.ids import decode_ids, encode_ids, build_id_index
from starsift.plans import joins
from starsift.queries import ratings as queries
from starsift.sources.readers import load_table
from starsift.sources.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    read_report_text,
    measure_shuffle_bytes,
    read_table_rows,
)


def usable(rows):
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def is_held_out(user, business):
    return hashlib.md5(f"{user}:{business}".encode()).hexdigest()[0] in "012"


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def vectors(factors, kind):
    return {row.entity_id: np.array(row.factors) for row in factors if row.kind == kind}


def assert_user_factors_optimal(factors, ratings, tolerance):
    users = vectors(factors, "user")
    businesses = vectors(factors, "business")
    by_user = defaultdict(list)
    for user, business, stars in ratings:
        by_user[user].append((businesses[business], stars))
    assert users.keys() == by_user.keys()
    for user, observations in by_user.items():
        x, y = map(np.array, zip(*observations))
        solution = np.linalg.solve(x.T @ x + 0.2 * len(y) * np.eye(2), x.T @ y)
        assert users[user] == pytest.approx(solution, abs=tolerance)


def assert_top_k_recommendations(actual, users, businesses, rated_pairs, k):
    by_user = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.place):
        assert (row.user_id, row.business_id) not in rated_pairs
        assert row.score == pytest.approx(
            users[row.user_id] @ businesses[row.business_id]
        )
        by_user[row.user_id].append(row)
    for user, user_vector in users.items():
        scores = [
            user_vector @ b
            for name, b in businesses.items()
            if (user, name) not in rated_pairs
        ]
        assert [row.score for row in by_user[user]] == pytest.approx(
            sorted(scores, reverse=True)[:k]
        )
        assert [row.place for row in by_user[user]] == list(
            range(1, len(by_user[user]) + 1)
        )
        assert len({row.business_id for row in by_user[user]}) == len(by_user[user])


@pytest.fixture(scope="module")
def ratings(folder):
    return usable(read_table_rows(folder, "ratings"))


@pytest.fixture(scope="module")
def factors(spark, folder):
    return queries.fit_rating_factors(spark, folder).collect()


@pytest.fixture
def text_folder(tmp_path):
    (tmp_path / "train.csv").write_text(
        "who,what,stars\nu1,b1,5\nu1,b2,3\nu2,b1,4\nu2,b2,n/a\n"
    )
    (tmp_path / "user.json").write_text('{"user_id": "u3", "average_stars": 3.5}\n')
    (tmp_path / "businesses.json").write_text('{"business_id": "b1", "stars": 4.5}\n')
    (tmp_path / "wanted.csv").write_text(
        "user_id, business_id\nu3,b1\nu3,b1\nu2,b2\n,b1\n"
    )
    return tmp_path


def test_factors_solve_regularised_least_squares(factors, ratings):
    assert_user_factors_optimal(factors, ratings, tolerance=0.01)
    counts = Counter(
        key for u, b, _ in ratings for key in [("user", u), ("business", b)]
    )
    assert {(row.kind, row.entity_id): row.n_ratings for row in factors} == counts


@pytest.mark.parametrize("hot", model.ENTITY_KINDS)
def test_user_factors_are_optimal_under_extreme_key_skew(spark, folder, hot):
    columns = [
        "'hot'" if kind == hot else "'once' || id" for kind in model.ENTITY_KINDS
    ]
    skewed_df = spark.range(510_000).selectExpr(*columns, "4.0D + id % 2")
    ratings_df = model.filter_valid_ratings(
        load_table(spark, folder, "ratings").union(skewed_df)
    )
    fitted = model.fit_als(ratings_df).toArrow().to_pandas()
    rows = ratings_df.toArrow().to_pandas()
    u, b = (
        np.stack(
            fitted[fitted.kind == kind]
            .set_index("entity_id")
            .factors[rows[f"{kind}_id"]]
        )
        for kind in model.ENTITY_KINDS
    )
    stars = rows.stars.to_numpy()
    user_idx = rows.user_id.factorize()[0]
    gram = np.zeros((user_idx.max() + 1, 2, 2))
    rhs = np.zeros((user_idx.max() + 1, 2, 1))
    np.add.at(gram, user_idx, b[:, :, None] * b[:, None, :] + 0.2 * np.eye(2))
    np.add.at(rhs, user_idx, (b * stars[:, None])[:, :, None])
    assert np.abs(np.linalg.solve(gram, rhs)[user_idx, :, 0] - u).max() < 0.01
    assert root_mean_square((u * b).sum(axis=1) - stars) < stars.std()


def test_salted_joins_produce_same_model(spark, small_folder, request):
    ratings_df = load_table(spark, small_folder, "ratings")
    expected = model.fit_als(ratings_df, rank=3, max_iter=2).collect()
    request.getfixturevalue("at_scale")
    assert_same_rows(model.fit_als(ratings_df, rank=3, max_iter=2), expected)


@pytest.mark.parametrize("hot_key_rows", [10**9, 100])
def test_fit_als_does_not_shuffle_bucketed_ratings(
    spark, small_folder, at_scale, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    monkeypatch.setattr(model, "RATINGS_PER_TASK", 100)
    skewed_df = spark.range(2_000).selectExpr("'once' || id", "'hot'", "4.0D")
    training = model.prepare_training(
        load_table(spark, small_folder, "ratings").union(skewed_df)
    )
    plans, materialize = [], model.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(model, "materialize", materialize_spy)
    assert model.fit_als(training, max_iter=3).sparkSession is spark
    scans = [
        line for plan in plans for line in plan.splitlines() if "Bucketed: true" in line
    ]
    assert len(scans) >= 5
    assert not re.search(
        r"Exchange.*\n(.*(Filter|Project|ToRow).*\n)*.*Bucketed", "".join(plans)
    )
    hot_df = training.buckets["business"].rows.where("business_id = 'hot'")
    assert (hot_df.select(F.input_file_name()).distinct().count() > 1) == (
        hot_key_rows == 100
    )
    assert not spark.catalog.listTables()


def generate_ratings(spark, n_rows):
    """Generate about 20 ratings per user and per business, with long string IDs."""
    id_exprs = (
        f"md5(string(pmod(hash(id, {side}), {n_rows // 20})))" for side in range(2)
    )
    return (
        spark.range(n_rows)
        .selectExpr(*id_exprs, "1D + id % 5")
        .toDF(*model.PAIR_KEY, "stars")
    )


@pytest.mark.parametrize("rank", [2, 5])
def test_als_half_iteration_shuffles_less_than_one_vector_per_rating(
    spark, monkeypatch, rank
):
    monkeypatch.setattr(model, "RATINGS_PER_TASK", 6_000)
    training = model.prepare_training(generate_ratings(spark, 20_000))
    shuffle_bytes, materialize = [], model.materialize

    def materialize_spy(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(model, "materialize", materialize_spy)
    model.fit_als(training, rank=rank, max_iter=2)
    assert 0 < sum(shuffle_bytes) < 4 * 20_000 * 8 * rank


@pytest.mark.parametrize("max_iter", [1, 3])
def test_splitting_hot_keys_across_buckets_produces_same_model(
    spark, monkeypatch, max_iter
):
    rows = generate_ratings(spark, 600).collect()
    rows += [("hot", b, 5.0) for _, b, _ in rows[:300]] + [
        (u, "hot", 2.0) for u, *_ in rows[:300]
    ]
    ratings_df = create_df(spark, rows, TABLE_SCHEMAS["ratings"])
    expected = model.fit_als(ratings_df, rank=3, max_iter=max_iter).collect()
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(model, "RATINGS_PER_TASK", 300)
    assert_same_rows(model.fit_als(ratings_df, rank=3, max_iter=max_iter), expected)


def test_fold_in_solves_new_ids_and_preserves_trained_factors(spark, folder, factors):
    trained = {kind: vectors(factors, kind) for kind in model.ENTITY_KINDS}
    by_new_id = defaultdict(list)
    for u, b, stars in usable(row[1:4] for row in read_table_rows(folder, "reviews")):
        if u not in trained["user"] and b in trained["business"]:
            by_new_id["user", u].append((trained["business"][b], stars))
        if u in trained["user"] and b not in trained["business"]:
            by_new_id["business", b].append((trained["user"][u], stars))
    expected = [(*row[:2], False, *row[2:]) for row in factors]
    for key, observations in by_new_id.items():
        x, y = map(np.array, zip(*observations))
        solution = np.linalg.solve(x.T @ x + 0.2 * len(y) * np.eye(2), x.T @ y)
        expected.append((*key, True, len(y), solution.tolist()))
    assert {kind for kind, _ in by_new_id} == set(model.ENTITY_KINDS)
    assert_same_rows(queries.extended_rating_model(spark, folder), expected)


def test_predicts_each_requested_pair_once(spark, folder, ratings, factors):
    users = vectors(factors, "user")
    businesses = vectors(factors, "business")
    user_avg = dict(read_table_rows(folder, "reviewers"))
    business_avg = {row[0]: row[3] for row in read_table_rows(folder, "businesses")}
    requests = Counter(
        row for row in read_table_rows(folder, "rating_requests") if None not in row
    )
    expected, scores = [], {}
    for (u, b), n in requests.items():
        priors = [user_avg.get(u) or 2.5, business_avg.get(b) or 2.5]
        if u in users and b in businesses:
            scores[u, b] = float(users[u] @ businesses[b])
        prediction = (sum(priors) + scores.get((u, b), 2.5)) / 3
        expected.append(
            (u, b, n, *priors, (u, b) not in scores, scores.get((u, b)), prediction)
        )
    assert_same_rows(queries.predict_requests(spark, folder), expected)
    streamed = queries.score_requests_stream(spark, folder)
    assert_same_rows(
        streamed, [(*pair, requests[pair], score) for pair, score in scores.items()]
    )

    mean = np.mean([stars for *_, stars in ratings])
    scored = [(scores[u, b], stars) for u, b, stars in ratings if (u, b) in scores]
    assert root_mean_square(s - t for s, t in scored) < root_mean_square(
        mean - t for _, t in scored
    )


def test_holdout_predictions_beat_training_mean_baseline(spark, folder, ratings):
    holdout = [row for row in ratings if is_held_out(*row[:2])]
    mean = np.mean([row[2] for row in ratings if not is_held_out(*row[:2])])
    predictions = {
        row[:2]: row for row in queries.holdout_predictions(spark, folder).collect()
    }
    assert predictions.keys() == {row[:2] for row in holdout}

    errors = [predictions[u, b].prediction - stars for u, b, stars in holdout]
    bins = Counter(min(int(round(abs(error), 9)), 4) for error in errors)
    n_cold = sum(predictions[row[:2]].cold for row in holdout)
    rmse = root_mean_square(errors)
    baseline = root_mean_square(mean - row[2] for row in holdout)
    expected = [(len(holdout), n_cold, [bins[i] for i in range(5)], rmse, baseline)]
    assert_same_rows(queries.holdout_accuracy(spark, folder), expected)
    assert rmse < baseline


def test_holdout_ratings_do_not_leak_into_training(spark, small_folder):
    rows = usable(read_table_rows(small_folder, "ratings"))
    perturbed_rows = [
        (u, b, 1.0 if is_held_out(u, b) else stars) for u, b, stars in rows
    ]
    tables = [
        load_table(spark, small_folder, name) for name in ("reviewers", "businesses")
    ]
    original_predictions, perturbed_predictions = (
        evaluate.holdout_predictions(
            create_df(spark, data, TABLE_SCHEMAS["ratings"]), *tables
        ).drop("stars")
        for data in (rows, perturbed_rows)
    )
    assert_same_rows(original_predictions, perturbed_predictions)


def test_grid_search_saves_model_with_lowest_holdout_rmse(
    spark, folder, ratings, tmp_path
):
    trials = jobs.choose_model(
        spark, f"{folder}/ratings.parquet", str(tmp_path)
    ).collect()
    by_params = {(trial.n_factors, trial.reg): trial for trial in trials}
    [best] = [trial for trial in trials if trial.is_best]
    assert len(by_params) == 6 and best.test_rmse == min(
        trial.test_rmse for trial in trials
    )
    stars_std = np.std([stars for *_, stars in ratings])
    assert by_params[5, 0.2].train_rmse < by_params[2, 0.2].train_rmse < stars_std

    saved_factors = model.load_model(spark, str(tmp_path)).collect()
    users = vectors(saved_factors, "user")
    businesses = vectors(saved_factors, "business")
    errors = [
        users[u] @ businesses[b] - stars
        for u, b, stars in ratings
        if is_held_out(u, b) and u in users and b in businesses
    ]
    assert (best.n_scored, best.test_rmse) == (
        len(errors),
        pytest.approx(root_mean_square(errors)),
    )


def test_recommends_top_k_unrated_businesses(spark, folder, ratings, factors):
    actual = queries.recommend_businesses(spark, folder).collect()
    rated_pairs = {row[:2] for row in ratings}
    assert_top_k_recommendations(
        actual, vectors(factors, "user"), vectors(factors, "business"), rated_pairs, 10
    )


def test_top_k_is_exact_with_wide_cones_and_few_unrated_businesses(spark, monkeypatch):
    monkeypatch.setattr(recommend, "N_CONES", 4)
    rng = np.random.default_rng(1)
    users = {f"u{n}": rng.normal(size=3) for n in range(40)} | {"flat": np.zeros(3)}
    businesses = {f"b{n}": rng.normal(size=3) for n in range(150)}
    businesses |= {f"twin{n}": np.ones(3) for n in range(20)}
    rated_pairs = {("u0", name) for name in businesses} | {
        ("u1", name) for name in list(businesses)[2:]
    }
    rated_pairs |= {
        (user, name) for user in users for name in businesses if rng.random() < 0.1
    }
    rows = [
        (kind, name, 1, list(vector))
        for kind, entities in [("user", users), ("business", businesses)]
        for name, vector in entities.items()
    ]
    history = create_df(
        spark, [(*pair, 3.0) for pair in rated_pairs] * 2, TABLE_SCHEMAS["ratings"]
    )
    actual = recommend.recommend(
        create_df(spark, rows, model.MODEL_SCHEMA), history, k=3
    ).collect()
    assert_top_k_recommendations(actual, users, businesses, rated_pairs, 3)


def test_businesses_with_identical_factors_are_not_all_scored_per_user(spark):
    """Scoring all tied businesses would produce two billion rows; user 0 has rated the first 100."""
    business_ids = spark.range(1_000_000, 1_100_000)
    tied_businesses = business_ids.selectExpr(
        "'business'", "string(id)", "1L", "array(2D, 1D)"
    )
    users = spark.range(20_000).selectExpr(
        "'user'", "string(id)", "1L", "array(1D, id / 2e4)"
    )
    history = [("0", str(1_000_000 + offset), 5.0) for offset in range(100)]
    factors = tied_businesses.union(users).toDF(
        "kind", "entity_id", "n_ratings", "factors"
    )
    actual = recommend.recommend(
        factors, create_df(spark, history, TABLE_SCHEMAS["ratings"]), k=2
    )
    assert actual.count() == 40_000
    first_unrated = zip(["1000100", "1000101"])
    assert_same_rows(actual.where("user_id = '0'").select("business_id"), first_unrated)


def test_candidates_outside_top_k_are_not_shuffled(spark, configure, monkeypatch):
    """A 100x longer shortlist produces the same recommendations with a similar shuffle size."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(recommend, "N_CONES", 1)
    shuffle_bytes = []
    materialize = recommend.materialize

    def materialize_spy(df):
        if "place" in df.columns:
            shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(recommend, "materialize", materialize_spy)
    users = [("user", f"u{n}", 1, [1 + n / 7, 0.0]) for n in range(2_000)]
    businesses = [("business", f"b{n}", 1, [1 / (1 + n), 0.0]) for n in range(400)]
    factors = create_df(spark, users + businesses, model.MODEL_SCHEMA)
    history = create_df(
        spark,
        [(f"u{n}", "b0", 5.0) for n in range(1, 2_000, 2)],
        TABLE_SCHEMAS["ratings"],
    )
    for shortlist_factor in (3, 300):
        monkeypatch.setattr(recommend, "SHORTLIST_FACTOR", shortlist_factor)
        actual = recommend.recommend(factors, history, k=1).select(*model.PAIR_KEY)
        assert_same_rows(actual, [(f"u{n}", f"b{n % 2}") for n in range(2_000)])
    assert len(shuffle_bytes) == 2 and shuffle_bytes[1] < 2 * shuffle_bytes[0]


def test_taste_clusters_assign_businesses_to_nearest_centroid(spark, folder, factors):
    rows = queries.business_taste_clusters(spark, folder).collect()
    assert sorted(row.business_id for row in rows) == sorted(
        vectors(factors, "business")
    )
    points = np.array([r.factors for r in rows])
    labels = np.array([r.cluster for r in rows])
    centroids = np.array([points[labels == label].mean(0) for label in range(10)])
    assert (
        brute_force.squared_distances(points, centroids).argmin(1) == labels
    ).mean() >= 0.95


def test_dense_id_encoding_round_trip(spark, awkward_folder, at_scale):
    ratings_df = load_table(spark, awkward_folder, "ratings")
    indexes = {
        column: build_id_index([ratings_df], column) for column in model.PAIR_KEY
    }
    assert_same_rows(decode_ids(encode_ids(ratings_df, indexes), indexes), ratings_df)


def test_blending_and_error_metrics(spark):
    schema = "user_avg double, business_avg double, model_score double"
    blended = predict.blend_predictions(
        create_df(spark, [(3.5, 4.5, 4.0), (3.5, 4.5, None)], schema)
    )
    assert [row.prediction for row in blended.collect()] == [4.0, 3.5]
    errors = create_df(spark, zip([0.0, 1.0, -2.0, 4.0]), "x double")
    metric_args = (F.col("x"), F.lit(0))
    metrics = errors.agg(
        evaluate.error_histogram(*metric_args), evaluate.rmse(*metric_args)
    )
    assert_same_rows(metrics, [([1, 1, 1, 0, 1], math.sqrt(5.25))])


def test_prediction_from_text_files_writes_one_line_per_request(spark, text_folder):
    output = text_folder / "out"
    jobs.predict_requests(
        spark, str(text_folder), str(text_folder / "wanted.csv"), str(output)
    )
    header, *lines = read_report_text(output).splitlines()
    assert header == "user_id,business_id,prediction"
    assert (
        sorted(lines)[0].startswith("u2,b2,") and sorted(lines)[1:] == ["u3,b1,3.5"] * 2
    )


def test_rejects_duplicate_keys_in_user_averages(spark, text_folder):
    (text_folder / "user.json").write_text(
        '{"user_id": "u3", "average_stars": 3.5}\n' * 2
    )
    with pytest.raises(ValueError, match="user_id 'u3' has 2 rows"):
        jobs.report_accuracy(spark, str(text_folder), str(text_folder / "out"))


def test_accuracy_report_has_null_rmse_for_empty_input(spark, empty_folder, tmp_path):
    jobs.report_accuracy(spark, empty_folder, str(tmp_path))
    assert json.loads(read_report_text(tmp_path)) == {
        "n_test": 0,
        "n_cold": 0,
        "error_bins": [0] * 5,
        "rmse": None,
        "baseline_rmse": None,
    }
