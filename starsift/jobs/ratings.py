"""Jobs that train, apply and evaluate the rating model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.dimensions import require_unique
from starsift.operators.ratings import evaluate
from starsift.operators.ratings.ids import encode_ids, build_id_index
from starsift.operators.ratings.model import (
    ENTITY_KINDS,
    PAIR_KEY,
    fold_in_new_ids,
    fit_als,
    load_model,
)
from starsift.operators.ratings.predict import predict_ratings, count_requested_pairs
from starsift.operators.ratings.recommend import recommend
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.tasks import run_concurrently
from starsift.sources.files import find_single_path, validate_output_path
from starsift.sources.readers import (
    read_businesses,
    read_interactions,
    read_reviews,
    read_users,
)
from starsift.sources.writers import write_csv, write_json_report, write_table

# Glob patterns for the ratings, users and businesses inputs, as (table, text export) pairs.
INPUT_FILE_PATTERNS = (
    ("ratings.*", "*train.csv"),
    ("reviewers.*", "user.json"),
    ("businesses.*", "business.json"),
)


def predict_requests(
    spark: SparkSession, folder: str, requests: str, output: str
) -> DataFrame:
    """Write a predicted rating for every request as CSV; return one row per user-business pair."""
    validate_output_path(spark, output, requests)
    ratings, users, businesses = _read_folder(spark, folder, output)
    requests_df = read_interactions(spark, requests)
    predictions = materialize(
        predict_ratings(ratings, count_requested_pairs(requests_df), users, businesses)
    )
    write_csv(
        lookup(requests_df, predictions.select(*PAIR_KEY, "prediction"), PAIR_KEY),
        output,
    )
    return predictions


def report_accuracy(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the predictor's RMSE and error histogram on held-out ratings as JSON."""
    report = materialize(
        evaluate.holdout_accuracy(*_read_folder(spark, folder, output))
    )
    write_json_report(report, output)
    return report


def train_model(
    spark: SparkSession,
    ratings: str,
    output: str,
    rank: int = 2,
    max_iter: int = 15,
    reg: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Fit the ALS model and save it as a table keyed by the original ids."""
    validate_output_path(spark, output, ratings)
    return write_table(
        fit_als(_read_ratings(spark, ratings), rank, max_iter, reg, seed), output
    )


def extend_saved_model(
    spark: SparkSession, model: str, reviews: str, output: str, reg: float = 0.2
) -> DataFrame:
    """Fold new users and businesses from ``reviews`` into a model and save it, without retraining."""
    validate_output_path(spark, output, model, reviews)
    extended_model = fold_in_new_ids(
        load_model(spark, model), read_reviews(spark, reviews), reg
    )
    return write_table(extended_model, output)


def choose_model(
    spark: SparkSession,
    ratings: str,
    output: str,
    ranks: tuple[int, ...] = (2, 5),
    regs: tuple[float, ...] = (0.05, 0.2, 0.5),
) -> DataFrame:
    """Grid-search rank and regularization, and save the model with the lowest holdout error.

    Returns the results for all parameter combinations.
    """
    validate_output_path(spark, output, ratings)
    report, best_model = evaluate.grid_search_als(
        _read_ratings(spark, ratings), ranks, regs
    )
    write_table(best_model, output)
    return report


def store_recommendations(
    spark: SparkSession, ratings: str, output: str, k: int = 10
) -> DataFrame:
    """Fit the ALS model and write each user's top ``k`` unrated businesses."""
    validate_output_path(spark, output, ratings)
    ratings_df = _read_ratings(spark, ratings)
    return write_table(recommend(fit_als(ratings_df), ratings_df, k), output)


def encode_ratings(
    spark: SparkSession, ratings: str, requests: str, output: str
) -> DataFrame:
    """Write user and business id mappings, and the ratings and requests encoded with dense ids."""
    validate_output_path(spark, output, ratings, requests)
    tables = {
        "ratings": _read_ratings(spark, ratings),
        "requests": read_interactions(spark, requests),
    }

    def write_index(column: str) -> DataFrame:
        return write_table(
            build_id_index(list(tables.values()), column), f"{output}/{column}s"
        )

    def write_encoded(name: str) -> None:
        write_table(
            encode_ids(tables[name], dict(zip(PAIR_KEY, indexes))), f"{output}/{name}"
        )

    indexes = run_concurrently(
        spark, *[partial(write_index, column) for column in PAIR_KEY]
    )
    run_concurrently(spark, *[partial(write_encoded, name) for name in tables])
    tagged_indexes = [
        index.select(F.lit(kind).alias("kind"), "*")
        for kind, index in zip(ENTITY_KINDS, indexes)
    ]
    return reduce(DataFrame.union, tagged_indexes)


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_interactions(spark, path, with_rating=True)


def _read_folder(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, ...]:
    paths = [
        find_single_path(spark, folder, *patterns) for patterns in INPUT_FILE_PATTERNS
    ]
    validate_output_path(spark, output, *paths)
    readers = _read_ratings, read_users, read_businesses
    ratings, users, businesses = (
        read(spark, path) for read, path in zip(readers, paths)
    )
    run_concurrently(
        spark,
        partial(require_unique, users, "user_id"),
        partial(require_unique, businesses, "business_id"),
    )
    return ratings, users, businesses
