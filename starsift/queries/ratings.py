"""Queries that train, apply and evaluate the rating model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import ratings as jobs
from starsift.operators.clustering.kmeans import kmeans_assign
from starsift.operators.ratings import evaluate, predict
from starsift.operators.ratings.model import fit_als
from starsift.plans.checkpoints import new_checkpoint_path
from starsift.sources.readers import load_table, table_path
from starsift.streaming.feeds import backfill
from starsift.streaming.reviews import score_requests

NUM_TASTE_CLUSTERS = 10

_TRAINING_RATINGS = """(
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
)"""
_PRIOR_COLUMNS = """
    if(isfinite(average_stars), average_stars, 2.5) AS user_avg,
    if(isfinite(b.stars), b.stars, 2.5) AS business_avg,
    (user_avg + business_avg + 2.5) / 3 AS prediction
"""
_DIMENSION_JOINS = (
    "LEFT JOIN reviewers USING (user_id) LEFT JOIN businesses b USING (business_id)"
)

DENSE_IDS_SQL = """
    WITH pairs AS (
        SELECT user_id, business_id FROM ratings
        UNION ALL SELECT user_id, business_id FROM rating_requests
    ), ids AS (
        SELECT 'user' AS kind, user_id AS original_id FROM pairs
        UNION SELECT 'business', business_id FROM pairs
    )
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY original_id) - 1 AS dense_id
    FROM ids WHERE original_id IS NOT NULL
"""


def index_rating_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense integer IDs to all users and businesses in the ratings and requests."""
    ratings_path = table_path(folder, "ratings")
    requests_path = table_path(folder, "rating_requests")
    return jobs.encode_ratings(
        spark, ratings_path, requests_path, new_checkpoint_path(spark, "encoded")
    )


def fit_rating_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, and return its user and business latent factors."""
    return jobs.train_model(
        spark, table_path(folder, "ratings"), new_checkpoint_path(spark, "model")
    )


def extended_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then extend it with users and businesses found only in reviews."""
    model_path = new_checkpoint_path(spark, "model")
    output_path = new_checkpoint_path(spark, "extended")
    jobs.train_model(spark, table_path(folder, "ratings"), model_path)
    return jobs.extend_saved_model(
        spark, model_path, table_path(folder, "reviews"), output_path
    )


def predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for every requested user-business pair and write the results as CSV."""
    requests_path = table_path(folder, "rating_requests")
    return jobs.predict_requests(
        spark, folder, requests_path, new_checkpoint_path(spark, "predictions")
    )


COLD_START_SQL = f"""
    WITH pairs AS (
        SELECT user_id, business_id, count(*) AS n_requests,
            user_id NOT IN (SELECT user_id FROM {_TRAINING_RATINGS}) AS no_user,
            business_id NOT IN (SELECT business_id FROM {_TRAINING_RATINGS}) AS no_business
        FROM rating_requests WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id, business_id
    )
    SELECT user_id, business_id, n_requests,
        CASE WHEN NOT no_user THEN 'business' WHEN no_business THEN 'both'
            ELSE 'user' END AS reason,
        {_PRIOR_COLUMNS}
    FROM pairs {_DIMENSION_JOINS} WHERE no_user OR no_business
"""


def cold_start_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from published averages for requested pairs with an unseen user or business."""
    pairs_df = predict.count_requested_pairs(
        load_table(spark, folder, "rating_requests")
    )
    cold_start_df = predict.cold_start_pairs(
        pairs_df, load_table(spark, folder, "ratings")
    )
    return predict.cold_start_predictions(
        predict.attach_priors(cold_start_df, *_load_dimension_tables(spark, folder))
    )


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted ratings for the holdout set."""
    ratings_df = load_table(spark, folder, "ratings")
    return evaluate.holdout_predictions(
        ratings_df, *_load_dimension_tables(spark, folder)
    ).select(
        "user_id",
        "business_id",
        "stars",
        "cold",
        "user_avg",
        "business_avg",
        "prediction",
    )


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE and error histogram on the holdout set and write them as JSON."""
    return jobs.report_accuracy(spark, folder, new_checkpoint_path(spark, "accuracy"))


FALLBACK_ERROR_SQL = f"""
    WITH errors AS (
        SELECT city, {_PRIOR_COLUMNS}, prediction - r.stars AS error,
            least(floor(round(abs(error), 9)), 4) AS bin
        FROM {_TRAINING_RATINGS} r {_DIMENSION_JOINS}
    )
    SELECT city, count(*) AS n_ratings, sqrt(avg(error * error)) AS rmse,
        [{", ".join(f"count(*) FILTER (bin = {bin_index})" for bin_index in range(5))}] AS error_bins
    FROM errors GROUP BY city
"""


def fallback_error_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE and error histogram of the cold-start fallback for each city."""
    ratings_df = load_table(spark, folder, "ratings")
    return evaluate.fallback_errors(ratings_df, *_load_dimension_tables(spark, folder))


def rating_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and holdout error for six hyperparameter settings and save the best model."""
    return jobs.choose_model(
        spark, table_path(folder, "ratings"), new_checkpoint_path(spark, "model")
    )


def recommend_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the top ten unrated businesses for each user in the model."""
    output_path = new_checkpoint_path(spark, "recommendations")
    return jobs.store_recommendations(spark, table_path(folder, "ratings"), output_path)


def score_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then use it to score a stream of rating requests."""
    model_path = new_checkpoint_path(spark, "model")
    jobs.train_model(spark, table_path(folder, "ratings"), model_path)
    feed = backfill(spark, table_path(folder, "rating_requests"), "rating_requests")
    output_path = new_checkpoint_path(spark, "scores")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    return score_requests(spark, feed, model_path, output_path, checkpoint_path)


def business_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster businesses by their ALS latent factors, grouping those liked by similar users."""
    factors_df = fit_als(load_table(spark, folder, "ratings"))
    business_factors_df = factors_df.filter(F.col("kind") == "business").drop("kind")
    points_df = business_factors_df.toDF("business_id", "n_ratings", "features")
    clustered_df = kmeans_assign(points_df, NUM_TASTE_CLUSTERS)
    return clustered_df.withColumnRenamed("features", "factors")


def _load_dimension_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "reviewers"), load_table(
        spark, folder, "businesses"
    )
