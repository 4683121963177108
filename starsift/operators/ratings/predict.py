"""Predict ratings as the mean of the model score and the published user and business averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite_or_null
from starsift.operators.ratings.model import (
    ENTITY_KINDS,
    PAIR_KEY,
    fit_als,
    score_pairs,
    filter_valid_ratings,
)
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.tasks import run_concurrently

# Default for a missing model score or average rating.
NEUTRAL_STARS = 2.5


def count_requested_pairs(requests: DataFrame) -> DataFrame:
    """Count requests per user-business pair, dropping rows with a null id."""
    return (
        requests.dropna(subset=PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_requests"))
    )


def attach_priors(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add ``user_avg`` and ``business_avg`` from lookup tables with one row per id."""
    prior_sources = {
        "user": (users, "average_stars"),
        "business": (businesses, "stars"),
    }
    joined = pairs
    for kind, (table, avg_col) in prior_sources.items():
        averages = table.select(
            f"{kind}_id", finite_or_null(avg_col).alias(f"{kind}_avg")
        )
        joined = lookup(joined, averages, f"{kind}_id", "left", keys_like=pairs)
    prior_cols = ["user_avg", "business_avg"]
    return joined.select(*pairs.columns, *prior_cols).fillna(NEUTRAL_STARS, prior_cols)


def blend_predictions(scored: DataFrame) -> DataFrame:
    """Add the unclamped ``prediction`` to rows with priors and a nullable ``model_score``."""
    return scored.withColumn(
        "prediction", _blend(F.coalesce("model_score", F.lit(NEUTRAL_STARS)))
    )


def cold_start_predictions(pairs: DataFrame, bias: float = NEUTRAL_STARS) -> DataFrame:
    """Add a ``prediction`` from the priors alone, with ``bias`` in place of a model score."""
    return pairs.withColumn("prediction", _blend(F.lit(bias)))


def _blend(score: Column) -> Column:
    return (F.col("user_avg") + F.col("business_avg") + score) / 3


def cold_start_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return pairs with an id that has no valid rating; ``reason`` is user, business or both."""
    flagged = pairs
    for kind in ENTITY_KINDS:
        trained_ids = (
            filter_valid_ratings(ratings)
            .groupBy(f"{kind}_id")
            .agg(F.lit(True).alias(kind))
        )
        flagged = lookup(flagged, trained_ids, f"{kind}_id", "left", keys_like=pairs)
    is_cold_user = F.isnull("user")
    is_cold_business = F.isnull("business")
    reason = (
        F.when(is_cold_user & is_cold_business, "both")
        .when(is_cold_user, "user")
        .otherwise("business")
    )
    return flagged.filter(is_cold_user | is_cold_business).select(
        *pairs.columns, reason.alias("reason")
    )


def predict_ratings(
    train: DataFrame,
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    **als_params,
) -> DataFrame:
    """Fit ALS, then add priors, ``cold``, ``model_score`` and ``prediction`` to all ``pairs``."""
    model, with_priors = run_concurrently(
        train.sparkSession,
        lambda: fit_als(train, **als_params),
        lambda: materialize(attach_priors(materialize(pairs), users, businesses)),
    )
    return blend_predictions(score_pairs(model, with_priors, keep_cold=True)).select(
        *pairs.columns,
        "user_avg",
        "business_avg",
        F.isnull("model_score").alias("cold"),
        "model_score",
        "prediction",
    )
