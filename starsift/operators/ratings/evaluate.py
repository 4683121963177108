"""Holdout evaluation and hyperparameter tuning for rating predictions."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ratings.model import (
    PAIR_KEY,
    fit_als,
    prepare_training,
    score_pairs,
    filter_valid_ratings,
)
from starsift.operators.ratings.predict import (
    attach_priors,
    cold_start_predictions,
    predict_ratings,
)
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.tasks import run_concurrently

N_ERROR_BINS = 5


def split_holdout(
    ratings: DataFrame, test_sixteenths: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train and test sets by pair hash, so duplicate pairs share a split."""
    valid_df = filter_valid_ratings(ratings)
    hash_digit = F.conv(
        F.substring(F.md5(F.concat_ws(":", *PAIR_KEY)), 1, 1), 16, 10
    ).cast("int")
    return valid_df.filter(hash_digit >= test_sixteenths), valid_df.filter(
        hash_digit < test_sixteenths
    )


def rmse(prediction: Column, label: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(prediction - label, 2)))


def error_histogram(prediction: Column, label: Column) -> Column:
    """Return an aggregate that counts absolute errors in [0,1), [1,2), [2,3), [3,4) and [4,inf)."""
    # Round so that floating-point noise cannot put an error of exactly one star in the lower bin.
    error = F.round(F.abs(prediction - label), 9)
    bins = [(error >= lower) & (error < lower + 1) for lower in range(N_ERROR_BINS - 1)]
    return F.array(
        *[F.count_if(in_bin) for in_bin in [*bins, error >= N_ERROR_BINS - 1]]
    )


def holdout_predictions(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return each test pair's mean actual ``stars`` and its prediction from the training set."""
    train, test = split_holdout(ratings)
    pairs = test.groupBy(*PAIR_KEY).agg(F.avg("stars").alias("stars"))
    return predict_ratings(train, pairs, users, businesses).drop("model_score")


def holdout_accuracy(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return one row of test metrics, including the baseline RMSE of the training mean."""
    train, test = split_holdout(ratings)
    train_mean = F.lit(train.agg(F.avg("stars")).first()[0]).cast("double")
    prediction = F.col("prediction")
    label = F.col("stars")
    return predict_ratings(train, test, users, businesses).agg(
        F.count("*").alias("n_test"),
        F.count_if("cold").alias("n_cold"),
        error_histogram(prediction, label).alias("error_bins"),
        rmse(prediction, label).alias("rmse"),
        rmse(train_mean, label).alias("baseline_rmse"),
    )


def fallback_errors(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute the RMSE and error histogram of cold-start predictions on actual ratings, by city."""
    valid_df = filter_valid_ratings(ratings)
    predictions = cold_start_predictions(attach_priors(valid_df, users, businesses))
    cities = businesses.select("business_id", "city")
    prediction = F.col("prediction")
    label = F.col("stars")
    return (
        lookup(predictions, cities, "business_id", "left", keys_like=valid_df)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_ratings"),
            rmse(prediction, label).alias("rmse"),
            error_histogram(prediction, label).alias("error_bins"),
        )
    )


def grid_search_als(
    ratings: DataFrame, ranks: Sequence[int], regs: Sequence[float]
) -> tuple[DataFrame, DataFrame]:
    """Grid-search rank and regularisation; return the metrics and the best model by test RMSE."""
    train, test = split_holdout(ratings)
    flagged = train.selectExpr("*", "false AS held_out").union(
        test.selectExpr("*", "true")
    )
    dataset = materialize(flagged)
    score = F.col("model_score")
    is_held_out = F.col("held_out")
    training_set = prepare_training(dataset.filter(~is_held_out))

    def fit_and_evaluate(rank: int, reg: float) -> tuple[DataFrame, DataFrame]:
        model = fit_als(training_set, rank=rank, reg=reg)
        metrics = score_pairs(model, dataset).agg(
            F.lit(rank).alias("n_factors"),
            F.lit(float(reg)).alias("reg"),
            F.count_if(is_held_out).alias("n_scored"),
            rmse(score, F.when(~is_held_out, F.col("stars"))).alias("train_rmse"),
            rmse(score, F.when(is_held_out, F.col("stars"))).alias("test_rmse"),
        )
        return model, materialize(metrics)

    param_grid = list(product(ranks, regs))
    trials = [partial(fit_and_evaluate, *params) for params in param_grid]
    models, metrics = zip(*run_concurrently(ratings.sparkSession, *trials))
    report = reduce(DataFrame.union, metrics)
    best = report.orderBy(F.asc_nulls_last("test_rmse"), "n_factors", "reg").first()
    is_best = (F.col("n_factors") == best.n_factors) & (F.col("reg") == best.reg)
    return (
        report.withColumn("is_best", is_best),
        models[param_grid.index((best.n_factors, best.reg))],
    )
