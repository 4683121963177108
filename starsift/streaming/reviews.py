"""Streaming jobs for reviews and rating requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.explore import city_averages
from starsift.operators.ratings.model import (
    MODEL_SCHEMA,
    PAIR_KEY,
    load_model,
    score_pairs,
)
from starsift.plans.checkpoints import materialize
from starsift.sources.readers import read_businesses
from starsift.sources.versioned import AppendTable, UpsertTable, VersionedTable
from starsift.streaming.feeds import SourceLike, run_foreach_batch, resolve_source


def track_city_stars(
    spark: SparkSession,
    source: SourceLike,
    businesses: str,
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Incrementally update each city's review count and average star rating."""
    cities = UpsertTable(
        spark, output, "city string, n_reviews bigint, stars_sum double", ["city"]
    )
    businesses_df = read_businesses(spark, businesses)

    def process_batch(reviews: DataFrame, version: int) -> None:
        batch_totals = city_averages(reviews, businesses_df).select(
            "city", "n", "total"
        )
        cities.accumulate(batch_totals.toDF(*cities.columns), version)

    stream = resolve_source(spark, source, "reviews")
    run_foreach_batch(
        stream, checkpoint, process_batch, stream.rows.select("business_id", "stars")
    )
    return cities.read().withColumn("stars", F.col("stars_sum") / F.col("n_reviews"))


def score_requests(
    spark: SparkSession, source: SourceLike, model: str, output: str, checkpoint: str
) -> DataFrame:
    """Score requested pairs with a saved model and write unscorable requests to a separate table.

    The first run copies the model into the checkpoint, so retraining never mixes two models.
    """
    request_schema = "user_id string, business_id string, n_requests bigint"
    scores = UpsertTable(
        spark, f"{output}/table", f"{request_schema}, model_score double", keys=PAIR_KEY
    )
    unscored = AppendTable(spark, f"{output}/unscored", request_schema)
    snapshot = VersionedTable(spark, f"{checkpoint}/model", MODEL_SCHEMA)
    factors = (
        snapshot.read()
        if snapshot.next_version()
        else snapshot.write(load_model(spark, model), 0)
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        pairs = batch_df.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_requests"))
        scored = materialize(score_pairs(factors, pairs, keep_cold=True))
        unscored.write(scored.filter(F.isnull("model_score")), version)
        scores.accumulate(
            scored.filter(F.isnotnull("model_score")), version, model_score=F.max
        )

    run_foreach_batch(
        resolve_source(spark, source, "rating_requests"), checkpoint, process_batch
    )
    return scores.read()
