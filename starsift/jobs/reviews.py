"""Reports and derived tables over reviews."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators import explore
from starsift.plans.checkpoints import materialize
from starsift.sources.files import validate_output_path, write_text_file
from starsift.sources.readers import read_businesses, read_reviews
from starsift.sources.writers import write_csv, write_json_report, write_table

log = logging.getLogger(__name__)


def summarise_reviews(
    spark: SparkSession, reviews: str, output: str, year: int = 2018, k: int = 10
) -> DataFrame:
    """Write a JSON report of review totals and the top users and businesses with their counts."""
    validate_output_path(spark, output, reviews)
    summary = explore.review_summary(read_reviews(spark, reviews), year, k)
    top_k_cols = {
        name: _to_variant_pairs(name)
        for name in summary.columns
        if name.startswith("top")
    }
    write_json_report(summary.withColumns(top_k_cols), output)
    return summary


def _to_variant_pairs(col_name: str) -> Column:
    return F.transform(
        col_name, lambda e: F.array(e["id"].cast("variant"), e["n"].cast("variant"))
    )


def rebalance_reviews(
    spark: SparkSession, reviews: str, output: str, n_partitions: int
) -> DataFrame:
    """Write a JSON report of partition sizes and top businesses before and after repartitioning."""
    require_at_least(1, n_partitions=n_partitions)
    validate_output_path(spark, output, reviews)
    layouts = materialize(
        explore.compare_partitioning(read_reviews(spark, reviews), n_partitions)
    )
    layout_stats = F.struct(*layouts.drop("layout").columns)
    report_cols = [
        F.first(F.when(F.col("layout") == name, layout_stats), ignorenulls=True).alias(
            name
        )
        for name in ("default", "customized")
    ]
    write_json_report(layouts.agg(*report_cols), output)
    return layouts


def rank_cities(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> DataFrame:
    """Write all cities as CSV, ranked by the average star rating of their businesses' reviews."""
    validate_output_path(spark, output, reviews, businesses)
    averages = explore.city_averages(
        read_reviews(spark, reviews), read_businesses(spark, businesses)
    )
    ranking = explore.rank_groups(averages, "city").select(
        "city", F.col("mean").alias("stars"), F.col("n").alias("n_reviews"), "place"
    )
    write_csv(ranking, output, ["city", "stars"], order_by=["place"])
    return ranking


def locate_reviews(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> DataFrame:
    """Write a narrow review table with city and year, and report the unmatched review count."""
    validate_output_path(spark, output, reviews, businesses)
    reviews_df = read_reviews(spark, reviews)
    enriched_df = explore.reviews_with_city(
        reviews_df, read_businesses(spark, businesses)
    )
    output_df = write_table(enriched_df, f"{output}/table")
    n_reviews = reviews_df.count()
    n_matched = output_df.count()
    log.info("%d of %d reviews found no business", n_reviews - n_matched, n_reviews)
    report = {"n_reviews": n_reviews, "n_unmatched": n_reviews - n_matched}
    write_text_file(spark, f"{output}/report.json", json.dumps(report))
    return output_df
