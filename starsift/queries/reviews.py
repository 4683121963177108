"""Counts, rankings and data quality checks over reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import reviews as jobs
from starsift.operators import dimensions, explore
from starsift.plans.checkpoints import new_checkpoint_path
from starsift.sources.readers import load_table, table_path
from starsift.streaming.feeds import backfill
from starsift.streaming.reviews import track_city_stars

NUM_PARTITIONS = 8

_YEAR_TEXT = "split_part(split_part(review_date, ' ', 1), '-', 1)"
_YEAR = f"CASE WHEN regexp_full_match({_YEAR_TEXT}, '[0-9]{{4}}') THEN {_YEAR_TEXT}::INTEGER END"
_TOP_BY_REVIEW_COUNT_TEMPLATE = """
    SELECT {key}, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {key})::INTEGER AS place
    FROM reviews WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY place <= 10
"""

REVIEW_COUNT_SQL = "SELECT count(*) AS n_reviews FROM reviews"


def count_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Count all reviews."""
    return explore.count_reviews(load_table(spark, folder, "reviews"))


REVIEWS_OF_2018_SQL = (
    f"SELECT count(*) AS n_reviews FROM reviews WHERE {_YEAR_TEXT} = '2018'"
)


def count_reviews_of_2018(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews dated 2018."""
    return explore.count_in_year(load_table(spark, folder, "reviews"), year=2018)


USER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS n_distinct FROM reviews"


def count_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users who wrote a review."""
    return explore.count_distinct_keys(load_table(spark, folder, "reviews"), "user_id")


TOP_USERS_SQL = _TOP_BY_REVIEW_COUNT_TEMPLATE.format(key="user_id")


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 users by review count."""
    return explore.top_k_by_count(load_table(spark, folder, "reviews"), "user_id")


TOP_BUSINESSES_SQL = _TOP_BY_REVIEW_COUNT_TEMPLATE.format(key="business_id")


def top_businesses_rebalanced(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 businesses by review count, after repartitioning the reviews evenly."""
    reviews = load_table(spark, folder, "reviews")
    return explore.repartitioned_top_k(reviews, NUM_PARTITIONS, "business_id")


REVIEW_SUMMARY_SQL = f"""
    SELECT count(*) AS n_review,
        count(*) FILTER ({_YEAR_TEXT} = '2018') AS n_review_2018,
        count(DISTINCT user_id) AS n_user,
        (SELECT coalesce(list({{'id': user_id, 'n': n}} ORDER BY place), [])
         FROM ({TOP_USERS_SQL})) AS top10_user,
        count(DISTINCT business_id) AS n_business,
        (SELECT coalesce(list({{'id': business_id, 'n': n}} ORDER BY place), [])
         FROM ({TOP_BUSINESSES_SQL})) AS top10_business
    FROM reviews
"""


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review totals and top-10 lists, and write them as JSON."""
    output_path = new_checkpoint_path(spark, "summary")
    return jobs.summarise_reviews(spark, table_path(folder, "reviews"), output_path)


def review_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Report partition sizes and top businesses before and after repartitioning; write as JSON."""
    output_path = new_checkpoint_path(spark, "layouts")
    return jobs.rebalance_reviews(
        spark, table_path(folder, "reviews"), output_path, NUM_PARTITIONS
    )


REVIEWS_PER_YEAR_SQL = f"""
    SELECT {_YEAR} AS review_year, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
        count(DISTINCT business_id) AS n_businesses,
        avg(stars) FILTER (isfinite(stars)) AS mean_stars
    FROM reviews GROUP BY 1
"""


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review, user and business counts and mean stars by year."""
    return explore.reviews_per_year(load_table(spark, folder, "reviews"))


CITY_TOTALS_SQL = """
    SELECT city, count(*) AS n_reviews, sum(r.stars) AS stars_sum, sum(r.stars) / count(*) AS stars
    FROM reviews r JOIN businesses USING (business_id) WHERE isfinite(r.stars) GROUP BY city
"""


def city_stars_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review counts and mean stars by city, updating them in each micro-batch."""
    source = backfill(spark, table_path(folder, "reviews"), "reviews")
    output_path = new_checkpoint_path(spark, "cities")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    return track_city_stars(
        spark, source, table_path(folder, "businesses"), output_path, checkpoint_path
    )


CITY_RANKING_SQL = f"""
    SELECT city, stars, n_reviews, row_number() OVER (ORDER BY stars DESC, city NULLS LAST) AS place
    FROM ({CITY_TOTALS_SQL})
"""


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cities by mean review stars and write the ranking as CSV."""
    return jobs.rank_cities(
        spark, *_get_input_paths(folder), new_checkpoint_path(spark, "cities")
    )


TOP_CITIES_SQL = f"""
    SELECT place::INTEGER AS place, city, stars FROM ({CITY_RANKING_SQL}) WHERE place <= 10
"""


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 cities by mean review stars."""
    top_cities_df = explore.top_groups(
        explore.city_averages(*_load_reviews_and_businesses(spark, folder)), "city"
    )
    return top_cities_df.select("place", "city", F.col("mean").alias("stars"))


TOP_BUSINESSES_BY_CITY_SQL = """
    SELECT business_id, business_name, city,
        row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, business_id)::INTEGER AS place,
        count(*) AS n_reviews, avg(r.stars) FILTER (isfinite(r.stars)) AS mean_stars
    FROM reviews r JOIN businesses USING (business_id)
    GROUP BY business_id, business_name, city QUALIFY place <= 10
"""


def top_businesses_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 businesses in each city by review count."""
    return explore.top_businesses_by_city(*_load_reviews_and_businesses(spark, folder))


REVIEWS_WITH_CITY_SQL = f"""
    SELECT review_id, user_id, business_id, r.stars, {_YEAR} AS review_year, city,
        b.stars AS business_stars
    FROM reviews r JOIN businesses b USING (business_id)
"""


def reviews_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich reviews with their city and year, and return the written table."""
    return jobs.locate_reviews(
        spark, *_get_input_paths(folder), new_checkpoint_path(spark, "located")
    )


def approx_users_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who reviewed each city's businesses."""
    return explore.approx_users_by_city(*_load_reviews_and_businesses(spark, folder))


MISSING_KEYS_SQL = """
    WITH facts AS (
        SELECT 'reviews' AS source_table, user_id, business_id FROM reviews
        UNION ALL SELECT 'ratings', user_id, business_id FROM ratings
        UNION ALL SELECT 'rating_requests', user_id, business_id FROM rating_requests
    )
    SELECT source_table, 'user' AS kind, user_id AS missing_id, count(*) AS n_rows
    FROM facts ANTI JOIN reviewers USING (user_id) GROUP BY ALL
    UNION ALL
    SELECT source_table, 'business', business_id, count(*)
    FROM facts ANTI JOIN businesses USING (business_id) GROUP BY ALL
"""


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in reviews, ratings and requests with no matching user or business row."""
    fact_table_names = "reviews", "ratings", "rating_requests"
    return dimensions.find_missing_keys(
        {name: load_table(spark, folder, name) for name in fact_table_names},
        load_table(spark, folder, "reviewers"),
        load_table(spark, folder, "businesses"),
    )


def _get_input_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "reviews"), table_path(folder, "businesses")


def _load_reviews_and_businesses(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "reviews"), load_table(spark, folder, "businesses")
