"""Ingestion jobs that parse raw input into typed tables and maintain the dimension tables.

Raw input is a Parquet table with one ``raw_line`` per row. Load jobs write ``table`` and
``quarantine`` directories. Merge jobs maintain a versioned table, so an interrupted run cannot
leave a partial write.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import explore, ingest
from starsift.operators.dimensions import KEPT, upsert_dimension
from starsift.plans.checkpoints import materialize
from starsift.plans.tasks import run_concurrently
from starsift.sources.files import validate_output_path
from starsift.sources.readers import (
    read_businesses,
    read_reviews,
    read_table,
    read_users,
)
from starsift.sources.schemas import TABLE_SCHEMAS
from starsift.sources.versioned import UpsertTable
from starsift.sources.writers import write_csv, write_table


def load_reviews(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Parse raw JSON lines from the ``review`` feed; return every line with its status."""
    validate_output_path(spark, output, lines)
    raw = _read_feed_lines(spark, lines, "review")
    return _write_parse_results(raw, ingest.parse_review_lines(raw), output)


def load_ratings(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Parse raw lines from CSV rating files with headers; return every line with its status."""
    validate_output_path(spark, output, lines)
    raw = read_table(spark, lines, "rating_lines")
    return _write_parse_results(raw, ingest.parse_rating_lines(raw), output)


def load_points(spark: SparkSession, lines: str, output: str, width: int) -> DataFrame:
    """Parse raw CSV lines of points with ``width`` features; return every line with its status."""
    validate_output_path(spark, output, lines)
    raw = read_table(spark, lines, "point_lines")
    return _write_parse_results(raw, ingest.parse_point_lines(raw, width), output)


def load_user_averages(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load the JSON ``user`` feed into a lookup table, keeping the last valid record per user."""
    validate_output_path(spark, output, lines)
    raw = _read_feed_lines(spark, lines, "user")
    parsed = _materialize_parsed(
        ingest.parse_json_lines(raw, ["user_id"], ["average_stars"])
    )
    write_table(_get_rejected_rows(raw, parsed), f"{output}/quarantine")
    averages = ingest.deduplicate_by_last_line(
        ingest.select_accepted_rows(parsed), "user_id", ["average_stars"]
    )
    return write_table(averages, f"{output}/table")


def merge_businesses(
    spark: SparkSession, lines: str, businesses: str, output: str
) -> DataFrame:
    """Upsert the ``business`` feed into a versioned table initialized from ``businesses``."""
    validate_output_path(spark, output, lines, businesses)
    raw = _read_feed_lines(spark, lines, "business")
    parsed = _materialize_parsed(
        ingest.parse_json_lines(raw, ["business_id", "city"], ["stars"])
    )
    write_table(_get_rejected_rows(raw, parsed), f"{output}/quarantine")
    updates = ingest.deduplicate_by_last_line(
        ingest.select_accepted_rows(parsed), "business_id", ["city", "stars"]
    )
    table = UpsertTable(
        spark, f"{output}/table", TABLE_SCHEMAS["businesses"], keys=["business_id"]
    )
    merged = _upsert(table, read_businesses(spark, businesses), updates)
    return merged.select("business_id", "city", "stars", "outcome")


def refresh_user_averages(
    spark: SparkSession, reviews: str, users: str, output: str
) -> DataFrame:
    """Upsert each user's average review stars into a versioned table initialized from ``users``."""
    validate_output_path(spark, output, reviews, users)
    reviews_with_user = read_reviews(spark, reviews).filter(F.isnotnull("user_id"))
    updates = explore.average_by_group(reviews_with_user, "user_id", "stars").select(
        "user_id", F.col("mean").alias("average_stars"), F.col("n").alias("n_reviews")
    )
    table = UpsertTable(
        spark, f"{output}/table", TABLE_SCHEMAS["reviewers"], keys=["user_id"]
    )
    return _upsert(table, read_users(spark, users), updates).fillna(0, ["n_reviews"])


def city_stars_from_lines(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Parse raw JSON reviews and businesses, and write the average stars per city as CSV."""
    validate_output_path(spark, output, lines)
    review_lines = _read_feed_lines(spark, lines, "review")
    business_lines = _read_feed_lines(spark, lines, "business")
    reviews, businesses = run_concurrently(
        spark,
        partial(
            _materialize_parsed,
            ingest.parse_json_lines(review_lines, ["business_id"], ["stars"]),
        ),
        partial(
            _materialize_parsed,
            ingest.parse_json_lines(business_lines, ["business_id", "city"]),
        ),
    )
    rejected = _get_rejected_rows(review_lines, reviews).union(
        _get_rejected_rows(business_lines, businesses)
    )
    write_table(rejected, f"{output}/quarantine")
    averages = explore.city_averages(
        ingest.select_accepted_rows(reviews), ingest.select_accepted_rows(businesses)
    )
    cities = materialize(
        averages.select("city", "mean", "n").toDF("city", "stars", "n_pairs")
    )
    sort_order = [F.desc("stars"), F.asc_nulls_last("city")]
    write_csv(cities, f"{output}/cities", ["city", "stars"], sort_order)
    return cities


def _read_feed_lines(spark: SparkSession, lines: str, feed_name: str) -> DataFrame:
    return read_table(spark, lines, "json_lines").filter(F.col("feed") == feed_name)


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping ``raw_line`` only for rejected rows."""
    rejected_text = F.when(F.col("status") == ingest.REJECTED, F.col("raw_line"))
    return materialize(parsed.withColumn("raw_line", rejected_text))


def _get_rejected_rows(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == ingest.REJECTED).select(*raw.columns)


def _write_parse_results(raw: DataFrame, parsed: DataFrame, output: str) -> DataFrame:
    parsed = _materialize_parsed(parsed)
    results = parsed.drop(*[name for name in raw.columns if name != "line_id"])
    run_concurrently(
        raw.sparkSession,
        partial(write_table, ingest.select_accepted_rows(results), f"{output}/table"),
        partial(write_table, _get_rejected_rows(raw, parsed), f"{output}/quarantine"),
    )
    return results


def _upsert(table: UpsertTable, initial: DataFrame, updates: DataFrame) -> DataFrame:
    version = table.next_version()
    current = table.read(before=version) if version else initial
    merged = materialize(upsert_dimension(current, updates, *table.keys))
    table.write(merged.filter(F.col("outcome") != KEPT) if version else merged, version)
    return merged
