"""Batch jobs over a recorded user stream."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sketches.distinct import (
    build_minute_sketches,
    estimate_cumulative_users,
)
from starsift.sources.files import validate_output_path
from starsift.sources.readers import read_table
from starsift.sources.writers import write_table


def store_user_sketches(spark: SparkSession, arrivals: str, output: str) -> DataFrame:
    """Write per-minute distinct-user sketches and return cumulative estimates from them."""
    validate_output_path(spark, output, arrivals)
    sketches = build_minute_sketches(read_table(spark, arrivals, "user_stream"))
    return estimate_cumulative_users(write_table(sketches, output))
