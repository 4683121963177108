"""Declared schemas for the source tables and their JSON exports."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, "
        "review_date string, review_text string"
    ),
    "businesses": "business_id string, business_name string, city string, stars double",
    "reviewers": "user_id string, average_stars double",
    "ratings": "user_id string, business_id string, stars double",
    "rating_requests": "user_id string, business_id string",
    "interactions": "user_id string, business_id string",
    "points": "point_id bigint, label int, features array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "user_stream": "seq bigint, ts timestamp, user_id string",
    "json_lines": "line_id bigint, feed string, raw_line string",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "point_lines": "line_id bigint, raw_line string",
}

REVIEW_JSON_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, date string"
)
BUSINESS_JSON_SCHEMA = "business_id string, name string, city string, stars double"
USER_JSON_SCHEMA = "user_id string, average_stars double"


def project_fields(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the fields of a DDL schema; values that cannot be cast become null."""
    return df.select(
        *[df[f.name].try_cast(f.dataType) for f in StructType.fromDDL(schema)]
    )
