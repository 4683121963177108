"""Queries that ingest raw data from a data directory and refresh its dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import loading as jobs
from starsift.plans.checkpoints import new_checkpoint_path
from starsift.sources.readers import table_path

POINT_DIMENSIONS = 10


def _build_parse_double_sql(string_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({string_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({string_expr} AS DOUBLE)) THEN try_cast({string_expr} AS DOUBLE) END"""


def _build_valid_records_sql(
    feed: str, string_fields: list[str], numeric_fields: list[str]
) -> str:
    select_exprs = [
        f"if(json_type(record, '$.{name}') = 'VARCHAR', record ->> '$.{name}', NULL) AS {name}"
        for name in string_fields
    ]
    select_exprs += [
        _build_parse_double_sql(f"(record ->> '$.{name}')") + f" AS {name}"
        for name in numeric_fields
    ]
    return f"""(
        SELECT * FROM (
            SELECT line_id, {", ".join(select_exprs)}
            FROM (SELECT *, if(json_valid(raw_line), raw_line, NULL) AS record FROM json_lines)
            WHERE feed = '{feed}'
        ) WHERE COLUMNS(*) IS NOT NULL
    )"""


PARSED_REVIEWS_SQL = rf"""
    SELECT line_id, if(review_id IS NULL, 'rejected', 'ok') AS status, review_id, user_id,
        business_id, stars, date AS review_date,
        CASE WHEN regexp_full_match(date, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(date AS TIMESTAMP) END AS reviewed_at
    FROM json_lines
    LEFT JOIN {_build_valid_records_sql("review", ["review_id", "user_id", "business_id", "date"], ["stars"])}
        USING (line_id)
    WHERE feed = 'review'
"""


def load_review_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw review JSON lines into typed columns, marking invalid lines as rejected."""
    return jobs.load_reviews(
        spark, table_path(folder, "json_lines"), new_checkpoint_path(spark, "reviews")
    )


USER_AVERAGES_SQL = f"""
    SELECT user_id, arg_max(average_stars, line_id) AS average_stars, max(line_id) AS line_id,
        count(*) AS n_lines
    FROM {_build_valid_records_sql("user", ["user_id"], ["average_stars"])} GROUP BY user_id
"""


def load_user_averages_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's published average rating from their latest valid JSON line."""
    output_path = new_checkpoint_path(spark, "averages")
    return jobs.load_user_averages(spark, table_path(folder, "json_lines"), output_path)


MERGED_BUSINESSES_SQL = f"""
    WITH latest AS (
        SELECT * FROM {_build_valid_records_sql("business", ["business_id", "city"], ["stars"])}
        QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
    )
    SELECT business_id, coalesce(l.city, b.city) AS city, coalesce(l.stars, b.stars) AS stars,
        CASE WHEN b.business_id IS NULL THEN 'inserted' WHEN l.line_id IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
    FROM businesses b FULL JOIN latest l USING (business_id)
"""


def merge_business_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business table after upserting the raw business JSON records."""
    lines_path = table_path(folder, "json_lines")
    businesses_path = table_path(folder, "businesses")
    return jobs.merge_businesses(
        spark, lines_path, businesses_path, new_checkpoint_path(spark, "businesses")
    )


REFRESHED_AVERAGES_SQL = """
    WITH fresh AS (
        SELECT user_id, avg(stars) AS mean, count(*) AS n FROM reviews
        WHERE user_id IS NOT NULL AND isfinite(stars) GROUP BY user_id
    )
    SELECT user_id, coalesce(mean, average_stars) AS average_stars, coalesce(n, 0) AS n_reviews,
        CASE WHEN known.user_id IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
    FROM reviewers known FULL JOIN fresh USING (user_id)
"""


def refresh_user_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user table after upserting average ratings recomputed from the reviews."""
    reviews_path = table_path(folder, "reviews")
    users_path = table_path(folder, "reviewers")
    return jobs.refresh_user_averages(
        spark, reviews_path, users_path, new_checkpoint_path(spark, "users")
    )


RAW_CITY_STARS_SQL = f"""
    SELECT city, avg(stars) AS stars, count(*) AS n_pairs
    FROM {_build_valid_records_sql("review", ["business_id"], ["stars"])} r
    JOIN {_build_valid_records_sql("business", ["business_id", "city"], [])} b USING (business_id)
    GROUP BY city
"""


def city_stars_from_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean star rating per city directly from raw review and business JSON lines."""
    output_path = new_checkpoint_path(spark, "cities")
    return jobs.city_stars_from_lines(
        spark, table_path(folder, "json_lines"), output_path
    )


PARSED_RATINGS_SQL = f"""
    WITH split AS (
        SELECT line_id,
            raw_line = arg_min(raw_line, line_id) OVER (PARTITION BY file_name) AS is_header,
            [
                if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS fields
        FROM rating_lines
    ), judged AS (
        SELECT line_id, fields, {_build_parse_double_sql("trim(fields[3], ' ')")} AS number,
            CASE WHEN is_header THEN 'header'
                WHEN fields[1] <> '' AND fields[2] <> '' AND number IS NOT NULL THEN 'ok'
                ELSE 'rejected' END AS status
        FROM split
    )
    SELECT line_id, status, if(status = 'ok', fields[1], NULL) AS user_id,
        if(status = 'ok', fields[2], NULL) AS business_id, if(status = 'ok', number, NULL) AS stars
    FROM judged
"""


def load_rating_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw rating CSV lines into typed columns, marking headers and rejected lines."""
    output_path = new_checkpoint_path(spark, "ratings")
    return jobs.load_ratings(spark, table_path(folder, "rating_lines"), output_path)


PARSED_POINTS_SQL = rf"""
    WITH typed AS (
        SELECT line_id, fields,
            try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS point_id,
            try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS INTEGER) AS label,
            [{_build_parse_double_sql("f")} FOR f IN fields[3:]] AS features
        FROM (
            SELECT *, [trim(f, ' ') FOR f IN string_split(raw_line, ',')] AS fields FROM point_lines
        )
    ), valid AS (
        SELECT * FROM typed
        WHERE len(features) = {POINT_DIMENSIONS} AND list_count(features) = {POINT_DIMENSIONS}
            AND point_id IS NOT NULL AND (label IS NOT NULL OR fields[2] = '')
    )
    SELECT line_id, if(point_id IS NULL, 'rejected', 'ok') AS status, point_id, label, features
    FROM point_lines LEFT JOIN valid USING (line_id)
"""


def load_point_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw point CSV lines into typed columns, marking invalid lines as rejected."""
    output_path = new_checkpoint_path(spark, "points")
    return jobs.load_points(
        spark, table_path(folder, "point_lines"), output_path, POINT_DIMENSIONS
    )
