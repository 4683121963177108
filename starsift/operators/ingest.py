"""Parsers for raw input files. Each keeps every line and adds a ``status`` and typed columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import is_vector, parse_decimal
from starsift.functions.records import (
    parse_csv_fields,
    json_number,
    parse_json_object,
    json_string,
)
from starsift.functions.sharing import with_optimizer_barrier
from starsift.functions.times import parse_utc
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.sources.readers import parse_point_columns

OK, REJECTED, HEADER = "ok", "rejected", "header"


def parse_json_lines(
    lines: DataFrame, string_fields: Sequence[str], numeric_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``raw_line``, accepting only a single JSON object with all the given fields."""
    record = F.col("_record")
    typed_cols = {name: json_string(record[name]) for name in string_fields}
    typed_cols |= {name: json_number(record[name]) for name in numeric_fields}
    parse_expr = parse_json_object(F.col("raw_line"), list(typed_cols))
    parsed = lines.withColumn("_record", with_optimizer_barrier(parse_expr))
    return _with_parse_status(
        parsed.withColumns(typed_cols).drop("_record"),
        _all_not_null(typed_cols),
        typed_cols,
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse reviews from JSON lines. An invalid date only sets ``reviewed_at`` to null."""
    return (
        parse_json_lines(
            lines, ["review_id", "user_id", "business_id", "date"], ["stars"]
        )
        .withColumns(
            {"review_date": F.col("date"), "reviewed_at": parse_utc(F.col("date"))}
        )
        .drop("date")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV ratings by column position. Lines equal to their file's first line are headers."""
    headers = lines.groupBy("file_name").agg(
        F.min_by("raw_line", "line_id").alias("_header")
    )
    typed_cols = {
        "user_id": F.nullif(F.get("_fields", 0), F.lit("")),
        "business_id": F.nullif(F.get("_fields", 1), F.lit("")),
        "stars": parse_decimal(F.trim(F.get("_fields", 2))),
    }
    with_header = lookup(lines, materialize(headers), "file_name")
    with_fields = with_header.withColumn(
        "_fields", with_optimizer_barrier(parse_csv_fields(F.col("raw_line")))
    )
    is_header = F.col("raw_line") == F.col("_header")
    return (
        _with_parse_status(
            with_fields.withColumns(typed_cols),
            _all_not_null(typed_cols) & ~is_header,
            typed_cols,
        )
        .withColumn("status", F.when(is_header, HEADER).otherwise(F.col("status")))
        .drop("_fields", "_header")
    )


def parse_point_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse ``id,label,x1,...`` lines as points with ``width`` coordinates; labels may be empty."""
    require_at_least(1, width=width)
    typed_cols = parse_point_columns(F.col("_fields"))
    parsed = lines.withColumn("_fields", F.split("raw_line", ",")).withColumns(
        typed_cols
    )
    is_label_valid = F.col("label").isNotNull() | (F.trim(F.get("_fields", 1)) == "")
    is_valid = (
        F.col("point_id").isNotNull() & is_label_valid & is_vector("features", width)
    )
    return _with_parse_status(parsed, is_valid, typed_cols).drop("_fields")


def select_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows without the ``status`` and ``raw_line`` columns."""
    return parsed.filter(F.col("status") == OK).drop("status", "raw_line")


def deduplicate_by_last_line(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the values and ``line_id`` of the last line for each key, plus its line count."""
    return df.groupBy(key).agg(
        *[F.max_by(name, "line_id").alias(name) for name in value_cols],
        F.max("line_id").alias("line_id"),
        F.count("*").alias("n_lines"),
    )


def _all_not_null(col_names: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def _with_parse_status(
    parsed: DataFrame, is_valid: Column, col_names: Sequence[str]
) -> DataFrame:
    with_status = parsed.withColumn("status", F.when(is_valid, OK).otherwise(REJECTED))
    other_cols = [name for name in parsed.columns if name not in col_names]
    typed_cols = [
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in col_names
    ]
    return with_status.select(*other_cols, "status", *typed_cols)
