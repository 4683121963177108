"""Readers for Parquet tables, JSON Lines, CSV files and key streams.

Table-specific readers accept either the Parquet table or its text export, and detect the format
from the file contents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starsift.functions.numbers import parse_decimal, parse_integer
from starsift.functions.records import STRICT_JSON, parse_csv_fields, parse_json_object
from starsift.functions.sharing import with_optimizer_barrier
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import lookup
from starsift.sources import files
from starsift.sources.schemas import (
    BUSINESS_JSON_SCHEMA,
    REVIEW_JSON_SCHEMA,
    TABLE_SCHEMAS,
    USER_JSON_SCHEMA,
    project_fields,
)


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder}/{table_name}.parquet"


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Load a table by name from a data directory."""
    return read_table(spark, table_path(folder, table_name), table_name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the declared schema of ``table_name``."""
    return scan_table(spark.read, path, table_name)


def scan_table(
    reader: DataFrameReader | DataStreamReader, path: str, table_name: str
) -> DataFrame:
    """Read exactly the declared columns in schema order, regardless of partition layout."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return reader.schema(schema).parquet(str(path)).select(*schema.fieldNames())


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read flat JSON Lines records. A malformed line raises an error that includes its file path.

    Blank lines are skipped. Fields that are missing or cannot be cast to their declared type are
    null. The input is scanned once, and the declared fields are materialized for later passes.
    """
    line = F.col("value")
    field_names = StructType.fromDDL(schema).fieldNames()
    string_schema = ", ".join(f"`{name}` string" for name in (*field_names, "_corrupt"))
    record = F.from_json(
        line, string_schema, STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt"}
    )
    parsed = spark.read.text(str(path)).filter(line.rlike(r"\S"))
    parsed = parsed.select(
        line, "_metadata.file_path", with_optimizer_barrier(record).alias("record")
    )
    # from_json ignores text after the first object, so revalidate unless the first "}" ends the line.
    ends_at_first_brace = F.octet_length(
        F.substring_index(line, "}", 1)
    ) + 1 == F.octet_length(line)
    is_malformed = F.isnotnull("record._corrupt") | (
        ~ends_at_first_brace & F.isnull(parse_json_object(line, []))
    )
    error_detail = F.when(is_malformed, F.concat_ws(": ", "file_path", line)).alias(
        "_fault"
    )
    projected = project_fields(
        parsed.select("record.*", error_detail), f"{schema}, _fault string"
    )
    materialized, stats = measure(projected, n_malformed=F.count("_fault"))
    if stats["n_malformed"]:
        raise ValueError(
            f"Malformed JSON line in {materialized.agg(F.min('_fault')).first()[0]}"
        )
    return materialized.drop("_fault")


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from Parquet or JSON Lines, excluding the review text."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "reviews").drop("review_text")
    return read_json_lines(spark, path, REVIEW_JSON_SCHEMA).withColumnRenamed(
        "date", "review_date"
    )


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read businesses from Parquet or JSON Lines."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "businesses")
    return read_json_lines(spark, path, BUSINESS_JSON_SCHEMA).withColumnRenamed(
        "name", "business_name"
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read users and their published average ratings from Parquet or JSON Lines."""
    if files.is_parquet(spark, path):
        return read_table(spark, path, "reviewers")
    return read_json_lines(spark, path, USER_JSON_SCHEMA)


def read_interactions(
    spark: SparkSession, path: str, with_rating: bool = False
) -> DataFrame:
    """``user_id, business_id`` and optionally ``stars``, from a table or from headed CSV.

    CSV columns are taken by position and an empty id is null. Every line equal to the first line
    of its file is a header, so concatenated exports read correctly.
    """
    if files.is_parquet(spark, path):
        return read_table(spark, path, "ratings" if with_rating else "interactions")
    lines = spark.read.text(str(path)).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    # Hash each line to allow hash aggregation; aggregating the string would sort all lines.
    line_hash = F.xxhash64("value")
    headers = (
        lines.filter(F.col("file_block_start") == 0)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by(line_hash, "position").alias("header"))
    )
    rows = (
        lookup(lines, materialize(headers), "file_path")
        .filter((line_hash != F.col("header")) & (F.col("value") != ""))
        .select(
            with_optimizer_barrier(parse_csv_fields(F.col("value"))).alias("fields")
        )
    )
    columns = [
        F.nullif(F.get("fields", position), F.lit("")).alias(name)
        for position, name in enumerate(["user_id", "business_id"])
    ]
    if with_rating:
        columns.append(parse_decimal(F.trim(F.get("fields", 2))).alias("stars"))
    return rows.select(*columns)


def parse_point_columns(fields: Column) -> dict[str, Column]:
    """Parse CSV fields into ``point_id, label, features``; unparseable values become null."""
    return {
        "point_id": parse_integer(F.trim(F.get(fields, 0))),
        "label": parse_integer(F.trim(F.get(fields, 1)), "int"),
        "features": F.transform(
            F.slice(fields, 3, F.size(fields)),
            lambda field: parse_decimal(F.trim(field)),
        ),
    }


def read_points(
    spark: SparkSession, path: str, keep_unnamed: bool = False
) -> DataFrame:
    """Read points of any dimension from Parquet or headerless CSV ``id,label,x1,...,xd``.

    Lines with an unparseable id are dropped, or kept with a null id if ``keep_unnamed`` is set.
    """
    if files.is_parquet(spark, path):
        return read_table(spark, path, "points")
    lines = spark.read.text(str(path)).select(F.split("value", ",").alias("fields"))
    point = F.struct(
        *[
            column.alias(name)
            for name, column in parse_point_columns(F.col("fields")).items()
        ]
    )
    points = lines.select(with_optimizer_barrier(point).alias("point")).select(
        "point.*"
    )
    return points if keep_unnamed else points.filter(F.isnotnull("point_id"))


def read_key_stream(spark: SparkSession, source_format: str, **options) -> DataFrame:
    """Read a stream of raw user ids, one per record, as ``seq, ts, user_id``.

    Supports any source with a ``value`` column, such as ``text``, ``socket`` and ``kafka``. Records
    have no event time, so ``ts`` is the arrival time. ``seq`` is a unique struct that sorts in
    arrival order and is stable across replays. For text, it holds the file's modification time and
    path and the line's position. Streaming jobs convert it to a number in each micro-batch.
    """
    records = spark.readStream.format(source_format).options(**options).load()
    if source_format == "text":
        metadata_exprs = (
            "_metadata.file_modification_time AS timestamp",
            "_metadata.file_path",
        )
        records = _add_partition_row_index(
            records.selectExpr("value", *metadata_exprs, "_metadata.file_block_start")
        )
        order_columns = ["file_path", "file_block_start", "place"]
    elif "offset" in records.columns:
        order_columns = [
            name for name in ("topic", "partition", "offset") if name in records.columns
        ]
    else:
        records = _add_partition_row_index(
            records.withColumn("task", F.spark_partition_id())
        )
        order_columns = ["place", "task"]
    if "timestamp" not in records.columns:
        records = records.withColumn("timestamp", F.current_timestamp())
    return records.select(
        F.struct("timestamp", *order_columns).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("user_id"),
    )


def _add_partition_row_index(records: DataFrame) -> DataFrame:
    """Add ``place``, the row index within each partition; streaming has no built-in for this."""

    def append_row_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            yield batch.append_column(
                "place", pa.array(np.arange(offset, offset + len(batch)))
            )
            offset += len(batch)

    return records.mapInArrow(
        append_row_index, StructType([*records.schema]).add("place", "long")
    )
