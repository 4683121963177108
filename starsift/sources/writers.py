"""Writers for tables, CSV and JSON. Batch writers overwrite the output of earlier runs.

Each output is a directory of part files. For sorted output, file name order matches row order.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starsift.sources import files

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column] = ("*",),
    order_by: Sequence[str | Column] = (),
) -> None:
    """Write CSV with a header, preserving commas, quotes and surrounding whitespace."""
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.select(*columns).write.mode("overwrite").csv(
        str(path), **_LOSSLESS_CSV_OPTIONS
    )


def write_csv_by_period(
    df: DataFrame,
    path: str,
    period: Column,
    columns: Sequence[str | Column],
    order_by: str,
    dynamic_overwrite: bool,
) -> None:
    """Write CSV like ``write_csv``, partitioned by ``period``.

    With ``dynamic_overwrite``, existing partitions that have no rows in ``df`` are preserved.
    """
    ordered = (
        df.withColumn("period", period)
        .orderBy("period", order_by)
        .select(*columns, "period")
    )
    writer = ordered.write.mode("overwrite").partitionBy("period")
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    writer.csv(str(path), **_LOSSLESS_CSV_OPTIONS)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write each row as a JSON object with keys in column order, including null fields."""
    df.write.mode("overwrite").json(str(path), ignoreNullFields=False)


def write_lines(
    df: DataFrame,
    path: str,
    text: Column,
    order_by: Sequence[str | Column],
    terminator: str = "\n",
) -> None:
    """Write ``text`` for each row in sorted order, with ``terminator`` as the line ending."""
    lines = df.orderBy(*order_by).select(text.alias("value"))
    lines.write.mode("overwrite").text(str(path), lineSep=terminator)


def write_stream_csv(
    df: DataFrame,
    path: str,
    version: int,
    columns: Sequence[str | Column] = ("*",),
    order_by: Sequence[str | Column] = (),
) -> None:
    """Atomically append a micro-batch to a CSV directory, skipping it if already written."""
    batch_path, next_batch_path = (
        f"{path}/delivery-{v:08d}" for v in (version, version + 1)
    )
    if files.exists(df.sparkSession, next_batch_path):
        raise ValueError(
            f"{path} is past delivery {version}: another run has written it"
        )
    if not files.exists(df.sparkSession, batch_path):
        staging_path = f"{path}/_pending-{uuid.uuid4().hex}"
        write_csv(df, staging_path, columns, order_by)
        files.rename(df.sparkSession, staging_path, batch_path)
