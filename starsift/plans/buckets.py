"""Bucketed fact tables that are shuffled once and reused across any number of iterations."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numbers import array_literal
from starsift.plans.checkpoints import new_checkpoint_path
from starsift.plans.joins import with_salt
from starsift.session import clone_session

# Candidate labels to try per bucket. A bucket that no candidate hashes to simply stays empty.
LABEL_CANDIDATES_PER_BUCKET = 30


class Bucketed(NamedTuple):
    """Materialized facts with a ``bucket`` column, and whether any key is salted across buckets."""

    rows: DataFrame
    any_hot: bool


def create_bucket_session(spark: SparkSession, n_buckets: int) -> SparkSession:
    """Create a session for iterative jobs over ``n_buckets`` buckets.

    Aggregation output is co-partitioned with the buckets. The partitioning is fixed, so adaptive
    execution is disabled, and iterations with the same plan reuse generated code. Shuffle files are
    deleted when each query ends instead of accumulating until the driver runs garbage collection.
    """
    settings = {
        "spark.sql.shuffle.partitions": n_buckets,
        "spark.sql.sources.bucketing.maxBuckets": n_buckets,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return clone_session(spark, settings)


def find_bucket_labels(spark: SparkSession) -> list[int]:
    """Return sorted integers that each hash to a different bucket under ``create_bucket_session``."""
    n_buckets = _bucket_count(spark)
    candidates = spark.range(
        LABEL_CANDIDATES_PER_BUCKET * n_buckets, numPartitions=1
    ).selectExpr("int(id) AS label")
    min_labels = candidates.groupBy(F.pmod(F.hash("label"), F.lit(n_buckets))).agg(
        F.min("label")
    )
    return sorted(label for _, label in min_labels.collect())


def with_bucket(
    facts: DataFrame, key: str, hot_keys: DataFrame | None, labels: list[int]
) -> DataFrame:
    """Add a bucket label, ``<key>_bucket``, and an ID for each of ``hot_keys``, ``<key>_hot_no``.

    Hot keys are salted across several buckets. Materialize the result before reading it twice.
    """
    if hot_keys is None:
        salted = facts.withColumns(
            {"_salt": F.lit(0), "_hot_no": F.lit(None).cast("bigint")}
        )
    else:
        hot_key_ids = hot_keys.select(
            F.col("_key")[key], F.monotonically_increasing_id()
        )
        salted = with_salt(facts, hot_keys, [key])
        salted = salted.join(F.broadcast(hot_key_ids.toDF(key, "_hot_no")), key, "left")
    label = array_literal(labels, "int")[
        F.pmod(F.hash(key, "_salt"), F.lit(len(labels)))
    ]
    bucket_cols = label.alias(f"{key}_bucket"), F.col("_hot_no").alias(f"{key}_hot_no")
    return salted.select(*facts.columns, *bucket_cols)


def materialize_bucketed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory as a bucketed table.

    ``df`` should already be grouped by ``bucket`` in a session from ``create_bucket_session``.
    """
    spark = df.sparkSession
    # Spark only reads bucketing metadata from the catalog. The scan retains it after the drop.
    table_name = f"starsift_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(_bucket_count(spark), "bucket")
    writer.saveAsTable(
        table_name, "parquet", path=new_checkpoint_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
