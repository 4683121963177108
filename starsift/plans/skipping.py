"""Parquet data skipping for key lookups that avoid a full scan.

Files are sorted by key hash and written with small pages. A lookup pushes the requested hashes down
to the Parquet reader, which uses page statistics to skip the rest and reads about one page per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.prefilter import prefilter_for_join
from starsift.session import clone_session

KEY_HASH_COLUMN = "key_hash"
PAGE_ROWS = 100
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.enable.dictionary": False,
}
# Hashes are collected to the driver. Above this many keys, fall back to a single full scan.
MAX_SOUGHT_KEYS = 20_000
# An IN list becomes nested Parquet predicates, so a long list would overflow the stack.
_MAX_KEYS_PER_IN_LIST = 200


def sort_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add and sort by ``KEY_HASH_COLUMN``. Other columns break ties, spreading hot keys over files."""
    return rows.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys)).orderBy(
        KEY_HASH_COLUMN, *rows.columns
    )


def create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session that pushes down every value of an IN list, not just its min and max."""
    return clone_session(
        spark, {"spark.sql.parquet.pushdown.inFilterThreshold": _MAX_KEYS_PER_IN_LIST}
    )


def prefilter_scan(
    scan: DataFrame, lookup_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_for_join``, but use predicate pushdown to skip Parquet pages.

    ``scan`` should use a ``create_pushdown_session`` session to read ``sort_by_key_hash`` output.
    """
    cast_keys = [F.col(name).cast(scan.schema[name].dataType) for name in keys]
    distinct_hashes = (
        lookup_keys.select(F.xxhash64(*cast_keys)).distinct().limit(MAX_SOUGHT_KEYS + 1)
    )
    hashes = [
        f"{value}L" for value in sorted(row[0] for row in distinct_hashes.collect())
    ]
    if len(hashes) > MAX_SOUGHT_KEYS:
        return prefilter_for_join(scan.drop(KEY_HASH_COLUMN), lookup_keys, keys)
    chunks = (
        hashes[i : i + _MAX_KEYS_PER_IN_LIST]
        for i in range(0, len(hashes), _MAX_KEYS_PER_IN_LIST)
    )
    condition = " OR ".join(
        f"{KEY_HASH_COLUMN} >= {chunk[0]} AND {KEY_HASH_COLUMN} <= {chunk[-1]} AND {KEY_HASH_COLUMN} IN ({', '.join(chunk)})"
        for chunk in chunks
    )
    return scan.filter(condition or "false").drop(KEY_HASH_COLUMN)
