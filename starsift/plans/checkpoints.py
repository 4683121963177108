"""Intermediate results materialized as tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates lineage in iterative jobs. It also gives
Spark accurate size statistics, which join planning and this package's size checks rely on.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.sources import files

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_scratch_broadcasts: ContextVar[list[Broadcast]] = ContextVar("scratch_broadcasts")
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    parent = _scratch_dir.get() or (
        f"{get_checkpoint_dir(spark)}/starsift-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write intermediate tables to a temporary directory; delete it and scratch broadcasts on exit."""
    scratch_path = new_checkpoint_path(spark, "scratch")
    broadcasts = []
    tokens = _scratch_dir.set(scratch_path), _scratch_broadcasts.set(broadcasts)
    try:
        yield
    finally:
        for token in tokens:
            token.var.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()
        _delete_directory(spark, scratch_path)


def scratch_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable that is destroyed when the enclosing ``scratch_space`` exits."""
    broadcast = spark.sparkContext.broadcast(value)
    _scratch_broadcasts.get([]).append(broadcast)
    return broadcast


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(measure, compute())[0]


def measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute numeric aggregates over its rows in the same pass."""
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "table")
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed = df.observe(observation, F.count("*").alias("n_rows"), *metric_cols)
    # Dictionary encoding can shrink repeated IDs 100x, making Spark underestimate a huge table.
    observed.write.option("parquet.enable.dictionary", False).parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    stats = observation.get
    _row_counts[materialized], _checkpoint_paths[materialized] = stats["n_rows"], path
    return materialized, stats


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, unless already materialized."""
    return df if is_materialized(df) else measure(df)[0]


def materialize_and_split(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` once; return the rows matching a non-null ``condition``, and the rest."""
    materialized, stats = measure(df, n_met=F.count_if(condition))
    matching = mark_materialized(materialized.filter(condition), stats["n_met"])
    return matching, mark_materialized(
        materialized.filter(~condition), stats["n_rows"] - stats["n_met"]
    )


def mark_materialized(df: DataFrame, n_rows: int) -> DataFrame:
    """Mark a simple scan of ``n_rows`` rows as materialized, so it is not rewritten or recounted."""
    _row_counts[df] = n_rows
    return df


def read_in_session(spark: SparkSession, materialized: DataFrame) -> DataFrame:
    """Read a table written by ``measure`` in another session, so queries use that session's config."""
    scan = spark.read.schema(materialized.schema).parquet(
        _checkpoint_paths[materialized]
    )
    return mark_materialized(scan, row_count(materialized))


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is a materialized table with a known row count."""
    return df in _row_counts


def drop_materialized(df: DataFrame | None) -> None:
    """Delete a table written by ``measure``, which must no longer be in use; ignore other inputs."""
    if df is not None and df in _checkpoint_paths:
        _delete_directory(df.sparkSession, _checkpoint_paths.pop(df))


def row_count(df: DataFrame) -> int:
    """Return the row count, using the cached value if ``df`` is materialized."""
    return _row_counts[df] if is_materialized(df) else df.count()


def _delete_directory(spark: SparkSession, directory: str) -> None:
    file_system, location = files.resolve(spark, directory)
    file_system.delete(location, True)
