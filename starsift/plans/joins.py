"""Skew-resistant joins for data in which a single key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.checkpoints import is_materialized, materialize, measure, row_count
from starsift.plans.tasks import task_count
from starsift.session import clone_session

HOT_KEY_ROWS = 2_000_000
SAMPLED_ROWS_PER_HOT_KEY = 100
MAX_SALTED_KEYS = 10_000
LOOP_BROADCAST_BYTES = 512 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _broadcast_limit(df.sparkSession)


def create_loop_session(spark: SparkSession) -> SparkSession:
    """Create a session with a low broadcast threshold for long sequences of joins.

    Every broadcast goes through the driver, and hundreds near the usual threshold add up to gigabytes.
    """
    threshold = min(_broadcast_limit(spark), LOOP_BROADCAST_BYTES)
    config_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return clone_session(spark, dict.fromkeys(config_keys, threshold))


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts``, whose keys may be skewed, to ``table``, which has few rows per key.

    A small ``table`` is broadcast. Otherwise this is a shuffle join with hot keys salted: a hot key's
    fact rows are spread across several tasks, and its rows in ``table`` are replicated to each.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot keys are detected in an extra
    pass over ``facts``, or over ``keys_like`` if that is a cheaper source of the same keys.
    """
    return plan_lookup(facts, table, on, how, keys_like)(table)


def plan_lookup(
    facts: DataFrame,
    reference_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a ``lookup`` once and return a reusable join for tables sized like ``reference_table``."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(reference_table):
        return lambda table: facts.join(F.broadcast(table), keys, how)
    if (hot := find_hot_keys(facts if keys_like is None else keys_like, keys)) is None:
        return lambda table: facts.join(table, keys, how)

    def salted_join(table: DataFrame) -> DataFrame:
        salted = with_salt(facts, hot, keys)
        replicated = replicate_per_salt(table, hot, keys)
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    return salted_join


def find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return sampled hot keys and their salt counts, or ``None``. Only affects partitioning."""
    if _too_small_for_hot_keys(facts):
        return None
    hot = materialize(
        facts.select(F.struct(*keys).alias("_key"))
        .sample(SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
        .groupBy("_key")
        .agg(F.ceil(F.count("*") / SAMPLED_ROWS_PER_HOT_KEY).cast("int").alias("_ways"))
        .filter(F.col("_ways") > 1)
        .orderBy(F.desc("_ways"))
        .limit(MAX_SALTED_KEYS)
    )
    return hot if row_count(hot) else None


def with_salt(facts: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``_salt`` column that spreads each key from ``find_hot_keys`` across several tasks."""
    salt = _deterministic_salt(facts, "_ways")
    return _with_salt_counts(facts, hot, keys).withColumn("_salt", salt).drop("_ways")


def replicate_per_salt(table: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Replicate each row once for every ``_salt`` value that ``with_salt`` can assign to its key."""
    return (
        _with_salt_counts(table, hot, keys)
        .withColumn("_salt", _explode_salts("_ways"))
        .drop("_ways")
    )


def expand(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Run a skew-resistant many-to-many inner equi-join. Each input is read twice.

    A key's cost is its left row count times its right row count. Hot keys are salted on both sides,
    and each pair of salts is joined as a separate tile, so tasks produce similar amounts of output.
    Unmatched keys are still shuffled, so their cost is their own row count.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n_left = F.col("_left")
    n_right = F.col("_right")
    n_output = F.col("_left") * F.col("_right")
    left_counts, right_counts = (
        side.groupBy(*keys).agg(F.count("*").cast("double").alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    )
    key_counts, stats = measure(
        left_counts.join(right_counts, keys, "full").fillna(1, ["_left", "_right"]),
        work=F.sum(n_output + n_left + n_right),
    )
    n_tiles = n_output / HOT_KEY_ROWS
    n_tile_rows = F.ceil(F.least(F.sqrt(n_tiles * n_left / n_right), n_tiles))
    hot_keys = (
        key_counts.filter(n_tiles > 1).orderBy(n_output.desc()).limit(MAX_SALTED_KEYS)
    )
    salt_counts = hot_keys.select(
        F.struct(*keys), n_tile_rows, F.ceil(n_tiles / n_tile_rows)
    )
    salt_counts = materialize(salt_counts.toDF("_key", "_rows", "_columns"))
    tile_keys = [*keys, "_row", "_column"]
    n_tasks = task_count(left.sparkSession, stats["work"] or 0, HOT_KEY_ROWS / 10)

    def partition_by_tile(
        side: DataFrame, row_salt: Column, column_salt: Column
    ) -> DataFrame:
        salted = _with_salt_counts(side, salt_counts, keys)
        salted = salted.select(
            *side.columns, row_salt.alias("_row"), column_salt.alias("_column")
        )
        return salted.repartition(n_tasks, *tile_keys)

    return (
        partition_by_tile(
            left, _deterministic_salt(left, "_rows"), _explode_salts("_columns")
        )
        .join(
            partition_by_tile(
                right, _explode_salts("_rows"), _deterministic_salt(right, "_columns")
            ).hint("merge"),
            tile_keys,
        )
        .drop("_row", "_column")
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _too_small_for_hot_keys(facts: DataFrame) -> bool:
    return (
        row_count(facts) if is_materialized(facts) else _estimated_bytes(facts)
    ) < HOT_KEY_ROWS


def _with_salt_counts(
    df: DataFrame, salt_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each key's ``salt_counts`` (at most ``MAX_SALTED_KEYS`` rows), defaulting to 1."""
    # Struct equality treats null fields as equal, so skew from null keys is salted too.
    joined = df.join(F.broadcast(salt_counts), F.struct(*keys) == F.col("_key"), "left")
    count_cols = [
        F.coalesce(name, F.lit(1)).alias(name) for name in salt_counts.columns[1:]
    ]
    return joined.select(*df.columns, *count_cols)


def _deterministic_salt(df: DataFrame, salt_count_col: str) -> Column:
    """Derive a salt from the row's values and partition ID, so it is stable across task retries."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), salt_count_col
    ).cast("int")


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col).cast("int") - 1))


def lookup_endpoints(
    pairs: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each attribute ``c`` of ``nodes`` onto ``src, dst`` pairs as ``src_c`` and ``dst_c``."""
    attributes = [name for name in nodes.columns if name != "node"]
    joined = pairs = pairs if fits_broadcast(nodes) else materialize(pairs)
    for endpoint in ("src", "dst"):
        renames = {"node": endpoint} | {
            name: f"{endpoint}_{name}" for name in attributes
        }
        joined = lookup(
            joined, nodes.withColumnsRenamed(renames), endpoint, how, keys_like=pairs
        )
    return joined


def with_group_size(df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Add each row's group size. Uses a join, as a window would put a huge group in one task."""
    df = materialize(df)
    group_sizes = materialize(df.groupBy(group_col).agg(F.count("*").alias(name)))
    return lookup(df, group_sizes, group_col).select(*df.columns, name)
