"""Row numbers, running aggregates and top-k queries that avoid a single-partition global sort.

Rows are range-partitioned on the sort order, with the partition ID stored in ``_slice``. Each
partition is processed by its own task, and only its totals are carried over to later partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import array_literal
from starsift.plans.checkpoints import mark_materialized, measure, row_count

SortOrder = Sequence[str | Column]

# The low bits of monotonically_increasing_id() hold the row offset within the partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "row_no", start: int = 0
) -> DataFrame:
    """Add a consecutive ``bigint`` row number, ordered by ``order_by`` and beginning at ``start``."""
    partitioned, n_partitions = _materialize_range_partitions(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        )
    )
    partition_sizes = (
        dict(partitioned.groupBy("_slice").count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(n_partitions - 1)),
        initial=start,
    )
    offset = array_literal(offsets, "bigint")[F.col("_slice")]
    numbered = partitioned.withColumn(output_col, F.col(output_col) + offset).drop(
        "_slice"
    )
    return mark_materialized(numbered, row_count(partitioned))


def with_running_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    columns: dict[str, str],
    agg_func: Callable[[str], Column] = F.sum,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows in its ``by`` group.

    ``columns`` maps output column names to input columns. ``agg_func`` must be able to merge its
    own partial results, as sum, max and sketch unions can.
    """
    partitioned, n_partitions = _materialize_range_partitions(
        df.repartitionByRange(*by, *order_by)
    )
    rows = partitioned.withColumn("_own", F.lit(True))
    if n_partitions > 1:
        input_cols = list(dict.fromkeys(columns.values()))
        preceding_partitions = (
            Window.partitionBy(*by)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            partitioned.groupBy("_slice", *by)
            .agg(*[agg_func(input_col).alias(input_col) for input_col in input_cols])
            .withColumns(
                {
                    input_col: agg_func(input_col).over(preceding_partitions)
                    for input_col in input_cols
                }
            )
        )
        rows = rows.unionByName(
            prefix_aggregates.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregates = {
        name: agg_func(input_col).over(running_window)
        for name, input_col in columns.items()
    }
    repartitioned = rows.repartitionById(n_partitions, "_slice")
    return repartitioned.withColumns(aggregates).filter("_own").drop("_own", "_slice")


def _materialize_range_partitions(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with partition IDs, since sampled range boundaries can vary between reads."""
    with_partition_id = df.withColumn("_slice", F.spark_partition_id())
    partitioned, stats = measure(with_partition_id, last=F.max("_slice"))
    return partitioned, (stats["last"] or 0) + 1


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies a constant rank limit before the shuffle, so a skewed group shuffles at most
    ``k`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def top_k_rows(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
