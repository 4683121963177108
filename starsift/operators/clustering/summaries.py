"""Cluster summaries: count, sums and sums of squares, plus the centroid and standard deviation.

Aggregating per cluster and dimension allows map-side partial aggregation at any vector width.
Summaries may have an optional ``absorbed`` column, which lists the ids of the clusters merged into
each one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import is_vector

ARRAY_COLUMNS = ("sums", "sum_squares", "centroid", "sd")
SUMMARY_SCHEMA = "cluster int, n_points bigint, " + ", ".join(
    f"{name} array<double>" for name in ARRAY_COLUMNS
)


def filter_valid_points(points: DataFrame, width: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``width`` finite numbers."""
    return points.filter(is_vector("features", width))


def summarise_clusters(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Return one ``SUMMARY_SCHEMA`` row per value of the ``cluster`` column.

    ``sd`` is the population standard deviation.
    """
    return _collect_dimensions(
        _summarise_dimensions(
            assigned.select(F.col(cluster).alias("cluster"), "features")
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries that have the same ``cluster``."""
    return _collect_dimensions(_combine_dimension_stats(_explode_dimensions(summaries)))


def update_summaries(
    summaries: DataFrame, assigned: DataFrame, single_partition: bool = False
) -> DataFrame:
    """Update the summaries with newly assigned points, adding rows for new clusters.

    When there are few clusters, set ``single_partition`` to coalesce and avoid two shuffles.
    """
    partials = _explode_dimensions(summaries).unionByName(
        _summarise_dimensions(assigned), allowMissingColumns=True
    )
    return _collect_dimensions(
        _combine_dimension_stats(partials.coalesce(1) if single_partition else partials)
    )


def _summarise_dimensions(assigned: DataFrame) -> DataFrame:
    x = F.col("x")
    return _aggregate_per_dimension(
        assigned.select("cluster", F.posexplode("features").alias("dimension", "x")),
        n_points=F.count("*"),
        sums=F.sum(x),
        sum_squares=F.sum(x * x),
        variance=F.var_pop(x),
        constant=F.when(F.min(x) == F.max(x), F.min(x)),
    )


def _combine_dimension_stats(partials: DataFrame) -> DataFrame:
    """Merge partial statistics per cluster and dimension.

    The pooled mean is computed first, because a difference of squares would suffer catastrophic
    cancellation for large coordinates.
    """
    n, mean = F.col("n_points"), F.col("centroid")
    window = Window.partitionBy("cluster", "dimension")
    shift = mean - F.sum("sums").over(window) / F.sum(n).over(window)
    return _aggregate_per_dimension(
        partials.withColumn("shift", shift),
        n_points=F.sum(n),
        sums=F.sum("sums"),
        sum_squares=F.sum("sum_squares"),
        variance=F.sum(n * (F.col("sd") ** 2 + F.col("shift") ** 2)) / F.sum(n),
        constant=F.when((F.min(mean) == F.max(mean)) & (F.max("sd") == 0), F.min(mean)),
        **_absorbed_id_aggregates(partials),
    )


def _absorbed_id_aggregates(df: DataFrame) -> dict[str, Column]:
    return (
        {"absorbed": F.flatten(F.collect_list("absorbed"))}
        if "absorbed" in df.columns
        else {}
    )


def _aggregate_per_dimension(values: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by cluster and dimension, then derive ``centroid`` and ``sd``.

    A ``constant`` dimension gets its exact value and an sd of 0, avoiding rounding error from sums.
    """
    totals = values.groupBy("cluster", "dimension").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    centroid = F.coalesce("constant", F.col("sums") / F.col("n_points"))
    sd = F.when(F.isnull("constant"), F.sqrt("variance")).otherwise(0)
    return totals.withColumns({"centroid": centroid, "sd": sd}).drop(
        "variance", "constant"
    )


def _collect_dimensions(dimensions: DataFrame) -> DataFrame:
    extra_aggs = _absorbed_id_aggregates(dimensions)
    entries = F.sort_array(F.collect_list(F.struct("dimension", *ARRAY_COLUMNS)))
    return (
        dimensions.groupBy("cluster", "n_points")
        .agg(
            entries.alias("entries"),
            *[ids.alias(name) for name, ids in extra_aggs.items()],
        )
        .select(
            "cluster",
            "n_points",
            *[f"entries.{name}" for name in ARRAY_COLUMNS],
            *extra_aggs,
        )
    )


def _explode_dimensions(summaries: DataFrame) -> DataFrame:
    entries = F.posexplode(F.arrays_zip(*ARRAY_COLUMNS)).alias("dimension", "entry")
    first_dim_cols = [
        F.when(F.col("dimension") == 0, F.col(n)).alias(n)
        for n in _absorbed_id_aggregates(summaries)
    ]
    return summaries.select("*", entries).select(
        "cluster", "dimension", "n_points", "entry.*", *first_dim_cols
    )
