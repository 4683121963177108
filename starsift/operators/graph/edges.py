"""Build the similarity graph from user-item ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.checkpoints import materialize
from starsift.plans.overlap import overlap_pairs

MIN_COMMON = 7


def distinct_links(
    df: DataFrame, node: str = "user_id", item: str = "business_id"
) -> DataFrame:
    """Return deduplicated, non-null ``node, item`` pairs."""
    return (
        df.select(F.col(node).alias("node"), F.col(item).alias("item"))
        .dropna()
        .distinct()
    )


def co_rating_counts(
    df: DataFrame, node: str = "user_id", item: str = "business_id", min_common: int = 2
) -> DataFrame:
    """Return ``src, dst, n_common`` for node pairs sharing at least ``min_common`` distinct items.

    Pairs are ordered so that ``src < dst``. With ``min_common=1``, the output includes every pair of
    users who rated the same item, which is quadratic for popular items.
    """
    return overlap_pairs(materialize(distinct_links(df, node, item)), min_common)


def similarity_edges(
    df: DataFrame,
    node: str = "user_id",
    item: str = "business_id",
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Return unweighted edges between nodes that share at least ``min_common`` items."""
    return co_rating_counts(df, node, item, min_common).select("src", "dst")


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions as ``node, neighbour``."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``node, degree`` for every vertex."""
    return to_directed_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Return sorted adjacency lists as ``node, neighbours, degree``.

    Intended for inspection; the algorithms use ``to_directed_edges`` instead.
    """
    return (
        to_directed_edges(edges)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("neighbour")).alias("neighbours"),
            F.count("*").alias("degree"),
        )
    )
