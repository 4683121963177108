"""Build baskets as ``basket, item`` rows for mining and as item arrays for reporting.

Mining never collects a whole basket into one row, so it supports baskets of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import fits_broadcast, lookup


def basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return distinct non-null ``basket, item`` rows, the input to every mining operator."""
    return _select_basket_items(df, basket_col, item_col).distinct()


def qualified_baskets(
    df: DataFrame, basket_col: str, item_col: str, threshold: int
) -> DataFrame:
    """Return ``basket_items`` for baskets with over ``threshold`` rows, counting duplicates."""
    require_at_least(0, threshold=threshold)
    item_counts = materialize(
        _select_basket_items(df, basket_col, item_col).groupBy("basket", "item").count()
    )
    sizes = item_counts.groupBy("basket").agg(F.sum("count").alias("n_rows"))
    qualified = sizes.filter(F.col("n_rows") > threshold)
    return lookup(item_counts, qualified, "basket", "left_semi").select(
        "basket", "item"
    )


def merge_equal_baskets(baskets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets by content within each ``scope``, adding ``n_items`` and ``weight``.

    The result is materialized, and ``weight`` is the number of identical baskets. Baskets are
    compared by a 128-bit checksum of their items, so the items are never collected. Each basket
    must belong to a single scope. Basket ids are replaced with numeric surrogate keys, since every
    downstream join has to shuffle and compare them.
    """
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("low", "high")
    ]
    fingerprints = baskets.groupBy(*scope, "basket").agg(
        F.count("*").alias("n_items"), *checksums
    )
    deduplicated = fingerprints.groupBy(*scope, "n_items", "low", "high").agg(
        F.min("basket").alias("basket"), F.count("*").alias("weight")
    )
    surrogate_key = F.monotonically_increasing_id().alias("basket_no")
    basket_keys = materialize(
        deduplicated.select("basket", surrogate_key, "n_items", "weight")
    )
    rows = lookup(baskets, basket_keys, "basket").drop("basket")
    return materialize(rows.withColumnRenamed("basket_no", "basket"))


def prune_and_merge_baskets(
    baskets: DataFrame,
    allowed_items: DataFrame,
    scope: Sequence[str] = (),
    label: str = "item",
) -> DataFrame:
    """``merge_equal_baskets`` of the baskets cut to the stored ``wanted`` items of their scope.

    Baskets that differ only in other items thus become one. ``wanted`` has each item once per
    scope, and its column ``label`` says what the item is called from here on.
    """
    labels = allowed_items.select(*scope, "item", F.col(label).alias("_label"))
    pruned = lookup(baskets, labels, ["item", *scope]).selectExpr(
        *scope, "basket", "_label AS item"
    )
    # Merging reads its input three times, so materialize it to avoid repeating a shuffle join.
    return merge_equal_baskets(
        pruned if fits_broadcast(labels) else materialize(pruned), scope
    )


def baskets_per_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``basket_items`` of each user's reviewed businesses, with their non-null ``city``."""
    cities = businesses.select(F.col("business_id").alias("item"), "city").dropna()
    return lookup(
        _select_basket_items(reviews, "user_id", "business_id"), cities, "item"
    ).distinct()


def build_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return one row per basket with its sorted distinct ``items``, item count and row count."""
    return (
        _select_basket_items(df, basket_col, item_col)
        .groupBy("basket", "item")
        .count()
        .groupBy(F.col("basket").alias(basket_col))
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.count("*").alias("n_items"),
            F.sum("count").alias("n_rows"),
        )
    )


def _select_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    return df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
