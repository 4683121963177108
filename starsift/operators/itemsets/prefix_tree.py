"""Count the support of candidate itemsets, partitioned by the roots of their prefix tree.

A candidate's items are ordered rarest first, so few baskets contain its root (first item). Each
basket is sent to every root it contains, with its remaining items encoded as integers, and tasks
use bitmaps to count a root's candidates of any length. A root with many baskets or candidates is
split into tiles, whose partial counts are summed.

Long baskets are never collected into arrays. For each root, the join expands either the root's
partners (the other items in its candidates) or the basket's items, whichever are fewer. This keeps
a high-fan-out root or a very large basket from being cross-joined with the other side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.itemsets.baskets import prune_and_merge_baskets
from starsift.operators.itemsets.bitmaps import count_sets
from starsift.plans.checkpoints import (
    mark_materialized,
    materialize,
    measure,
    row_count,
)
from starsift.plans.joins import expand, fits_broadcast, lookup
from starsift.plans.tasks import task_count

MAX_LISTED_ITEMS = 64
# Approximate per-tile limits on candidates and on cells (baskets times items).
TILE_SETS = 200_000
TILE_CELLS = 2_000_000
ROWS_PER_TASK = 50_000
_TILE_KEY = "root", "band", "page"


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``items, support`` for each distinct candidate contained in at least one basket."""
    surrogate_key = F.monotonically_increasing_id()
    itemsets = materialize(
        candidates.select("items").distinct().withColumn("set_no", surrogate_key)
    )
    candidate_items = itemsets.select(
        "set_no", F.explode(F.array_distinct("items")).alias("item")
    )
    item_ids = materialize(
        candidate_items.select("item").distinct().withColumn("item_no", surrogate_key)
    )
    merged = prune_and_merge_baskets(materialize(baskets), item_ids, label="item_no")
    basket_rows = mark_materialized(
        merged.withColumnRenamed("item", "item_no"), row_count(merged)
    )
    item_stats, stats = measure(
        basket_rows.groupBy("item_no")
        .agg(F.count("*"), F.sum("weight"), F.max("n_items"))
        .toDF("item_no", "n_baskets", "support", "longest")
        .join(item_ids, "item_no"),
        longest=F.max("longest"),
    )
    paths = _order_items_by_frequency(candidate_items, item_stats)
    singletons = paths.filter(F.size("rest") == 0)
    multi_item_paths = paths.filter(F.size("rest") > 0)
    partners = materialize(
        multi_item_paths.select(
            "root", "n_baskets", F.posexplode("rest").alias("place", "item_no")
        )
        .groupBy("root", "n_baskets", "item_no")
        .agg(F.count_if(F.col("place") == 0).alias("n_sets"))
    )
    tile_plan = _plan_root_tiles(partners)
    item_metadata = item_stats.drop("item").join(
        tile_plan, F.col("item_no") == F.col("root"), "left"
    )
    enriched_rows = lookup(basket_rows, materialize(item_metadata), "item_no")
    if (stats["longest"] or 0) > MAX_LISTED_ITEMS:
        long_baskets = materialize(
            enriched_rows.filter(F.col("n_items") > MAX_LISTED_ITEMS)
        )
        projections = _project_short_baskets(enriched_rows).unionByName(
            _project_long_baskets(long_baskets, partners)
        )
    else:
        projections = _project_short_baskets(enriched_rows)
    n_rows = row_count(basket_rows) + row_count(itemsets)
    tile_counts = _count_in_tiles(
        projections, lookup(multi_item_paths, tile_plan, "root"), n_rows
    )
    supports = tile_counts.union(singletons.select("set_no", "support")).groupBy(
        "set_no"
    )
    return itemsets.join(
        supports.agg(F.sum("support").alias("support")), "set_no"
    ).drop("set_no")


def _order_items_by_frequency(
    candidate_items: DataFrame, item_stats: DataFrame
) -> DataFrame:
    """Return each candidate's rarest item (``root``), that item's counts, and the sorted ``rest``.

    Candidates with an item that occurs in no basket are dropped.
    """
    grouped = (
        lookup(candidate_items, item_stats, "item", "left")
        .repartition("set_no")
        .groupBy("set_no")
    )
    path = F.sort_array(F.collect_list(F.struct("n_baskets", "item_no", "support")))
    paths = grouped.agg(path.alias("path")).selectExpr(
        "set_no",
        "path[0].item_no AS root",
        "path[0].n_baskets AS n_baskets",
        "path[0].support AS support",
        "slice(path.item_no, 2, size(path)) AS rest",
    )
    return materialize(paths.dropna(subset="root"))


def _plan_root_tiles(partners: DataFrame) -> DataFrame:
    """Return each root's ``n_partners`` and bucket counts for baskets (bands) and sets (pages)."""
    n_cells = F.col("n_baskets") * F.greatest(F.count("*"), F.lit(MAX_LISTED_ITEMS))
    sizes = partners.groupBy("root", "n_baskets").agg(
        F.count("*").alias("n_partners"),
        F.ceil(n_cells / TILE_CELLS).alias("n_bands"),
        F.ceil(F.sum("n_sets") / TILE_SETS).alias("n_pages"),
    )
    return materialize(sizes.drop("n_baskets"))


def _project_short_baskets(enriched_rows: DataFrame) -> DataFrame:
    """Return one row per short basket and root in it, with the items after the root as ``rest``."""
    entry = F.struct("n_baskets", "item_no", "n_bands", "n_pages")
    return (
        enriched_rows.filter(F.col("n_items").between(2, MAX_LISTED_ITEMS))
        .repartition("basket")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list(entry)).alias("path"))
        .selectExpr("basket", "weight", "path.item_no AS numbers", "path")
        .selectExpr(
            "basket", "weight", "numbers", "posexplode(slice(path, 1, size(path) - 1))"
        )
        .filter("col.n_bands IS NOT NULL")
        .selectExpr(
            "col.item_no AS root",
            "col.n_bands",
            "col.n_pages",
            "basket",
            "weight",
            "slice(numbers, pos + 2, size(numbers)) AS rest",
        )
    )


def _project_long_baskets(long_baskets: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one row per long basket and root in it, with the partners it contains as ``rest``."""
    group_cols = "root", "n_bands", "n_pages", "basket", "weight"
    partners = partners.select("root", "item_no")
    basket_rows = long_baskets.select("basket", "item_no")

    def build_probes(items: DataFrame, join_key: str, condition: str) -> DataFrame:
        basket_roots = long_baskets.filter(condition).select(*group_cols)
        return (lookup if fits_broadcast(items) else expand)(
            basket_roots, items, join_key
        )

    partner_probes = build_probes(partners, "root", "n_partners <= n_items")
    item_probes = build_probes(basket_rows, "basket", "n_partners > n_items")
    matches = partner_probes.join(
        basket_rows, ["basket", "item_no"], "left_semi"
    ).unionByName(lookup(item_probes, partners, ["root", "item_no"], "left_semi"))
    return matches.groupBy(*group_cols).agg(F.collect_list("item_no").alias("rest"))


def _count_in_tiles(projections: DataFrame, paths: DataFrame, n_rows: int) -> DataFrame:
    """Return ``set_no, support`` per tile, pairing each root's basket bands with its set pages."""

    def hash_bucket(key: str, dimension: str) -> Column:
        return F.pmod(F.xxhash64(key), f"n_{dimension}s").alias(dimension)

    def explode_buckets(dimension: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"n_{dimension}s") - 1)).alias(
            dimension
        )

    baskets = projections.select(
        "root", hash_bucket("basket", "band"), explode_buckets("page"), "weight", "rest"
    )
    itemsets = paths.select(
        "root", explode_buckets("band"), hash_bucket("set_no", "page"), "set_no", "rest"
    )
    return (
        baskets.unionByName(itemsets, allowMissingColumns=True)
        .repartition(
            task_count(projections.sparkSession, n_rows, ROWS_PER_TASK), *_TILE_KEY
        )
        .sortWithinPartitions(*_TILE_KEY, F.asc_nulls_first("set_no"))
        .mapInArrow(count_sets, "set_no bigint, support bigint")
    )
