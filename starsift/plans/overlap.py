"""Exact set-overlap join: find node pairs that share many items without self-joining on hot items.

Two nodes with ``t`` items in common still match on at least one after each excludes its ``t - 1``
most frequent items (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Nodes are therefore
joined on their remaining items only, and the excluded items (``aside``) are counted afterwards.
A 64-bit signature of each node's items prunes most candidate pairs before the shuffle (Sandes,
Teodoro and Melo, 2020), and the rest are shuffled as numeric surrogate keys instead of node IDs.

Links may include an item ``weight``, in which case the item counts as that many identical items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import fits_broadcast, lookup, lookup_endpoints
from starsift.plans.ordering import top_k_per_group
from starsift.plans.tasks import task_count

# Hot item threshold: excluding an item only pays off when it is linked to more nodes than this.
CROWD = 100
# A node's excluded items are shuffled with its links. Capping them does not affect correctness.
MAX_ASIDE = 32
TILE_ROWS = 1_000
JOINED_ROWS_PER_TASK = 200_000


def overlap_pairs(
    links: DataFrame, min_common: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all ``src < dst`` pairs with ``n_common >= min_common`` from distinct ``node, item`` rows.

    ``links`` is read more than once, so it should be a materialized table or a projection of one.
    Each value of the ``scope`` columns is searched independently. If ``links`` has an ``in_focus``
    column, only pairs in which it is true for at least one node are returned.
    """
    pairs = find_overlaps(links, min_common, scope)
    endpoints = "a.node", "b.node"
    return pairs.select(
        *scope,
        F.least(*endpoints).alias("src"),
        F.greatest(*endpoints).alias("dst"),
        "n_common",
    )


def find_overlaps(
    links: DataFrame, min_common: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Like ``overlap_pairs``, but return unordered pairs as structs ``a, b`` of ``n_links, node``.

    If ``links`` has a ``weight`` column, each item contributes its weight to ``n_common`` and 1 to
    ``n_links``.
    """
    require_at_least(1, min_common=min_common)
    # Sorts are faster with a high-cardinality leading key, which scope columns rarely are.
    node_key = ["node", *scope]
    item_key = ["item", *scope]
    if "weight" not in links.columns:
        links = links.withColumn("weight", F.lit(1))
    dedup_condition = "a.in_focus AND (a.id < b.id OR NOT b.in_focus)"
    if "in_focus" not in links.columns:
        links = links.withColumn("in_focus", F.lit(True))
        dedup_condition = "a.id < b.id"
    marked_links, item_stats = _mark_hot_items(links, item_key)
    nodes, n_overflow = _compute_node_stats(
        marked_links, node_key, min_common, item_stats["n_crowded"] > 0
    )

    enriched_links = lookup(
        marked_links.drop("in_focus"), nodes, node_key, keys_like=links
    )
    prefix_links = enriched_links.filter(
        F.isnull("crowd") | ~F.array_contains("aside", F.col("crowd"))
    )
    if n_overflow:
        prefix_links = materialize(prefix_links.drop("node"))
        candidates = tiled_self_join(prefix_links, item_key, "id").filter(
            dedup_condition
        )
        counts = _add_one_sided_items(
            materialize(_count_cooccurrences(candidates, min_common)),
            nodes,
            prefix_links,
        )
    else:
        # Every node excluded all of its hot items, so no join key has more than CROWD rows.
        candidates = _sort_merge_join(
            prefix_links, prefix_links, item_key, item_stats["meetings"]
        ).filter(dedup_condition)
        counts = _count_cooccurrences(candidates, min_common)

    node_lookup = nodes.selectExpr(
        "id AS node", "struct(n_links, node) AS `end`", *scope
    )
    return lookup_endpoints(
        counts.filter(F.col("n_common") >= min_common), node_lookup
    ).select(
        *[F.col(f"src_{name}").alias(name) for name in scope],
        F.col("src_end").alias("a"),
        F.col("dst_end").alias("b"),
        "n_common",
    )


def tiled_self_join(
    rows: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Self-join materialized ``rows`` on ``group_cols``, aliased ``a`` and ``b``, in bounded tiles.

    Large groups are salted by a hash of ``member_col``, and each pair of salts gets its own join
    key, so no task has to buffer or expand an entire group.
    """
    group_sizes, stats = measure(
        rows.groupBy(*group_cols).count(), meetings=F.sum(F.pow("count", 2))
    )
    large_groups = _with_accurate_size_estimate(
        group_sizes.filter(F.col("count") > TILE_ROWS)
    )
    n_salts = F.coalesce(F.ceil(F.col("count") / TILE_ROWS), F.lit(1))
    salted = lookup(rows, large_groups, group_cols, "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(member_col), n_salts).alias("_own"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_other"),
    )
    left = salted.withColumnsRenamed({"_own": "_row", "_other": "_column"})
    right = salted.withColumnsRenamed({"_own": "_column", "_other": "_row"})
    return _sort_merge_join(
        left, right, [*group_cols, "_row", "_column"], stats["meetings"]
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], meetings: float | None
) -> DataFrame:
    n_tasks = task_count(left.sparkSession, meetings or 0, JOINED_ROWS_PER_TASK)
    a = left.repartition(n_tasks, *keys).alias("a")
    b = right.repartition(n_tasks, *keys).alias("b")
    return a.join(b.hint("merge"), keys)


def _mark_hot_items(links: DataFrame, item_key: list[str]) -> tuple[DataFrame, dict]:
    """Add each hot item's frequency (``crowd_size``) and ID (``crowd``); both are null otherwise.

    An excluded item uses one ID per unit of weight, so ``crowd`` values are spaced apart.
    """
    frequency = F.col("crowd_size")
    item_counts, stats = measure(
        links.groupBy(*item_key)
        .agg(F.count("*").alias("crowd_size"))
        .filter(frequency > 1)
        .withColumn("crowd", F.monotonically_increasing_id() * MAX_ASIDE),
        n_crowded=F.count_if(frequency > CROWD),
        meetings=F.sum(F.when(frequency <= CROWD, frequency * frequency)),
    )
    hot_items = (
        item_counts.filter(frequency > CROWD)
        if stats["n_crowded"]
        else item_counts.limit(0)
    )
    return (
        lookup(links, _with_accurate_size_estimate(hot_items), item_key, "left"),
        stats,
    )


def _with_accurate_size_estimate(filtered: DataFrame) -> DataFrame:
    """Materialize ``filtered`` if it appears too large to broadcast.

    Spark estimates a filtered table at its unfiltered size, and would shuffle all links to join it.
    """
    return filtered if fits_broadcast(filtered) else materialize(filtered)


def _compute_node_stats(
    links: DataFrame, node_key: list[str], min_common: int, has_hot_items: bool
) -> tuple[DataFrame, int]:
    """Return stats per node with enough items, and how many nodes cannot exclude all hot items."""
    max_excluded = min(min_common - 1, MAX_ASIDE)
    signature_bit = F.expr("shiftleft(1L, int(xxhash64(item) & 63))")
    nodes = (
        links.groupBy(*node_key)
        .agg(
            F.count("*").alias("n_links"),
            F.sum("weight").alias("n_items"),
            F.bit_or(signature_bit).alias("signature"),
            F.bool_or("in_focus").alias("in_focus"),
            (F.expr("sum(nvl2(crowd, weight, 0))") > max_excluded).alias("overflow"),
        )
        .filter(F.col("n_items") >= min_common)
    )
    hot_links = links.filter(F.isnotnull("crowd")) if has_hot_items else links.limit(0)
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*node_key).orderBy("place")
    )
    excluded_items = (
        top_k_per_group(
            hot_links, node_key, [F.desc("crowd_size"), "crowd"], max_excluded
        )
        .withColumn("so_far", cumulative_weight)
        .filter(F.col("so_far") <= max_excluded)
        .groupBy(*node_key)
        .agg(
            F.expr(
                "flatten(collect_list(sequence(crowd, crowd + weight - 1))) AS aside"
            )
        )
    )
    nodes, stats = measure(
        nodes.join(excluded_items.hint("merge"), node_key, "left").withColumns(
            {
                "aside": F.coalesce("aside", F.array()),
                "id": F.monotonically_increasing_id(),
            }
        ),
        n_overflow=F.count_if("overflow"),
    )
    return nodes, stats["n_overflow"]


def _count_cooccurrences(candidates: DataFrame, min_common: int) -> DataFrame:
    """Count items that a pair joined on or both excluded; keep pairs that can reach ``min_common``.

    ``unsure`` is an upper bound on the uncounted overlap: items that only one node excluded.
    """
    # A bit set in only one signature implies at least one item that the other node lacks.
    max_overlap = F.expr(
        "least(a.n_items - bit_count(a.signature & ~b.signature),"
        " b.n_items - bit_count(b.signature & ~a.signature))"
    )
    n_excluded_by_both = F.expr(
        "if(size(a.aside) = 0 OR size(b.aside) = 0, 0, size(array_intersect(a.aside, b.aside)))"
    )
    max_uncounted = F.expr(
        "greatest(if(b.overflow, size(a.aside), 0), if(a.overflow, size(b.aside), 0))"
    )
    n_common = F.sum("a.weight") + F.max(n_excluded_by_both)
    return (
        candidates.filter(max_overlap >= min_common)
        .groupBy(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
        .agg(n_common.alias("n_common"), F.max(max_uncounted).alias("unsure"))
        .filter(F.col("n_common") + F.col("unsure") >= min_common)
    )


def _add_one_sided_items(
    counts: DataFrame, nodes: DataFrame, prefix_links: DataFrame
) -> DataFrame:
    """Add to ``n_common`` the shared items that only one node of the pair excluded."""
    endpoints = counts.filter(F.col("unsure") > 0).selectExpr(
        "src", "dst", "stack(2, src, dst, dst, src) AS (id, partner)"
    )
    probes = lookup(endpoints, nodes.select("id", "aside"), "id").select(
        "src", "dst", F.col("partner").alias("id"), F.explode("aside").alias("crowd")
    )
    matches = probes.join(prefix_links, ["id", "crowd"]).select("src", "dst", "weight")
    partial_counts = counts.select("src", "dst", "n_common").union(matches)
    return partial_counts.groupBy("src", "dst").agg(F.sum("n_common").alias("n_common"))
