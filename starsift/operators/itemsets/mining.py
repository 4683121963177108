"""Mine frequent itemsets of any size from ``basket, item`` rows.

The search space is partitioned into branches. With items ordered rarest first, a branch covers the
itemsets that share a prefix and needs only the baskets containing that prefix. Joins find each
branch's frequent pairs and split the branch by their rarer item; once a branch is small enough, a
single task mines the rest of it. Popular items sort last in every itemset, so they never start a
large branch, and neither a whole basket nor the list of frequent items is ever collected in one
place. Baskets with the same frequent items are deduplicated and mined once with a weight.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.arguments import require_at_least
from starsift.functions.numbers import array_literal
from starsift.operators.itemsets.baskets import prune_and_merge_baskets
from starsift.operators.itemsets.bitmaps import mine_branches
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import expand, fits_broadcast, lookup
from starsift.plans.overlap import find_overlaps, overlap_pairs
from starsift.plans.tasks import task_count

# Size limits for mining a branch in a single task: items, rows and cells (items times baskets).
MAX_BRANCH_ITEMS = 1_000
MAX_BRANCH_ROWS = 1_000_000
MAX_BRANCH_CELLS = 50_000_000
PAIRS_PER_TASK = 2_000


def frequent_items(baskets: DataFrame, support: int) -> DataFrame:
    """Return ``item, support`` for the items that occur in at least ``support`` baskets."""
    require_at_least(1, support=support)
    counts = baskets.groupBy("item").agg(F.count("*").alias("support"))
    return counts.where(F.col("support") >= support)


def frequent_pairs(
    baskets: DataFrame, support: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return frequent pairs ``item_a < item_b, support`` per ``scope`` of materialized baskets."""
    pairs = overlap_pairs(_as_links(baskets, scope), support, scope)
    return pairs.toDF(*scope, "item_a", "item_b", "support")


def frequent_itemsets(baskets: DataFrame, support: int) -> DataFrame:
    """Return ``items, set_size, support`` for every itemset in at least ``support`` baskets."""
    require_at_least(1, support=support)
    itemsets = mine_chunks(
        materialize(baskets).withColumn("chunk", F.lit(0)), [support]
    )
    return itemsets.select("items", F.size("items").alias("set_size"), "support")


def mine_chunks(baskets: DataFrame, supports: Sequence[int]) -> DataFrame:
    """Return ``chunk, items, support`` for itemsets that meet ``supports[chunk]`` in a chunk."""
    min_support = array_literal(supports, "bigint")[F.col("chunk")]
    singletons = materialize(
        baskets.groupBy("chunk", "item").count().where(F.col("count") >= min_support)
    )
    branch = ["chunk"]
    results = [singletons.select("chunk", F.array("item"), "count")]
    rows = prune_and_merge_baskets(baskets, singletons, branch).drop("n_items")
    while True:
        overlaps = find_overlaps(
            _as_links(rows, [*branch, "weight"]), min(supports), branch
        )
        child_key = [*branch, f"prefix_{len(branch)}"]
        pairs = _assign_pairs_to_branches(
            overlaps.where(F.col("n_common") >= min_support), child_key
        )
        results.append(
            pairs.select("chunk", F.array(*child_key[1:], "item"), "support")
        )

        children, stats = _measure_child_branches(pairs, child_key)
        if stats["pairs_in_small"]:
            small_branch_rows = _project_baskets(
                rows, pairs, children.where("small"), child_key
            )
            results.append(
                _mine_branches_in_tasks(
                    small_branch_rows, child_key, supports, stats["pairs_in_small"]
                )
            )
        if not stats["n_large"]:
            itemsets = reduce(DataFrame.union, results).toDF(
                "chunk", "items", "support"
            )
            return itemsets.withColumn("items", F.sort_array("items"))
        rows = materialize(
            _project_baskets(rows, pairs, children.where(~F.col("small")), child_key)
        )
        branch = child_key


def _as_links(baskets: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    return baskets.select(
        *extra_cols, F.col("item").alias("node"), F.col("basket").alias("item")
    )


def _assign_pairs_to_branches(pairs: DataFrame, child_key: list[str]) -> DataFrame:
    """Assign each pair to the child branch keyed by its rarer item."""
    rarer = F.least("a", "b")
    other = F.greatest("a", "b")
    return materialize(
        pairs.select(
            *child_key[:-1],
            rarer["node"].alias(child_key[-1]),
            rarer["n_links"].alias("n_baskets"),
            other["node"].alias("item"),
            F.col("n_common").alias("support"),
        )
    )


def _measure_child_branches(
    pairs: DataFrame, child_key: list[str]
) -> tuple[DataFrame, dict]:
    """Find the child branches that may contain longer itemsets, and flag those that fit a task."""
    n_items = F.col("n_items")
    is_small = (
        (n_items <= MAX_BRANCH_ITEMS)
        & (F.col("n_rows") <= MAX_BRANCH_ROWS)
        & (n_items * F.col("n_baskets") <= MAX_BRANCH_CELLS)
    )
    return measure(
        pairs.groupBy(*child_key, "n_baskets")
        .agg(
            F.count("*").alias("n_items"),
            F.sum(F.least("support", "n_baskets")).alias("n_rows"),
        )
        .where(n_items > 1)
        .withColumn("small", is_small),
        pairs_in_small=F.sum(F.when(F.col("small"), n_items)),
        n_large=F.count_if(~F.col("small")),
    )


def _project_baskets(
    rows: DataFrame, pairs: DataFrame, children: DataFrame, child_key: list[str]
) -> DataFrame:
    """Project the baskets containing each child's last prefix item onto its frequent extensions."""
    # Sorting is faster with a high-cardinality leading key, so put the chunk last.
    join_key = child_key[::-1]
    extensions = lookup(pairs, children, join_key, "left_semi").select(
        *child_key, "item"
    )
    join = lookup if fits_broadcast(extensions) else expand
    probes = join(rows.withColumnRenamed("item", child_key[-1]), extensions, join_key)
    return probes.join(rows, ["basket", "item", *child_key[:-1]], "left_semi")


def _mine_branches_in_tasks(
    rows: DataFrame, branch: list[str], supports: Sequence[int], n_pairs: int
) -> DataFrame:
    item_type = rows.schema["item"].dataType.simpleString()
    schema = StructType.fromDDL(f"chunk int, items array<{item_type}>, support bigint")
    mine_partition = partial(
        mine_branches, supports=supports, schema=to_arrow_schema(schema)
    )
    return (
        rows.select(*branch, "basket", "item", "weight")
        .repartition(task_count(rows.sparkSession, n_pairs, PAIRS_PER_TASK), *branch)
        .sortWithinPartitions(*reversed(branch))
        .mapInArrow(mine_partition, schema)
    )
