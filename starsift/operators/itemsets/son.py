"""The two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A globally frequent itemset is frequent in at least one chunk of the baskets, at a proportionally
scaled support threshold. The first pass mines each chunk for candidates, and the second counts
their support over all baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.itemsets.mining import frequent_itemsets, mine_chunks
from starsift.operators.itemsets.prefix_tree import itemset_support
from starsift.plans.checkpoints import materialize


def hash_to_chunk(basket_col: Column | str, n_chunks: int) -> Column:
    """Return a basket's chunk: just enough leading digits of its id's MD5, modulo ``n_chunks``."""
    hash_prefix = F.substring(F.md5(basket_col), 1, len(f"{n_chunks - 1:x}"))
    return F.conv(hash_prefix, 16, 10).cast("int") % n_chunks


def son_candidates(baskets: DataFrame, support: int, n_chunks: int) -> DataFrame:
    """Run the first pass and return locally frequent itemsets (``chunk, items, local_support``)."""
    require_at_least(1, support=support, n_chunks=n_chunks)
    chunked = materialize(
        baskets.withColumn("chunk", hash_to_chunk("basket", n_chunks))
    )
    chunk_sizes = dict(
        chunked.groupBy("chunk").agg(F.count_distinct("basket")).collect()
    )
    n_baskets = sum(chunk_sizes.values())
    local_supports = [support] * n_chunks
    for chunk, size in chunk_sizes.items():
        local_supports[chunk] = (support * size + n_baskets - 1) // n_baskets
    return mine_chunks(chunked, local_supports).withColumnRenamed(
        "support", "local_support"
    )


def run_son(
    baskets: DataFrame, support: int, n_chunks: int
) -> tuple[DataFrame, DataFrame]:
    """Run both passes and return candidates and frequent itemsets as ``items, set_size, support``.

    With a single chunk, the first pass already counts all baskets, so there are no false positives.
    """
    if n_chunks == 1:
        candidate_counts = materialize(frequent_itemsets(baskets, support))
    else:
        baskets = materialize(baskets)
        candidates = materialize(son_candidates(baskets, support, n_chunks))
        candidate_counts = materialize(
            itemset_support(baskets, candidates).select(
                "items", F.size("items").alias("set_size"), "support"
            )
        )
    return candidate_counts, candidate_counts.filter(F.col("support") >= support)
