"""Results derived from a complete table of frequent itemsets (``items, support``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.ordering import number_rows
from starsift.plans.overlap import tiled_self_join


def extend_itemsets(frequent: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size`` items as unions of two frequent ``size - 1`` itemsets.

    ``n_frequent_subsets`` is the number of a candidate's ``size - 1`` subsets that are frequent.
    Every pair of itemsets that differ in one item yields a candidate, so the join wastes no work.
    """
    require_at_least(2, size=size)
    subsets = materialize(
        _leave_one_out(frequent.select("items").filter(F.size("items") == size - 1))
    )
    union = F.sort_array(F.array_append("a.items", F.col("b.item")))
    n_pairs = F.count("*")
    # A candidate with s frequent subsets is generated by s * (s - 1) / 2 pairs; solve for s.
    n_subsets = F.round((1 + F.sqrt(1 + 8 * n_pairs)) / 2).cast("int")
    return (
        tiled_self_join(subsets, ["rest"], "item")
        .filter(F.col("a.item") < F.col("b.item"))
        .groupBy(union.alias("items"))
        .agg(n_subsets.alias("n_frequent_subsets"))
    )


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """Add ``set_size`` and ``place``, the 1-based sort position among itemsets of the same size."""
    numbered = number_rows(
        itemsets.withColumn("set_size", F.size("items")), ["set_size", "items"]
    )
    offsets = numbered.groupBy("set_size").agg(F.min("row_no").alias("first_no"))
    return (
        lookup(numbered, materialize(offsets), "set_size")
        .withColumn("place", F.col("row_no") - F.col("first_no") + 1)
        .drop("row_no", "first_no")
    )


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    frequent = materialize(frequent)
    non_maximal = (
        _leave_one_out(frequent).select(F.col("rest").alias("items")).distinct()
    )
    return frequent.join(non_maximal.hint("shuffle_hash"), "items", "left_anti")


def association_rules(
    frequent: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return single-consequent ``antecedent -> consequent`` rules with confidence and lift."""
    frequent = materialize(frequent.select("items", "support"))
    rules = _leave_one_out(frequent.filter(F.size("items") > 1))
    antecedents = frequent.toDF("rest", "rest_support")
    consequents = frequent.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("support") / n_baskets).alias("share")
    )
    confidence = F.col("support") / F.col("rest_support")
    confident_rules = lookup(rules, antecedents, "rest").filter(
        confidence >= min_confidence
    )
    return lookup(confident_rules, consequents, "item", keys_like=rules).select(
        F.col("rest").alias("antecedent"),
        F.col("item").alias("consequent"),
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("share")).alias("lift"),
    )


def _leave_one_out(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn("item", F.explode("items"))
    return exploded.withColumn("rest", F.array_remove("items", F.col("item")))
