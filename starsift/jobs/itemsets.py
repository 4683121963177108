"""Frequent itemset mining jobs over user-business interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of
from starsift.operators.itemsets.baskets import basket_items, qualified_baskets
from starsift.operators.itemsets.derived import itemsets_by_size
from starsift.operators.itemsets.son import run_son
from starsift.sources.files import validate_output_path
from starsift.sources.readers import read_interactions
from starsift.sources.reports import (
    CANDIDATES_HEADING,
    FREQUENT_HEADING,
    write_itemset_report,
)

# Maps each case to its (basket column, item column).
CASES = {1: ("user_id", "business_id"), 2: ("business_id", "user_id")}


def report_frequent_sets(
    spark: SparkSession,
    case: int,
    support: int,
    interactions: str,
    output: str,
    chunks: int = 1,
) -> DataFrame:
    """Report frequent itemsets of businesses per user (case 1) or of users per business (case 2).

    The baskets are split into ``chunks`` chunks, and any itemset that is frequent in one of them is
    a candidate. Each chunk is mined by the whole cluster, so more chunks only add false-positive
    candidates, not parallelism.
    """
    return _report_case(spark, case, support, chunks, interactions, output)[1]


def report_both_passes(
    spark: SparkSession,
    case: int,
    support: int,
    chunks: int,
    interactions: str,
    output: str,
) -> DataFrame:
    """Report both SON passes: itemsets frequent in any chunk, then the globally frequent ones.

    Returns the report as a DataFrame with columns ``section, set_size, place, items``.
    """
    pass_results = _report_case(spark, case, support, chunks, interactions, output)
    candidates, frequent = (
        itemsets_by_size(itemsets).select(
            F.lit(heading.rstrip(":")), "set_size", "place", "items"
        )
        for heading, itemsets in zip(
            (CANDIDATES_HEADING, FREQUENT_HEADING), pass_results
        )
    )
    return candidates.union(frequent).toDF("section", "set_size", "place", "items")


def report_heavy_user_sets(
    spark: SparkSession,
    threshold: int,
    support: int,
    interactions: str,
    output: str,
    chunks: int = 1,
) -> DataFrame:
    """Report frequent business itemsets for users with more than ``threshold`` interactions."""
    require_at_least(0, threshold=threshold)
    require_at_least(1, support=support, chunks=chunks)
    validate_output_path(spark, output, interactions)
    baskets = qualified_baskets(
        read_interactions(spark, interactions), *CASES[1], threshold
    )
    return _mine_and_report(baskets, support, chunks, output)[1]


def _report_case(
    spark: SparkSession,
    case: int,
    support: int,
    chunks: int,
    interactions: str,
    output: str,
) -> tuple[DataFrame, DataFrame]:
    require_one_of(CASES, case=case)
    require_at_least(1, support=support, chunks=chunks)
    validate_output_path(spark, output, interactions)
    baskets = basket_items(read_interactions(spark, interactions), *CASES[case])
    return _mine_and_report(baskets, support, chunks, output)


def _mine_and_report(
    baskets: DataFrame, support: int, chunks: int, output: str
) -> tuple[DataFrame, DataFrame]:
    candidates, frequent = run_son(baskets, support, chunks)
    write_itemset_report(candidates, frequent, output)
    return candidates, frequent
