"""Market-basket and frequent itemset queries over businesses and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import itemsets as jobs
from starsift.operators.itemsets import derived, mining, son
from starsift.operators.itemsets.baskets import (
    basket_items,
    baskets_per_city,
    build_baskets,
)
from starsift.plans.checkpoints import new_checkpoint_path, materialize
from starsift.sources.readers import load_table, table_path
from starsift.sources.reports import format_id_tuple, write_itemsets
from starsift.streaming.feeds import backfill
from starsift.streaming.interactions import track_frequent_pairs

MIN_SUPPORT = 8
HEAVY_USER_ROW_THRESHOLD = 10
HEAVY_USER_MIN_SUPPORT = 5
CITY_PAIR_MIN_SUPPORT = 3
NUM_CHUNKS = 2
MIN_CONFIDENCE = 0.5

_VALID_INTERACTIONS = (
    "(SELECT * FROM interactions WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"
)
_USER_BASKET_ITEMS = (
    f"SELECT DISTINCT user_id AS basket, business_id AS item FROM {_VALID_INTERACTIONS}"
)
_BUSINESS_BASKET_ITEMS = (
    f"SELECT DISTINCT business_id AS basket, user_id AS item FROM {_VALID_INTERACTIONS}"
)
# At each level, extend every occurrence of a frequent itemset with each item in the same basket
# that sorts after its last item.
_APRIORI_TEMPLATE = """
    WITH RECURSIVE held AS MATERIALIZED ({rows}), occurrences AS (
        SELECT chunk, needed, basket, [item] AS items, count(*) OVER (PARTITION BY chunk, item) AS n
        FROM held QUALIFY n >= needed
        UNION ALL
        SELECT o.chunk, o.needed, o.basket, list_append(o.items, h.item),
            count(*) OVER (PARTITION BY o.chunk, o.items, h.item) AS grown
        FROM occurrences o JOIN held h ON h.basket = o.basket AND h.item > o.items[-1]
        QUALIFY grown >= o.needed
    )
    SELECT DISTINCT chunk, items, n AS support FROM occurrences
"""


def _build_frequent_itemsets_sql(baskets_sql: str, support: int) -> str:
    apriori_sql = _APRIORI_TEMPLATE.format(
        rows=f"SELECT 0 AS chunk, {support} AS needed, * FROM ({baskets_sql})"
    )
    return (
        f"SELECT items, len(items)::INTEGER AS set_size, support FROM ({apriori_sql})"
    )


USER_BASKETS_SQL = f"""
    SELECT user_id, list_sort(list(DISTINCT business_id)) AS items,
        count(DISTINCT business_id) AS n_items, count(*) AS n_rows,
        count(*) > {HEAVY_USER_ROW_THRESHOLD} AS qualified
    FROM {_VALID_INTERACTIONS} GROUP BY user_id
"""


def user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a basket of businesses for each user and flag heavy users."""
    baskets_df = build_baskets(
        load_table(spark, folder, "interactions"), "user_id", "business_id"
    )
    return baskets_df.withColumn(
        "qualified", F.col("n_rows") > HEAVY_USER_ROW_THRESHOLD
    )


BUSINESS_BASKETS_SQL = f"""
    SELECT basket AS business_id, list(item ORDER BY item) AS items, count(*) AS n_items
    FROM ({_BUSINESS_BASKET_ITEMS}) GROUP BY basket
"""


def business_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a basket of users for each business."""
    interactions_df = load_table(spark, folder, "interactions")
    return build_baskets(interactions_df, "business_id", "user_id").drop("n_rows")


FREQUENT_BUSINESSES_SQL = f"""
    SELECT item, count(*) AS support FROM ({_USER_BASKET_ITEMS}) GROUP BY item HAVING support >= {MIN_SUPPORT}
"""


def frequent_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the businesses that appear in at least MIN_SUPPORT user baskets."""
    basket_items_df = basket_items(
        load_table(spark, folder, "interactions"), "user_id", "business_id"
    )
    return mining.frequent_items(basket_items_df, MIN_SUPPORT)


FREQUENT_BUSINESS_SETS_SQL = _build_frequent_itemsets_sql(
    _USER_BASKET_ITEMS, MIN_SUPPORT
)


def frequent_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent business itemsets from user baskets and write a report."""
    return jobs.report_frequent_sets(
        spark, 1, MIN_SUPPORT, *_get_io_paths(spark, folder)
    )


FREQUENT_USER_SETS_SQL = _build_frequent_itemsets_sql(
    _BUSINESS_BASKET_ITEMS, MIN_SUPPORT
)


def frequent_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent user itemsets from business baskets and write a report."""
    return jobs.report_frequent_sets(
        spark, 2, MIN_SUPPORT, *_get_io_paths(spark, folder)
    )


HEAVY_USER_SETS_SQL = _build_frequent_itemsets_sql(
    f"{_USER_BASKET_ITEMS} QUALIFY count(*) OVER (PARTITION BY user_id) > {HEAVY_USER_ROW_THRESHOLD}",
    HEAVY_USER_MIN_SUPPORT,
)


def heavy_user_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent business itemsets from heavy users' baskets only and write a report."""
    return jobs.report_heavy_user_sets(
        spark,
        HEAVY_USER_ROW_THRESHOLD,
        HEAVY_USER_MIN_SUPPORT,
        *_get_io_paths(spark, folder),
    )


CANDIDATE_TRIPLES_SQL = f"""
    WITH held AS ({_BUSINESS_BASKET_ITEMS}), pairs AS (
        SELECT a.item AS x, b.item AS y FROM held a JOIN held b USING (basket)
        WHERE a.item <> b.item GROUP BY ALL HAVING count(*) >= {MIN_SUPPORT}
    )
    SELECT list_sort([x, a.y, b.y]) AS items, if(count(*) = 1, 2, 3) AS n_frequent_pairs
    FROM pairs a JOIN pairs b USING (x) WHERE a.y < b.y GROUP BY 1
"""


def extend_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Generate candidate user triples from frequent user pairs."""
    basket_items_df = basket_items(
        load_table(spark, folder, "interactions"), "business_id", "user_id"
    )
    pairs_df = mining.frequent_pairs(materialize(basket_items_df), MIN_SUPPORT)
    triples_df = derived.extend_itemsets(
        pairs_df.select(F.array("item_a", "item_b").alias("items")), 3
    )
    return triples_df.withColumnRenamed("n_frequent_subsets", "n_frequent_pairs")


def _build_chunk_candidates_sql(baskets_sql: str) -> str:
    chunked_sql = f"""
        SELECT *, ceil({MIN_SUPPORT} * count(DISTINCT basket) OVER (PARTITION BY chunk)
            / count(DISTINCT basket) OVER ()) AS needed
        FROM (SELECT ('0x' || md5(basket)[1])::INTEGER % {NUM_CHUNKS} AS chunk, * FROM ({baskets_sql}))
    """
    return f"SELECT chunk, items, support AS local_support FROM ({_APRIORI_TEMPLATE.format(rows=chunked_sql)})"


CHUNK_CANDIDATES_SQL = _build_chunk_candidates_sql(_USER_BASKET_ITEMS)


def chunk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Run SON pass 1: find the business itemsets that are locally frequent in either chunk."""
    return son.son_candidates(
        _load_user_baskets(spark, folder), MIN_SUPPORT, NUM_CHUNKS
    )


CANDIDATE_SUPPORT_SQL = f"""
    WITH members AS (
        SELECT items, unnest(items) AS item
        FROM (SELECT DISTINCT items FROM ({CHUNK_CANDIDATES_SQL}))
    ), containing AS (
        SELECT items FROM members JOIN ({_USER_BASKET_ITEMS}) USING (item)
        GROUP BY items, basket HAVING count(*) = len(items)
    )
    SELECT items, count(*) AS support, count(*) >= {MIN_SUPPORT} AS frequent
    FROM containing GROUP BY items
"""


def candidate_support(spark: SparkSession, folder: str) -> DataFrame:
    """Run SON pass 2: count each candidate's global support and flag the frequent ones."""
    support_df, _ = son.run_son(
        _load_user_baskets(spark, folder), MIN_SUPPORT, NUM_CHUNKS
    )
    return support_df.select(
        "items", "support", (F.col("support") >= MIN_SUPPORT).alias("frequent")
    )


CANDIDATE_AND_FREQUENT_SETS_SQL = f"""
    SELECT section, len(items)::INTEGER AS set_size,
        row_number() OVER (PARTITION BY section, len(items) ORDER BY items) AS place, items
    FROM (
        SELECT 'Candidates' AS section, items FROM ({_build_chunk_candidates_sql(_BUSINESS_BASKET_ITEMS)})
        UNION SELECT 'Frequent Itemsets', items FROM ({FREQUENT_USER_SETS_SQL})
    )
"""


def user_sets_of_both_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate and frequent user itemsets from two-chunk SON and write a report."""
    return jobs.report_both_passes(
        spark, 2, MIN_SUPPORT, NUM_CHUNKS, *_get_io_paths(spark, folder)
    )


REPORT_ENTRIES_SQL = f"""
    SELECT set_size, row_number() OVER (PARTITION BY set_size ORDER BY items) AS place,
        '(''' || array_to_string(items, ''', ''') || ''')' AS entry
    FROM ({FREQUENT_BUSINESS_SETS_SQL})
"""


def report_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Format and rank the frequent business itemsets as report entries and write them as text."""
    frequent_df = materialize(
        mining.frequent_itemsets(_load_user_baskets(spark, folder), MIN_SUPPORT)
    )
    write_itemsets(frequent_df, new_checkpoint_path(spark, "entries"))
    entry_col = format_id_tuple("items").alias("entry")
    return derived.itemsets_by_size(frequent_df).select("set_size", "place", entry_col)


_SUBSETS_CTE = f"""
    WITH frequent AS MATERIALIZED ({FREQUENT_BUSINESS_SETS_SQL}), subsets AS (
        SELECT [other FOR other IN items IF other <> item] AS rest, item, support
        FROM (SELECT *, unnest(items) AS item FROM frequent)
    )
"""
MAXIMAL_SETS_SQL = (
    f"{_SUBSETS_CTE} SELECT * FROM frequent ANTI JOIN subsets ON items = rest"
)


def maximal_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent business itemsets that have no frequent proper superset."""
    frequent_df = mining.frequent_itemsets(
        _load_user_baskets(spark, folder), MIN_SUPPORT
    )
    return derived.maximal_itemsets(frequent_df)


ASSOCIATION_RULES_SQL = f"""{_SUBSETS_CTE}
    SELECT rest AS antecedent, item AS consequent, s.support, s.support / a.support AS confidence,
        confidence * (SELECT count(DISTINCT user_id) FROM {_VALID_INTERACTIONS}) / c.support AS lift
    FROM subsets s JOIN frequent a ON a.items = rest JOIN frequent c ON c.items = [item]
    WHERE confidence >= {MIN_CONFIDENCE}
"""


def business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules of the form "users who rated these businesses also rated that one"."""
    baskets_df = _load_user_baskets(spark, folder)
    n_baskets = baskets_df.select("basket").distinct().count()
    frequent_df = mining.frequent_itemsets(baskets_df, MIN_SUPPORT)
    return derived.association_rules(frequent_df, n_baskets, MIN_CONFIDENCE)


CITY_PAIRS_SQL = f"""
    WITH visits AS (
        SELECT DISTINCT user_id, city, business_id FROM reviews JOIN businesses USING (business_id)
    )
    SELECT a.business_id AS business_a, b.business_id AS business_b, city, count(*) AS support
    FROM visits a JOIN visits b USING (user_id, city) WHERE a.business_id < b.business_id
    GROUP BY ALL HAVING support >= {CITY_PAIR_MIN_SUPPORT}
"""


def city_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequently co-reviewed business pairs within each city."""
    input_dfs = (
        load_table(spark, folder, table_name)
        for table_name in ("reviews", "businesses")
    )
    city_baskets_df = materialize(baskets_per_city(*input_dfs))
    pairs_df = mining.frequent_pairs(
        city_baskets_df, CITY_PAIR_MIN_SUPPORT, scope=["city"]
    )
    return pairs_df.selectExpr(
        "item_a AS business_a", "item_b AS business_b", "city", "support"
    )


FREQUENT_PAIRS_SQL = (
    f"SELECT items, support FROM ({FREQUENT_BUSINESS_SETS_SQL}) WHERE set_size < 3"
)


def frequent_pairs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent businesses and business pairs, updated with each micro-batch."""
    feed = backfill(spark, table_path(folder, "interactions"), "interactions")
    output_path = new_checkpoint_path(spark, "supports")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    return track_frequent_pairs(spark, feed, output_path, checkpoint_path, MIN_SUPPORT)


def _load_user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    interactions_df = load_table(spark, folder, "interactions")
    return materialize(basket_items(interactions_df, "user_id", "business_id"))


def _get_io_paths(spark: SparkSession, folder: str) -> tuple[str, str]:
    return table_path(folder, "interactions"), new_checkpoint_path(spark, "itemsets")
