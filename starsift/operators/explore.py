"""Counts, averages and top-k rankings over reviews.

Reviews are pre-aggregated to one row per key before they are joined or ranked, so a hot business or
user does not skew the shuffle. Ties are always broken by key, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import finite_or_null, is_finite
from starsift.functions.times import extract_year
from starsift.operators.sketches.distinct import user_sketch
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import lookup
from starsift.plans.ordering import number_rows, top_k_per_group, top_k_rows


def count_reviews(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, including duplicates."""
    return df.agg(F.count("*").alias("n_reviews"))


def count_in_year(
    df: DataFrame, date_col: str = "review_date", year: int = 2018
) -> DataFrame:
    """Return a single row with the count of rows whose date string starts with ``year``."""
    # The prefix filter is logically redundant, but only it is pushed down to skip Parquet row groups.
    return count_reviews(
        df.filter(
            F.col(date_col).startswith(f"{year:04d}") & (extract_year(date_col) == year)
        )
    )


def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the exact count of distinct non-null keys."""
    return df.agg(F.count_distinct(key).alias("n_distinct"))


def top_k_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null keys, with their count ``n`` and rank ``place``."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return top_k_rows(counts, [F.desc("n"), key], k)


def review_summary(reviews: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """Compute one row of totals and the top ``k`` users and businesses in a single scan."""
    in_year = (extract_year("review_date") == year).alias("in_year")
    ids = reviews.select(in_year, "user_id", "business_id").unpivot(
        "in_year", None, "kind", "id"
    )
    is_user = F.col("kind") == "user_id"
    has_id = F.col("id").isNotNull()
    counts, totals = measure(
        ids.groupBy("kind", "id").agg(
            F.count("*").alias("n"), F.count_if("in_year").alias("m")
        ),
        reviews=F.sum(F.when(is_user, F.col("n"))),
        in_year=F.sum(F.when(is_user, F.col("m"))),
        users=F.count_if(is_user & has_id),
        businesses=F.count_if(~is_user & has_id),
    )
    total_cols = {
        name: F.lit(value or 0).cast("bigint") for name, value in totals.items()
    }
    top_k = _top_k_counts(counts.filter(is_user), k).union(
        _top_k_counts(counts.filter(~is_user), k)
    )
    return top_k.agg(
        total_cols["reviews"].alias("n_review"),
        total_cols["in_year"].alias(f"n_review_{year}"),
        total_cols["users"].alias("n_user"),
        _collect_ranked_list(is_user).alias(f"top{k}_user"),
        total_cols["businesses"].alias("n_business"),
        _collect_ranked_list(~is_user).alias(f"top{k}_business"),
    )


def _top_k_counts(counts: DataFrame, k: int) -> DataFrame:
    return counts.filter(F.col("id").isNotNull()).orderBy(F.desc("n"), "id").limit(k)


def _collect_ranked_list(condition: Column) -> Column:
    """Collect the ``id, n`` rows matching ``condition`` into an array, highest count first."""
    entry = F.when(condition, F.struct((-F.col("n")).alias("negated"), "id"))
    return F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda e: F.struct(e["id"].alias("id"), (-e["negated"]).alias("n")),
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Return the review count, distinct user and business counts, and mean stars per year.

    Undated reviews are grouped under a null year.
    """
    return reviews.groupBy(extract_year("review_date").alias("review_year")).agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg(finite_or_null("stars")).alias("mean_stars"),
    )


def profile_partitions(df: DataFrame) -> DataFrame:
    """Return a single row with the partition count and sizes, including empty partitions."""
    rows = df.select(F.spark_partition_id().alias("partition"), F.lit(1).alias("n"))
    return _summarise_partition_counts(rows, df.rdd.getNumPartitions())


def _summarise_partition_counts(counts: DataFrame, n_partitions: int) -> DataFrame:
    zero_counts = counts.sparkSession.range(n_partitions, numPartitions=1).withColumn(
        "n", F.lit(0)
    )
    sizes = (
        counts.select("partition", "n").union(zero_counts).groupBy("partition").sum("n")
    )
    return sizes.toDF("partition", "n").agg(
        F.lit(n_partitions).alias("n_partition"),
        F.sort_array(F.collect_list(F.struct("partition", "n")))["n"].alias("n_items"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_total"),
    )


def repartitioned_top_k(
    df: DataFrame, n_partitions: int, key: str, k: int = 10
) -> DataFrame:
    """Run ``top_k_by_count`` after a round-robin repartition into ``n_partitions``."""
    require_at_least(1, n_partitions=n_partitions)
    return top_k_by_count(df.select(key).repartition(n_partitions), key, k)


def compare_partitioning(
    reviews: DataFrame, n_partitions: int, k: int = 10
) -> DataFrame:
    """Compare partition sizes and top businesses before and after repartitioning.

    The input layout is reported as ``default`` and the repartitioned one as ``customized``.
    """

    def profile_layout(layout: str, ids: DataFrame, partition_count: int) -> DataFrame:
        with_partition = ids.withColumn("partition", F.spark_partition_id())
        counts = materialize(
            with_partition.groupBy("partition", "id").agg(F.count("*").alias("n"))
        )
        top_k = _top_k_counts(counts.groupBy("id").agg(F.sum("n").alias("n")), k)
        ranked = (
            top_k.agg(_collect_ranked_list(F.lit(True)))
            .scalar()
            .alias(f"top{k}_business")
        )
        return _summarise_partition_counts(counts, partition_count).select(
            F.lit(layout).alias("layout"), "*", ranked
        )

    business_ids = reviews.select(F.col("business_id").alias("id"))
    baseline = profile_layout(
        "default", business_ids, business_ids.rdd.getNumPartitions()
    )
    return baseline.union(
        profile_layout(
            "customized", business_ids.repartition(n_partitions), n_partitions
        )
    )


def join_dimension(facts: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Join facts to a dimension with a skew-safe inner join.

    Unmatched rows are dropped, and duplicate dimension keys multiply rows.
    """
    return lookup(facts, dimension, on)


def average_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``n``, ``total`` and ``mean`` of the finite values in each group that has any."""
    totals = df.filter(is_finite(value_col)).select(
        group_col, F.lit(1).alias("n"), df[value_col].alias("total")
    )
    return roll_up_averages(totals, group_col)


def roll_up_averages(averages: DataFrame, group_col: str) -> DataFrame:
    """Roll averages up to coarser groups, weighting each by its row count."""
    return (
        averages.groupBy(group_col)
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def rank_groups(averages: DataFrame, group_col: str) -> DataFrame:
    """Rank all groups by descending ``mean``, starting at 1."""
    return number_rows(averages, _mean_desc_order(group_col), "place", start=1)


def top_groups(averages: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of ``rank_groups`` without a full sort."""
    return top_k_rows(averages, _mean_desc_order(group_col), k)


def _mean_desc_order(group_col: str) -> list[Column]:
    return [F.desc("mean"), F.asc_nulls_last(group_col)]


def city_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Average review stars per city, with the same output as ``average_by_group``.

    A review counts once per matching business row.
    """
    business_counts = businesses.groupBy("business_id", "city").agg(
        F.count("*").alias("times")
    )
    joined = average_by_group(reviews, "business_id", "stars").join(
        business_counts, "business_id"
    )
    weighted_cols = {name: F.col(name) * F.col("times") for name in ("n", "total")}
    return roll_up_averages(joined.withColumns(weighted_cols), "city")


def top_businesses_by_city(
    reviews: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return each city's ``k`` most reviewed businesses, with the mean of their finite stars."""
    review_stats = reviews.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"),
        F.avg(finite_or_null("stars")).alias("mean_stars"),
    )
    top_k = top_k_per_group(
        review_stats.join(businesses, "business_id"),
        ["city"],
        [F.desc("n_reviews"), "business_id"],
        k,
    )
    return top_k.select(
        "business_id", "business_name", "city", "place", "n_reviews", "mean_stars"
    )


def reviews_with_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Enrich reviews with year, city and the business's published stars, dropping the text."""
    review_facts = reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        extract_year("review_date").alias("review_year"),
    )
    business_dim = businesses.select(
        "business_id", "city", F.col("stars").alias("business_stars")
    )
    enriched = join_dimension(review_facts, business_dim, "business_id")
    return enriched.select(*review_facts.columns, "city", "business_stars")


def approx_users_by_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct users per city. Only sketches are shuffled by city."""
    non_null_ids = reviews.select("user_id", "business_id").dropna()
    enriched = join_dimension(
        non_null_ids, businesses.select("business_id", "city"), "business_id"
    )
    return enriched.groupBy("city").agg(
        F.count("*").alias("n_reviews"),
        F.hll_sketch_estimate(user_sketch()).alias("approx_users"),
    )
