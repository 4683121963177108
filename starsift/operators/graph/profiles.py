"""Profile users and components by the businesses they rated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup, with_group_size
from starsift.plans.ordering import top_k_per_group


def home_cities(links: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``node, city`` with the city where each user rated the most businesses.

    Null cities are ignored, and ties are broken by city name.
    """
    cities = businesses.select(F.col("business_id").alias("item"), "city").dropna()
    city_counts = lookup(links, cities, "item").groupBy("node", "city").count()
    return top_k_per_group(city_counts, ["node"], [F.desc("count"), "city"], 1).select(
        "node", "city"
    )


def favourite_businesses(
    links: DataFrame, components: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return each component's ``k`` most-rated businesses and the fraction of members who rated each."""
    members = materialize(with_group_size(components, "component", "size"))
    rater_counts = (
        lookup(links, members, "node").groupBy("component", "size", "item").count()
    )
    top_businesses = materialize(
        top_k_per_group(rater_counts, ["component"], [F.desc("count"), "item"], k)
    )
    cities = businesses.select(F.col("business_id").alias("item"), "city")
    return lookup(top_businesses, cities, "item", "left").select(
        "component",
        "place",
        F.col("item").alias("business_id"),
        "city",
        F.col("count").alias("n_members"),
        (F.col("count") / F.col("size")).alias("member_share"),
    )
