"""Jobs over the co-rating graph, which connects users who rated the same businesses."""

from pyspark.sql import DataFrame, SparkSession

from starsift.arguments import require_one_of
from starsift.operators.graph.betweenness import edge_betweenness
from starsift.operators.graph.bridges import biconnected_blocks
from starsift.operators.graph.communities import (
    STOP_RULES,
    girvan_newman,
    list_communities,
    modularity,
)
from starsift.operators.graph.edges import (
    MIN_COMMON,
    co_rating_counts,
    similarity_edges,
)
from starsift.operators.graph.louvain import louvain
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.sources.files import validate_output_path
from starsift.sources.readers import read_interactions
from starsift.sources.reports import write_betweenness_report, write_community_report
from starsift.sources.writers import write_table


def store_edges(
    spark: SparkSession, interactions: str, output: str, min_common: int = MIN_COMMON
) -> DataFrame:
    """Write the table of user pairs with at least ``min_common`` businesses in common."""
    validate_output_path(spark, output, interactions)
    interactions_df = read_interactions(spark, interactions)
    return write_table(co_rating_counts(interactions_df, min_common=min_common), output)


def store_blocks(
    spark: SparkSession, interactions: str, output: str, min_common: int = MIN_COMMON
) -> DataFrame:
    """Write user graph edges with their biconnected components; flag bridges and cut vertices."""
    validate_output_path(spark, output, interactions)
    edges = similarity_edges(
        read_interactions(spark, interactions), min_common=min_common
    )
    return write_table(biconnected_blocks(edges), output)


def report_betweenness(
    spark: SparkSession, interactions: str, output: str, min_common: int = MIN_COMMON
) -> DataFrame:
    """Write the betweenness centrality of every edge in the user graph, in descending order."""
    validate_output_path(spark, output, interactions)
    edges = similarity_edges(
        read_interactions(spark, interactions), min_common=min_common
    )
    scores = materialize(edge_betweenness(edges))
    write_betweenness_report(scores, output)
    return scores


def report_communities(
    spark: SparkSession,
    interactions: str,
    output: str,
    min_common: int = MIN_COMMON,
    stop: str = "first_drop",
) -> DataFrame:
    """Detect user communities with Girvan-Newman and write them in ascending order of size."""
    require_one_of(STOP_RULES, stop=stop)
    validate_output_path(spark, output, interactions)
    edges = similarity_edges(
        read_interactions(spark, interactions), min_common=min_common
    )
    communities = list_communities(girvan_newman(edges, stop))
    write_community_report(communities, output)
    return communities.select(
        "community", "members", "n_members", "place", "modularity"
    )


def report_large_communities(
    spark: SparkSession,
    interactions: str,
    output: str,
    min_common: int = MIN_COMMON,
    seed: int = 0,
) -> DataFrame:
    """Detect and write user communities with Louvain, for graphs too large for Girvan-Newman."""
    validate_output_path(spark, output, interactions)
    edges = materialize(
        similarity_edges(read_interactions(spark, interactions), min_common=min_common)
    )
    members = materialize(louvain(edges, seed=seed))
    membership = members.select("node", "community")
    write_community_report(list_communities(membership), output)
    scores = modularity(edges, membership).select(
        "community", "n_members", "modularity"
    )
    scored = lookup(members, scores, "community").withColumnRenamed("node", "user_id")
    return scored.select("user_id", "degree", "community", "n_members", "modularity")
