"""Queries over the similarity graph of users with at least seven businesses in common."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import graph as jobs
from starsift.operators.graph import betweenness, communities, edges, profiles
from starsift.operators.graph.components import connected_components
from starsift.plans.checkpoints import new_checkpoint_path, materialize
from starsift.plans.joins import lookup, with_group_size
from starsift.plans.overlap import overlap_pairs
from starsift.sources.readers import load_table, table_path
from starsift.streaming.feeds import backfill
from starsift.streaming.interactions import track_user_groups

_GRAPH_CTE = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT user_id, business_id FROM interactions
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    ), shared AS (
        SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_common
        FROM links a JOIN links b USING (business_id) WHERE a.user_id < b.user_id GROUP BY ALL
    ), edges AS MATERIALIZED (
        SELECT * FROM shared WHERE n_common >= {edges.MIN_COMMON}
    ), arcs AS MATERIALIZED (
        SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges
    )
"""
_COMPONENTS_CTE = f"""{_GRAPH_CTE}, reachable AS (
        SELECT src AS user_id, src AS other FROM arcs
        UNION SELECT user_id, dst FROM reachable JOIN arcs ON src = other
    ), grouped AS (
        SELECT user_id, min(other) AS component, count(*) AS size FROM reachable GROUP BY user_id
    )
"""

CO_RATING_COUNTS_SQL = f"{_GRAPH_CTE} SELECT * FROM shared WHERE n_common >= 2"


def co_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count co-rated businesses for each pair of users with at least two in common."""
    return edges.co_rating_counts(
        load_table(spark, folder, "interactions"), min_common=2
    )


EDGES_SQL = f"{_GRAPH_CTE} SELECT * FROM edges"


def similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the edges of the similarity graph."""
    return jobs.store_edges(
        spark, table_path(folder, "interactions"), new_checkpoint_path(spark, "edges")
    )


ADJACENCY_SQL = f"""{_GRAPH_CTE}
    SELECT src AS user_id, list(dst ORDER BY dst) AS neighbours, count(*) AS degree
    FROM arcs GROUP BY src
"""


def user_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's adjacency list and degree."""
    return edges.adjacency(_edges(spark, folder)).withColumnRenamed("node", "user_id")


def shortest_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance, shortest-path count and parents for each pair of connected users."""
    return betweenness.shortest_path_counts(_edges(spark, folder))


def edge_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each root user's contribution to the betweenness of each edge."""
    return betweenness.edge_credits(_edges(spark, folder))


def edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the betweenness of every edge and write a ranked report."""
    output_path = new_checkpoint_path(spark, "betweenness")
    return jobs.report_betweenness(
        spark, table_path(folder, "interactions"), output_path
    )


def approx_edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the betweenness of every edge from a sample of root nodes."""
    return betweenness.approx_edge_betweenness(_edges(spark, folder)).drop("n_roots")


def remove_top_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Run one Girvan-Newman step, flagging the removed edges and those that split a component."""
    return communities.remove_top_edges(
        betweenness.edge_betweenness(_edges(spark, folder))
    )


# Two edges are in the same biconnected component if removing any single node never separates them.
BICONNECTED_COMPONENTS_SQL = f"""{_GRAPH_CTE.replace("interactions", "ratings")}, flooded AS (
        SELECT src AS gone, dst AS start, dst AS node FROM arcs
        UNION SELECT gone, start, dst FROM flooded JOIN arcs ON src = node WHERE dst <> gone
    ), sides AS MATERIALIZED (
        SELECT gone, node, min(start) AS side, count(*) OVER (PARTITION BY gone, side) AS size,
            size < count(*) OVER (PARTITION BY gone) AS is_cut
        FROM flooded GROUP BY gone, node
    ), signed AS (
        SELECT src, dst, md5(list([gone, side] ORDER BY gone)::VARCHAR) AS block
        FROM (SELECT src, dst, unnest([src, dst]) AS node FROM edges) JOIN sides USING (node)
        WHERE node = src OR gone = src GROUP BY src, dst
    )
    SELECT src, dst, (min([src, dst]) OVER own)[1] AS block_src,
        (min([src, dst]) OVER own)[2] AS block_dst, count(*) OVER own AS block_edges,
        if(block_edges = 1, a.size * b.size, 0) AS pairs_separated,
        a.is_cut AS src_is_cut, b.is_cut AS dst_is_cut
    FROM signed
    JOIN sides a ON (a.gone, a.node) = (src, dst) JOIN sides b ON (b.gone, b.node) = (dst, src)
    WINDOW own AS (PARTITION BY block)
"""


def rating_graph_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the ratings graph's biconnected components, bridges and cut vertices."""
    return jobs.store_blocks(
        spark, table_path(folder, "ratings"), new_checkpoint_path(spark, "blocks")
    )


def large_graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's community in the dense ratings graph and write the member lists."""
    output_path = new_checkpoint_path(spark, "communities")
    return jobs.report_large_communities(
        spark, table_path(folder, "ratings"), output_path
    )


def detect_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the communities at the first local modularity maximum and write the member lists."""
    output_path = new_checkpoint_path(spark, "communities")
    return jobs.report_communities(
        spark, table_path(folder, "interactions"), output_path
    )


def community_cut_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace edges removed, communities and modularity per step until modularity first decreases."""
    return communities.trace_girvan_newman(_edges(spark, folder))


def best_modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's community at the global modularity maximum."""
    members_df = communities.girvan_newman(_edges(spark, folder), stop="global")
    with_size_df = with_group_size(
        members_df.withColumnRenamed("node", "user_id"), "community", "n_members"
    )
    return with_size_df.select("user_id", "community", "n_members", "modularity")


def communities_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's community, running Girvan-Newman separately per connected component."""
    return communities.girvan_newman_per_component(
        _edges(spark, folder)
    ).withColumnRenamed("node", "user_id")


COMPONENTS_SQL = f"""{_COMPONENTS_CTE}
    SELECT user_id, coalesce(component, user_id) AS component, coalesce(size, 1) AS component_size
    FROM (SELECT DISTINCT user_id FROM links) LEFT JOIN grouped USING (user_id)
"""


def user_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's connected component and its size; isolated users are singletons."""
    links_df, edges_df = _load_links_and_edges(spark, folder)
    components_df = connected_components(edges_df, links_df.select("node").distinct())
    return with_group_size(
        components_df.toDF("user_id", "component"), "component", "component_size"
    )


HOME_CITY_MODULARITY_SQL = f"""{_GRAPH_CTE}, homes AS (
        SELECT user_id, city FROM links JOIN businesses USING (business_id)
        WHERE city IS NOT NULL GROUP BY user_id, city
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) = 1
    ), terms AS (
        SELECT a.city, count(DISTINCT src) AS n_users,
            count(*) FILTER (a.city IS NOT DISTINCT FROM b.city AND src < dst) AS inner_edges,
            count(*) AS degree_sum, (SELECT count(*) FROM edges) AS m
        FROM arcs LEFT JOIN homes a ON a.user_id = src LEFT JOIN homes b ON b.user_id = dst
        GROUP BY a.city
    )
    SELECT * EXCLUDE m, inner_edges / m - (degree_sum / (2 * m)) ^ 2 AS contribution,
        sum(inner_edges / m - (degree_sum / (2 * m)) ^ 2) OVER () AS modularity
    FROM terms
"""


def home_city_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the modularity of grouping users by home city, with each city's contribution."""
    links_df, edges_df = _load_links_and_edges(spark, folder)
    vertex_links_df = lookup(links_df, edges.degrees(edges_df), "node", "left_semi")
    home_cities_df = profiles.home_cities(
        vertex_links_df, load_table(spark, folder, "businesses")
    )
    modularity_df = communities.modularity(
        edges_df, home_cities_df.withColumnRenamed("city", "community")
    )
    return modularity_df.withColumnsRenamed(
        {"community": "city", "n_members": "n_users"}
    )


TOP_BUSINESSES_BY_COMPONENT_SQL = f"""{_COMPONENTS_CTE}
    SELECT component,
        row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, business_id)::INTEGER
            AS place,
        business_id, city, count(*) AS n_members, count(*) / size AS member_share
    FROM grouped JOIN links USING (user_id) LEFT JOIN businesses USING (business_id)
    GROUP BY component, size, business_id, city QUALIFY place <= 10
"""


def component_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten businesses rated by the most members of each connected component."""
    links_df, edges_df = _load_links_and_edges(spark, folder)
    businesses_df = load_table(spark, folder, "businesses")
    return profiles.favourite_businesses(
        links_df, connected_components(edges_df), businesses_df
    )


COMPONENT_MEMBERS_SQL = f"""{_COMPONENTS_CTE}
    SELECT component, list_sort(list(DISTINCT user_id)) AS members, size AS n_members,
        count(*) // 2 AS n_edges
    FROM grouped JOIN arcs ON src = user_id GROUP BY component, size
"""


def user_groups_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components and their members, updated with each micro-batch."""
    feed = backfill(spark, table_path(folder, "interactions"), "interactions")
    output_path = new_checkpoint_path(spark, "groups")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    return track_user_groups(spark, feed, output_path, checkpoint_path)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges.similarity_edges(load_table(spark, folder, "interactions"))


def _load_links_and_edges(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    links_df = materialize(
        edges.distinct_links(load_table(spark, folder, "interactions"))
    )
    return links_df, materialize(
        overlap_pairs(links_df, edges.MIN_COMMON).select("src", "dst")
    )
