"""Compare query results against their reference SQL."""

import pytest

from starsift.queries import (
    clustering,
    graph,
    itemsets,
    loading,
    ratings,
    reviews,
    traffic,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    reviews.count_reviews: reviews.REVIEW_COUNT_SQL,
    reviews.count_reviews_of_2018: reviews.REVIEWS_OF_2018_SQL,
    reviews.count_users: reviews.USER_COUNT_SQL,
    reviews.top_users: reviews.TOP_USERS_SQL,
    reviews.top_businesses_rebalanced: reviews.TOP_BUSINESSES_SQL,
    reviews.review_summary: reviews.REVIEW_SUMMARY_SQL,
    reviews.reviews_per_year: reviews.REVIEWS_PER_YEAR_SQL,
    reviews.city_stars_stream: reviews.CITY_TOTALS_SQL,
    reviews.city_ranking: reviews.CITY_RANKING_SQL,
    reviews.top_cities: reviews.TOP_CITIES_SQL,
    reviews.top_businesses_by_city: reviews.TOP_BUSINESSES_BY_CITY_SQL,
    reviews.reviews_with_city: reviews.REVIEWS_WITH_CITY_SQL,
    reviews.missing_keys: reviews.MISSING_KEYS_SQL,
    loading.load_review_json: loading.PARSED_REVIEWS_SQL,
    loading.load_user_averages_json: loading.USER_AVERAGES_SQL,
    loading.merge_business_json: loading.MERGED_BUSINESSES_SQL,
    loading.refresh_user_averages: loading.REFRESHED_AVERAGES_SQL,
    loading.city_stars_from_raw_json: loading.RAW_CITY_STARS_SQL,
    loading.load_rating_csv: loading.PARSED_RATINGS_SQL,
    loading.load_point_csv: loading.PARSED_POINTS_SQL,
    itemsets.user_baskets: itemsets.USER_BASKETS_SQL,
    itemsets.business_baskets: itemsets.BUSINESS_BASKETS_SQL,
    itemsets.frequent_businesses: itemsets.FREQUENT_BUSINESSES_SQL,
    itemsets.frequent_business_sets: itemsets.FREQUENT_BUSINESS_SETS_SQL,
    itemsets.frequent_user_sets: itemsets.FREQUENT_USER_SETS_SQL,
    itemsets.heavy_user_business_sets: itemsets.HEAVY_USER_SETS_SQL,
    itemsets.extend_user_pairs: itemsets.CANDIDATE_TRIPLES_SQL,
    itemsets.chunk_candidates: itemsets.CHUNK_CANDIDATES_SQL,
    itemsets.candidate_support: itemsets.CANDIDATE_SUPPORT_SQL,
    itemsets.user_sets_of_both_passes: itemsets.CANDIDATE_AND_FREQUENT_SETS_SQL,
    itemsets.report_entries: itemsets.REPORT_ENTRIES_SQL,
    itemsets.maximal_business_sets: itemsets.MAXIMAL_SETS_SQL,
    itemsets.business_rules: itemsets.ASSOCIATION_RULES_SQL,
    itemsets.city_business_pairs: itemsets.CITY_PAIRS_SQL,
    itemsets.frequent_pairs_stream: itemsets.FREQUENT_PAIRS_SQL,
    graph.co_rating_counts: graph.CO_RATING_COUNTS_SQL,
    graph.similarity_edges: graph.EDGES_SQL,
    graph.user_adjacency: graph.ADJACENCY_SQL,
    graph.user_components: graph.COMPONENTS_SQL,
    graph.home_city_modularity: graph.HOME_CITY_MODULARITY_SQL,
    graph.component_favourites: graph.TOP_BUSINESSES_BY_COMPONENT_SQL,
    graph.rating_graph_blocks: graph.BICONNECTED_COMPONENTS_SQL,
    graph.user_groups_stream: graph.COMPONENT_MEMBERS_SQL,
    ratings.index_rating_ids: ratings.DENSE_IDS_SQL,
    ratings.cold_start_predictions: ratings.COLD_START_SQL,
    ratings.fallback_error_by_city: ratings.FALLBACK_ERROR_SQL,
    clustering.label_summaries: clustering.LABEL_SUMMARIES_SQL,
    clustering.nearest_embedding_cluster: clustering.NEAREST_EMBEDDING_SQL,
    clustering.route_points: clustering.ROUTES_SQL,
    clustering.absorb_side_clusters: clustering.ASSIGNED_LABELS_SQL,
    clustering.grow_clusters_stream: clustering.UPDATED_CLUSTERS_SQL,
    traffic.user_hash_positions: traffic.HASH_POSITIONS_SQL,
    traffic.filter_bits: traffic.BLOOM_FILTER_BITS_SQL,
    traffic.filter_bits_stream: traffic.BLOOM_FILTER_BITS_SQL,
    traffic.probe_arrivals: traffic.BLOOM_PROBES_SQL,
    traffic.false_positive_rate: traffic.FALSE_POSITIVE_RATE_SQL,
    traffic.false_positive_rate_stream: traffic.FALSE_POSITIVE_RATE_SQL,
    traffic.trailing_zero_estimates: traffic.TRAILING_ZERO_ESTIMATES_SQL,
    traffic.trailing_zero_estimates_stream: traffic.TRAILING_ZERO_ESTIMATES_SQL,
    traffic.window_users: traffic.WINDOW_USERS_SQL,
    traffic.window_users_stream: traffic.WINDOW_USERS_SQL,
    traffic.window_top_users_stream: traffic.WINDOW_TOP_USERS_SQL,
    traffic.traffic_profile: traffic.TRAFFIC_PROFILE_SQL,
    traffic.land_user_stream: traffic.LANDED_ARRIVALS_SQL,
    traffic.first_seen_stream: traffic.FIRST_SEEN_SQL,
    traffic.number_arrivals: traffic.ARRIVAL_NUMBERS_SQL,
    traffic.running_distinct: traffic.RUNNING_DISTINCT_SQL,
    traffic.running_distinct_stream: traffic.RUNNING_DISTINCT_SQL,
    traffic.reservoir: traffic.RESERVOIR_SQL,
    traffic.reservoir_snapshots: traffic.RESERVOIR_SNAPSHOTS_SQL,
    traffic.reservoir_snapshots_stream: traffic.RESERVOIR_SNAPSHOTS_SQL,
}


@pytest.mark.parametrize("data", ["folder", "awkward_folder"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, data):
    path = request.getfixturevalue(data)
    assert_matches_sql(query(spark, path), path, REFERENCE_SQL_BY_QUERY[query])
