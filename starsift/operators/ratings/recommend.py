"""Exact top-k recommendations of unrated businesses, without a full user-business cross join.

A user's ranking depends only on the direction of their factor vector, so users are clustered into
narrow cones, and each cone gets a shortlist of the businesses with the highest score upper bounds.
A user's top k is final once the k-th score reaches the upper bound for all businesses outside the
shortlist. The remaining users are retried with narrower cones and longer shortlists.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import array_literal
from starsift.operators.ratings.cones import Cones, normalise_rows, nearest_axis
from starsift.operators.ratings.model import (
    PAIR_KEY,
    dot,
    select_factors,
    filter_valid_ratings,
)
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import expand, lookup
from starsift.plans.ordering import top_k_per_group
from starsift.plans.prefilter import prefiltered_anti_join

N_CONES = 256
SHORTLIST_FACTOR = 3
SHORTLIST_GROWTH = 8
ROUNDING_TOLERANCE = 1e-9


def recommend(model: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring unrated businesses for each user in the model."""
    require_at_least(1, k=k)
    users = materialize(select_factors(model, "user"))
    businesses = select_factors(model, "business")
    rated_pairs = filter_valid_ratings(ratings).select(*PAIR_KEY)
    output_cols = (
        "user_id",
        "place",
        "business_id",
        "score",
        "user_factors",
        "business_factors",
    )
    if not row_count(users):
        empty_df = users.unionByName(businesses, allowMissingColumns=True)
        return empty_df.withColumns({"place": F.lit(1), "score": F.lit(0.0)}).select(
            *output_cols
        )

    vectors = materialize(businesses.select("business_factors").distinct())
    results = []
    base_size = SHORTLIST_FACTOR * k
    scale = 1
    while row_count(users):
        clustered_users, cones = _group_into_cones(users)
        cutoffs = _estimate_cutoffs(vectors, cones, base_size, scale)
        max_duplicates = base_size * scale
        shortlists, maybe_truncated = _build_shortlists(
            businesses, cones, cutoffs, max_duplicates
        )
        excluded = lookup(
            rated_pairs, shortlists, "business_id", "left_semi"
        ).distinct()
        top_k = _select_top_candidates(
            clustered_users, shortlists, excluded, cones.axes.shape[1], k
        )

        retry_users = _find_incomplete_users(
            clustered_users, top_k.filter(F.col("place") == k), cutoffs
        )
        if maybe_truncated:
            # Dropping duplicate vectors only affects users who rated most of the retained ones.
            heavy_raters = (
                excluded.groupBy("user_id")
                .count()
                .filter(F.col("count") > max_duplicates - k)
            )
            retry_users = retry_users.union(heavy_raters.select("user_id"))
        users = materialize(users.join(retry_users, "user_id", "left_semi"))
        results.append(top_k.join(users, "user_id", "left_anti").select(*output_cols))
        scale *= SHORTLIST_GROWTH
    return reduce(DataFrame.union, results)


def _group_into_cones(users: DataFrame) -> tuple[DataFrame, Cones]:
    """Cluster users around sampled user directions, so cones are narrow in dense regions."""
    sampled_users = users.orderBy(F.xxhash64("user_id")).limit(N_CONES).collect()
    axes = normalise_rows(np.array([user.user_factors for user in sampled_users]))
    schema = "user_id string, user_factors array<double>, cone bigint, spread double"
    clustered_users = materialize(
        users.mapInArrow(partial(nearest_axis, axes=axes), schema)
    )
    radii = dict(clustered_users.groupBy("cone").agg(F.max("spread")).collect())
    return clustered_users, Cones(
        axes, np.array([radii.get(cone, 0.0) for cone in range(len(axes))])
    )


def _estimate_cutoffs(
    vectors: DataFrame, cones: Cones, base_size: int, scale: int
) -> np.ndarray:
    """Estimate, per cone, the score upper bound reached by about ``base_size * scale`` vectors.

    Uses a ``1 / scale`` sample of the business vectors. The final results are exact for any cutoff.
    """
    upper_bounds = vectors.sample(1 / scale, seed=0).mapInArrow(
        partial(cones.highest_ceilings, count=base_size), "cone bigint, ceiling double"
    )
    ranked = top_k_per_group(upper_bounds, ["cone"], [F.desc("ceiling")], base_size)
    cutoff_by_cone = dict(
        ranked.filter(F.col("place") == base_size).select("cone", "ceiling").collect()
    )
    return np.array(
        [cutoff_by_cone.get(cone, -np.inf) for cone in range(len(cones.axes))]
    )


def _build_shortlists(
    businesses: DataFrame, cones: Cones, cutoffs: np.ndarray, max_duplicates: int
) -> tuple[DataFrame, bool]:
    """Return each cone's candidates, and whether any with duplicate factors may be omitted."""
    schema = "business_id string, business_factors array<double>, cone bigint"
    candidates = businesses.mapInArrow(
        partial(cones.shortlist, cutoffs=cutoffs), schema
    )
    shortlists, stats = measure(
        top_k_per_group(
            candidates,
            ["cone", "business_factors"],
            ["business_id"],
            max_duplicates,
            "twin",
        ),
        n_full=F.count_if(F.col("twin") == max_duplicates),
    )
    return shortlists.drop("twin"), stats["n_full"] > 0


def _select_top_candidates(
    clustered_users: DataFrame,
    shortlists: DataFrame,
    excluded: DataFrame,
    rank: int,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` shortlisted businesses that are not in ``excluded``.

    Only a user's top candidates per task, and those they may have rated, are shuffled.
    """
    terms = (f"user_factors[{i}] * business_factors[{i}]" for i in range(rank))
    pair = F.struct(
        *[F.col(name).cast("string").alias(name) for name in PAIR_KEY]
    ).alias("pair")
    candidates = expand(clustered_users, shortlists, "cone").select(
        pair, "user_factors", "business_factors"
    )
    scored = prefiltered_anti_join(
        candidates, materialize(excluded.select(pair)), "pair"
    ).select(
        "pair.*",
        "user_factors",
        "business_factors",
        F.expr(" + ".join(terms)).alias("score"),
    )
    return materialize(
        top_k_per_group(scored, ["user_id"], [F.desc("score"), "business_id"], k)
    )


def _find_incomplete_users(
    clustered_users: DataFrame, kth_results: DataFrame, cutoffs: np.ndarray
) -> DataFrame:
    """Return users whose top k could still include a business below their cone's cutoff."""
    cutoff = array_literal(cutoffs, "double")[F.col("cone")]
    max_pruned_score = cutoff * F.sqrt(dot("user_factors", "user_factors"))
    return (
        clustered_users.filter(cutoff > float("-inf"))
        .join(kth_results.select("user_id", "score"), "user_id", "left")
        .filter(
            F.isnull("score") | (F.col("score") < max_pruned_score - ROUNDING_TOLERANCE)
        )
        .select("user_id")
    )
