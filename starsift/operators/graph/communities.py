"""Community detection by edge betweenness (Girvan and Newman, 2004), and modularity scoring.

Modularity is always computed on the original graph and compared at 13 decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_one_of
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.cutting import ties_with
from starsift.operators.graph.edges import degrees
from starsift.operators.graph.schedule import (
    UncutGraph,
    build_cut_schedule,
    prepare_uncut_graph,
)
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import lookup, lookup_endpoints
from starsift.plans.ordering import number_rows, with_running_aggregates

STOP_RULES = ("first_drop", "global")
MODULARITY_DECIMALS = 13
# Early stopping: how many modularity-lowering cuts a task allows before awaiting the global result.
PATIENCE = 4


def girvan_newman(edges: DataFrame, stop: str = "first_drop") -> DataFrame:
    """Detect communities and return ``node, community, modularity`` for the selected round.

    Each round removes all edges tied for the highest betweenness in the whole graph. ``first_drop``
    selects the last round before modularity first decreases. ``global`` removes all edges and
    selects the best round, the latest on ties. The uncut graph is never a candidate. A community
    is identified by its smallest member.
    """
    edges = materialize(edges)
    schedule, rounds = _run_rounds(edges, stop)
    # This also works for first_drop, where modularity only decreases in the last round.
    best_round = rounds.orderBy(F.desc("modularity"), F.desc("round_no")).first()
    best_turn, best_modularity = (
        (best_round.turn, best_round.modularity) if best_round else ([0.0], 0.0)
    )
    remaining_edges = (
        schedule.filter(F.col("turn") > F.lit(best_turn)).select("src", "dst").dropna()
    )
    membership = connected_components(
        remaining_edges, degrees(edges).select("node"), name="community"
    )
    return membership.withColumn("modularity", F.lit(best_modularity))


def trace_girvan_newman(edges: DataFrame, stop: str = "first_drop") -> DataFrame:
    """Return one row per round of ``girvan_newman``, up to and including the stopping round."""
    _, rounds = _run_rounds(materialize(edges), stop)
    return rounds.select(
        F.col("round_no").cast("int"),
        "top_betweenness",
        "n_removed",
        "n_communities",
        "modularity",
    )


def girvan_newman_per_component(edges: DataFrame) -> DataFrame:
    """Run Girvan-Newman on each connected component as an independent graph.

    Splitting a small component never raises the modularity of a huge graph, but it can raise the
    component's own. Each component keeps its best level, the earliest on ties, and may stay unsplit.

    Returns ``node, component, community, modularity``.
    """
    edges = materialize(edges)
    schedule = build_cut_schedule(prepare_uncut_graph(edges, per_component=True).pieces)
    steps = schedule.groupBy("component", "turn").agg(
        F.sum("gain").alias("gain"), F.count("src").alias("n_removed")
    )
    levels = with_running_aggregates(
        steps, ["turn"], {"total": "gain"}, by=["component"]
    )
    best_total = F.greatest(F.max("total"), F.lit(0))
    best_turn = F.min(F.struct(-F.col("total"), "turn"))["turn"]
    best_levels = materialize(
        levels.groupBy("component").agg(
            F.when(best_total > 0, best_turn).otherwise(F.array()).alias("kept_turn"),
            _unscale_modularity(best_total, F.sum("n_removed")).alias("modularity"),
        )
    )
    edges_with_cutoff = materialize(
        lookup(schedule.dropna(subset="src"), best_levels, "component")
    )
    endpoints = F.explode(F.array("src", "dst")).alias("node")
    vertices = edges_with_cutoff.select(endpoints, "component", "modularity").distinct()
    remaining_edges = edges_with_cutoff.filter(
        F.col("turn") > F.col("kept_turn")
    ).select("src", "dst")
    membership = connected_components(remaining_edges, vertices, name="community")
    return membership.select("node", "component", "community", "modularity")


def remove_top_edges(scores: DataFrame) -> DataFrame:
    """Run one round, flagging the edges tied for the highest ``betweenness`` as ``removed``.

    ``separated`` flags the edges whose endpoints end up in different components.
    """
    scores, stats = measure(scores, top=F.max("betweenness"))
    is_removed = ties_with(F.col("betweenness"), stats["top"] or 0)
    flagged = scores.select("src", "dst", is_removed.alias("removed"))
    components = connected_components(flagged.filter(~F.col("removed")))
    is_separated = F.coalesce("src_component", "src") != F.coalesce(
        "dst_component", "dst"
    )
    labelled_edges = lookup_endpoints(flagged, components, "left")
    return labelled_edges.select(*flagged.columns, is_separated.alias("separated"))


def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each community's size, internal edge count, degree sum and ``modularity`` contribution.

    ``membership`` has columns ``node, community``. Vertices missing from it are assigned to the
    null community.
    """
    edges = materialize(edges)
    m = row_count(edges)
    vertices = materialize(degrees(edges).join(membership, "node", "left"))
    internal_edges = (
        lookup_endpoints(edges, vertices.select("node", "community"))
        .filter(F.col("src_community").eqNullSafe(F.col("dst_community")))
        .select(F.col("src_community").alias("community"))
    )
    contribution = F.col("inner_edges") / m - (F.col("degree_sum") / (2 * m)) ** 2
    community_stats, stats = measure(
        vertices.unionByName(internal_edges, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            F.count("node").alias("n_members"),
            F.count_if(F.isnull("node")).alias("inner_edges"),
            F.sum("degree").alias("degree_sum"),
        )
        .withColumn("contribution", contribution),
        total=F.sum("contribution"),
    )
    return community_stats.withColumn(
        "modularity", F.lit(stats["total"]).cast("double")
    )


def list_communities(membership: DataFrame) -> DataFrame:
    """Return one row per ``community`` with its sorted ``members``, ranked by size and then id.

    Other columns of ``membership`` are preserved and must be constant within a community.
    """
    communities = membership.groupBy(
        *[name for name in membership.columns if name != "node"]
    ).agg(
        F.sort_array(F.collect_list("node")).alias("members"),
        F.count("*").alias("n_members"),
    )
    return number_rows(communities, ["n_members", "community"], "place", start=1)


def _unscale_modularity(scaled: Column, n_edges: Column) -> Column:
    return F.round(scaled.cast("double") / (4 * F.pow(n_edges, 2)), MODULARITY_DECIMALS)


def _run_rounds(edges: DataFrame, stop: str) -> tuple[DataFrame, DataFrame]:
    """Return the cut schedule and the round summaries, up to and including the stopping round."""
    require_one_of(STOP_RULES, stop=stop)
    graph = prepare_uncut_graph(edges, per_component=False)
    if stop == "global":
        schedule = build_cut_schedule(graph.pieces)
        return schedule, _summarise_rounds(schedule, graph)
    patience = PATIENCE
    while True:
        schedule = build_cut_schedule(graph.pieces, patience)
        first_pending = (
            schedule.filter("pending").select("turn").orderBy("turn").first()
        )
        final_cuts = (
            schedule.filter(F.col("turn") < F.lit(first_pending.turn))
            if first_pending
            else schedule
        )
        rounds, stats = measure(
            _summarise_rounds(final_cuts, graph),
            stop=F.min(F.when(F.col("fell"), F.col("round_no"))),
        )
        if stats["stop"]:
            return schedule, rounds.filter(F.col("round_no") <= stats["stop"])
        if not first_pending:
            return schedule, rounds
        # Gains elsewhere have offset every loss so far, so continue past the first pending cut.
        patience *= 8


def _summarise_rounds(schedule: DataFrame, graph: UncutGraph) -> DataFrame:
    steps = schedule.groupBy("turn").agg(
        F.lit(1).alias("one"),
        F.max("score").alias("top_betweenness"),
        F.count("src").alias("n_removed"),
        F.sum("n_split").alias("n_split"),
        F.sum(F.col("gain").cast("decimal(38, 0)")).alias("gain"),
    )
    totals = with_running_aggregates(
        steps, ["turn"], {"round_no": "one", "splits": "n_split", "gains": "gain"}
    )
    scaled = F.col("gains") + F.lit(Decimal(graph.scaled_modularity))
    modularity_after = _unscale_modularity(scaled, F.lit(graph.n_edges))
    modularity_before = _unscale_modularity(
        scaled - F.col("gain"), F.lit(graph.n_edges)
    )
    return totals.withColumns(
        {
            "n_communities": F.col("splits") + graph.n_components,
            "modularity": modularity_after,
            "fell": (F.col("round_no") > 1) & (modularity_after < modularity_before),
        }
    )
