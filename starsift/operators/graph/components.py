"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each task contracts its local batches of edges, every vertex takes the highest-priority leader
proposed by any batch, and the graph of leaders is contracted recursively. The graph shrinks
geometrically regardless of its diameter, and a high-degree vertex's edges are never shuffled to a
single partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.tasks import local_leaders
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import lookup, lookup_endpoints

BLOCK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None, name: str = "component"
) -> DataFrame:
    """Return ``node, component`` for every edge endpoint, using the smallest member as the label.

    If ``vertices`` is given, its rows are labelled instead, and an isolated ``node`` forms its own
    component.
    """
    labels, has_min_labels = _contract_components(materialize(edges), depth=0)
    if not has_min_labels:
        min_ids = materialize(
            labels.groupBy("leader").agg(F.min("node").alias("smallest"))
        )
        labels = materialize(
            lookup(labels, min_ids, "leader").select("node", "smallest")
        )
    labels = labels.toDF("node", name)
    if vertices is None:
        return labels
    return vertices.join(labels, "node", "left").withColumn(
        name, F.coalesce(name, "node")
    )


def _contract_components(edges: DataFrame, depth: int) -> tuple[DataFrame, bool]:
    """Return ``node, leader`` with one leader per component, and whether one pass converged."""
    # Equal priorities at depth 0 elect the smallest id, so a single pass needs no relabelling.
    priorities = [
        (F.xxhash64(F.lit(depth), endpoint) if depth else F.lit(0)).alias(
            f"{endpoint}_priority"
        )
        for endpoint in ("src", "dst")
    ]
    id_type = edges.schema["src"].dataType.simpleString()
    candidates = (
        edges.select("src", "dst", *priorities)
        .coalesce(row_count(edges) // BLOCK_EDGES + 1)
        .mapInArrow(
            partial(local_leaders, block_edges=BLOCK_EDGES),
            f"node {id_type}, priority bigint, leader {id_type}",
        )
    )
    elected, stats = measure(
        candidates.groupBy("node").agg(
            F.min(F.struct("priority", "leader"))["leader"].alias("leader"),
            (F.min("leader") != F.max("leader")).alias("contested"),
        ),
        n_contested=F.count_if("contested"),
    )
    leaders = elected.select("node", "leader")
    if not stats["n_contested"]:
        return leaders, True

    leader_cols = "src_leader", "dst_leader"
    contracted_edges = (
        lookup_endpoints(edges.select("src", "dst"), leaders)
        .select(
            F.least(*leader_cols).alias("src"), F.greatest(*leader_cols).alias("dst")
        )
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    root_leaders, _ = _contract_components(materialize(contracted_edges), depth + 1)
    resolved = lookup(leaders, root_leaders.toDF("leader", "top"), "leader", "left")
    return (
        materialize(
            resolved.select("node", F.coalesce("top", "leader").alias("leader"))
        ),
        False,
    )
