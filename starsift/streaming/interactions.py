"""Streaming jobs that incrementally update mining results as interactions arrive.

Interactions never expire, so counts only increase. A micro-batch affects only the pairs formed by
its new links, and only the links adjacent to those pairs are read to recount them (see ``links``).
Results are also indexed, so no step scans the full history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.edges import MIN_COMMON
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup, lookup_endpoints
from starsift.plans.tasks import run_concurrently
from starsift.sources.versioned import AppendTable, UpsertTable
from starsift.streaming.feeds import SourceLike, resolve_source
from starsift.streaming.links import LinkBatch, run_foreach_batch_with_links

_MEMBERSHIP_SCHEMA = "node string, component string"


def track_frequent_pairs(
    spark: SparkSession, source: SourceLike, output: str, checkpoint: str, support: int
) -> DataFrame:
    """Track the businesses and business pairs shared by at least ``support`` users."""
    require_at_least(1, support=support)
    item_counts = UpsertTable(
        spark,
        f"{checkpoint}/totals",
        "node string, count bigint",
        ["node"],
        index=["node"],
    )
    itemsets = UpsertTable(
        spark, output, "items array<string>, support bigint", keys=["items"]
    )

    def update_singletons(batch: LinkBatch, version: int) -> DataFrame:
        increments = materialize(batch.added.groupBy("node", "node_is_new").count())
        previous_counts = item_counts.matching(
            increments.filter("NOT node_is_new"), before=version
        )
        combined = increments.drop("node_is_new").union(previous_counts)
        updated_counts = combined.groupBy("node").agg(F.sum("count").alias("count"))
        return item_counts.write(updated_counts, version).filter(
            F.col("count") >= support
        )

    def process_batch(batch: LinkBatch, version: int) -> None:
        singletons, pairs = run_concurrently(
            spark,
            partial(update_singletons, batch, version),
            partial(batch.changed_pairs, support),
        )
        updates = singletons.select(F.array("node"), "count").union(
            pairs.select(F.array("src", "dst"), "n_common")
        )
        itemsets.write(updates.toDF(*itemsets.columns), version)

    stream = resolve_source(spark, source, "interactions")
    run_foreach_batch_with_links(
        stream,
        "business_id",
        "user_id",
        checkpoint,
        process_batch,
        {"support": support},
    )
    return itemsets.read()


def track_user_groups(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Maintain the user graph's edges and connected components; return one row per component."""
    require_at_least(1, min_common=min_common)
    edges = AppendTable(
        spark, f"{output}/edges", "src string, dst string", index=["src", "dst"]
    )
    members = UpsertTable(
        spark, f"{output}/members", _MEMBERSHIP_SCHEMA, ["node"], index=["node"]
    )
    component_index = AppendTable(
        spark, f"{checkpoint}/rosters", _MEMBERSHIP_SCHEMA, index=["component"]
    )

    def merge_components(
        batch: LinkBatch, new_edges: DataFrame, version: int
    ) -> DataFrame:
        """Return membership updates, contracting each existing component to its root node."""
        endpoints = new_edges.select(
            F.explode(F.array("src", "dst")).alias("node")
        ).distinct()
        existing = materialize(
            members.matching(batch.returning(endpoints, "node"), before=version)
        )
        contracted = lookup_endpoints(new_edges, existing, "left").select(
            *[
                F.coalesce(f"{column}_component", column).alias(column)
                for column in edges.columns
            ]
        )
        merged = connected_components(contracted)
        is_non_root = F.col("node") != F.col("component")
        id_mapping = merged.filter(is_non_root).toDF("component", "new_name")
        # Retired component IDs are never reused, so all rows stored under an active ID are current.
        affected_members = component_index.find(
            batch.returning(id_mapping, "component"), before=version
        )
        relabeled = lookup(
            affected_members.filter(is_non_root), id_mapping, "component"
        )
        return merged.union(relabeled.select("node", "new_name"))

    def process_batch(batch: LinkBatch, version: int) -> None:
        candidates = materialize(batch.changed_pairs(min_common).select(*edges.columns))
        existing = edges.find(
            batch.returning(candidates, *edges.columns), before=version
        )
        new_edges = edges.write(
            candidates.join(existing, edges.columns, "left_anti"), version
        )
        component_index.write(
            members.write(merge_components(batch, new_edges, version), version), version
        )

    stream = resolve_source(spark, source, "interactions")
    run_foreach_batch_with_links(
        stream,
        "user_id",
        "business_id",
        checkpoint,
        process_batch,
        {"min_common": min_common},
    )
    out_degrees = edges.read().groupBy(F.col("src").alias("node")).count()
    return (
        members.read()
        .join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list("node")).alias("members"),
            F.count("*").alias("n_members"),
            F.sum("count").alias("n_edges"),
        )
    )
