"""Incremental tracking of a stream's node-item links and the node pairs that share items.

Spark's keyed state identifies the new links, nodes and items in a micro-batch and tracks their row
counts. The links themselves are stored twice, indexed by node and by item. A micro-batch reads only
neighbouring links, and looks up only previously seen ids, so reads scale with its neighbourhood
rather than the full history. If the neighbourhood covers much of the history, as in a backfill,
all links are scanned in place to avoid copying most of them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans import overlap, skipping
from starsift.plans.checkpoints import (
    materialize,
    read_in_session,
    row_count,
    materialize_and_split,
)
from starsift.plans.joins import lookup
from starsift.plans.ordering import top_k_per_group
from starsift.plans.tasks import run_concurrently
from starsift.sources.versioned import AppendTable
from starsift.streaming.feeds import Feed, run_foreach_batch

ENDPOINT_COLUMNS = "node", "item"
# An endpoint's size is its row count when the link arrived. Sizes are only search heuristics.
LINK_SCHEMA = "node string, item string, node_size bigint, item_size bigint"
# A full scan is cheaper once a neighbourhood covers at least this fraction of all links.
WIDE_FRACTION = 0.25


class LinkBatch:
    """The links of one micro-batch. ``added`` holds the previously unseen ``LINK_SCHEMA`` rows."""

    def __init__(
        self, updates: DataFrame, indexes: dict[str, AppendTable], version: int
    ):
        self._indexes, self._version = indexes, version
        self._ends = {
            endpoint: updates.filter(F.isnull(other)).selectExpr(
                endpoint, f"size AS {endpoint}_size", f"is_new AS {endpoint}_is_new"
            )
            for endpoint, other in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1])
        }
        added = new_links = updates.filter("is_new").select(*ENDPOINT_COLUMNS).dropna()
        for endpoint, endpoint_stats in self._ends.items():
            added = lookup(added, endpoint_stats, endpoint, keys_like=new_links)
        self.added = materialize(added)

    def returning(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return rows with no new node in ``columns``. Only these can have stored history."""
        new_nodes = self._ends["node"].filter("node_is_new").select("node")
        for name in columns:
            df = lookup(df, new_nodes.toDF(name), name, "left_anti")
        return df

    def changed_pairs(self, min_common: int) -> DataFrame:
        """Return a superset of the ``overlap_pairs`` affected by ``added``, over all links so far."""
        if self._is_wide():
            return overlap.overlap_pairs(self._all_links(), min_common)
        focus_links = self.added.filter(F.col("node_size") >= min_common)
        candidates = self._links_of(
            "item", self._meeting_places(focus_links, min_common)
        )
        flags = focus_links.select("node", F.lit(True).alias("in_focus")).distinct()
        links = lookup(
            self._links_among(materialize(candidates)), flags, "node", "left"
        )
        return overlap.overlap_pairs(
            materialize(links.fillna({"in_focus": False})), min_common
        )

    def _is_wide(self) -> bool:
        """Check if this batch is the first, or exceeds the lookup limit and has many neighbours."""
        return not self._version or (
            row_count(self.added) > skipping.MAX_SOUGHT_KEYS
            and self._reach() >= WIDE_FRACTION * self._all_links().count()
        )

    def _reach(self) -> int:
        """Estimate how many links share a node or an item with this batch, capping hot keys."""
        sizes = self._ends["node"].unionByName(
            self._ends["item"], allowMissingColumns=True
        )
        capped_sums = [
            f"sum(least(ifnull({endpoint}_size, 0), {overlap.CROWD}))"
            for endpoint in ENDPOINT_COLUMNS
        ]
        return max(row_count(self.added), *sizes.selectExpr(*capped_sums).first())

    def _all_links(self) -> DataFrame:
        stored_links = self._indexes["node"].ever_stored(before=self._version)
        return self.added.select(*ENDPOINT_COLUMNS).union(
            stored_links.select(*ENDPOINT_COLUMNS)
        )

    def _meeting_places(self, focus_links: DataFrame, min_common: int) -> DataFrame:
        """Return links whose items are enough to find every pair affected by ``focus_links``.

        A link to a cold item affects the few nodes with that item. A link to a hot item affects only
        nodes that still share an item with its node once that node's most popular items are excluded.
        """
        is_hot = F.col("item_size") > F.greatest(F.lit(overlap.CROWD), "node_size")
        hot_links, cold_links = materialize_and_split(focus_links, is_hot)
        if not row_count(hot_links):
            return cold_links
        current_sizes = self._ends["item"].selectExpr("item", "item_size AS size_now")
        node_links = lookup(
            materialize(self._links_of("node", hot_links)),
            current_sizes,
            "item",
            "left",
        )
        by_popularity = [F.coalesce("size_now", "item_size").desc(), "item"]
        popular_links = top_k_per_group(
            node_links, ["node"], by_popularity, min_common - 1
        )
        prefix_links = node_links.drop("size_now").join(
            popular_links, list(ENDPOINT_COLUMNS), "left_anti"
        )
        return materialize(cold_links.unionByName(prefix_links))

    def _links_among(self, candidates: DataFrame) -> DataFrame:
        """Return ``node, item`` rows covering every item shared by any two candidate nodes.

        Every pair includes a node other than the largest, so the largest node only needs to be
        checked against the other nodes' items.
        """
        largest = candidates.orderBy(F.desc("node_size"), "node").first()
        if largest is None or largest.node_size <= overlap.CROWD:
            return self._links_of("node", candidates).select(*ENDPOINT_COLUMNS)
        is_largest = F.col("node") == largest.node
        other_links = materialize(
            self._links_of("node", candidates.filter(~is_largest))
        )
        if largest.node_size <= row_count(other_links):
            largest_node_links = self._links_of("node", candidates.filter(is_largest))
        else:
            largest_node_links = self._links_of("item", other_links).filter(is_largest)
        return other_links.unionByName(largest_node_links).select(*ENDPOINT_COLUMNS)

    def _links_of(self, endpoint: str, links: DataFrame) -> DataFrame:
        """Return all stored or newly added links that match one of ``links`` on ``endpoint``."""
        new_links = lookup(
            self.added, links.select(endpoint).distinct(), endpoint, "left_semi"
        )
        existing_keys = (
            links.filter(f"NOT {endpoint}_is_new").select(endpoint).distinct()
        )
        stored_links = self._indexes[endpoint].find(existing_keys, before=self._version)
        flags = {f"{name}_is_new": F.lit(False) for name in ENDPOINT_COLUMNS}
        return new_links.unionByName(stored_links.withColumns(flags))


def run_foreach_batch_with_links(
    stream: Feed,
    node_col: str,
    item_col: str,
    checkpoint: str,
    process_batch: Callable[[LinkBatch, int], object],
    settings: dict,
) -> None:
    """Call ``process_batch(link_batch, version)`` per micro-batch with links between two columns."""
    spark = stream.rows.sparkSession
    indexes = {
        endpoint: AppendTable(
            spark, f"{checkpoint}/by_{endpoint}", LINK_SCHEMA, index=[endpoint]
        )
        for endpoint in ENDPOINT_COLUMNS
    }
    # Count each row under its link, node and item. A key is new if all its rows share a timestamp:
    # current_timestamp() is constant within a micro-batch and unchanged when the batch is replayed.
    links = stream.rows.select(node_col, item_col).toDF(*ENDPOINT_COLUMNS).dropna()
    keys = links.selectExpr(
        "stack(3, node, item, node, NULL, NULL, item) AS (node, item)"
    )
    changes = (
        keys.withColumn("came", F.current_timestamp())
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.count("*").alias("size"), (F.min("came") == F.max("came")).alias("is_new")
        )
    )

    def handle_batch(updates: DataFrame, version: int) -> None:
        link_batch = LinkBatch(
            read_in_session(spark, materialize(updates)), indexes, version
        )
        writes = [
            partial(index.write, link_batch.added, version)
            for index in indexes.values()
        ]
        run_concurrently(spark, partial(process_batch, link_batch, version), *writes)

    run_foreach_batch(stream, checkpoint, handle_batch, changes, settings)
