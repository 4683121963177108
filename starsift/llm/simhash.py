"""Near-duplicate detection with SimHash (Charikar, 2002), using exact BK-tree search per shard.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bit bands. A
shard holds the distinct fingerprints that match on one band, so each fingerprint queries only a few
trees, regardless of corpus size. Oversized shards are split recursively on their unmasked bits.
Exact duplicates share one fingerprint, and tasks emit connected groups instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of
from starsift.llm import arrays
from starsift.llm.bk_trees import TREE_SCHEMA, Forest
from starsift.llm.rows import prepare_documents
from starsift.operators.graph.blocks import label_components
from starsift.operators.graph.components import connected_components
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import lookup
from starsift.plans.prefilter import prefiltered_anti_join
from starsift.plans.tasks import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
SEED = 42
MAX_TREE_NODES = 50_000
# The largest trees are broadcast, up to this total number of nodes (16 bytes each).
MAX_BROADCAST_NODES = 250_000
# Approximate number of nodes per batch when a task builds or searches small trees together.
GROUP_NODES = 50_000
_SHINGLES_PER_BATCH = 200_000
_LINK_SCHEMA = "src bigint, dst bigint"


def simhash_components(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, labelling each component by its smallest id.

    Documents are connected if their ``fingerprints`` differ in at most ``radius`` bits (0 to 7).
    Identical texts are always connected, as are null and empty texts, whose fingerprint is 0. Long
    texts are not truncated. Rows with a null id are dropped, ids are deduplicated, and other
    columns are ignored. Empty input returns no rows.
    """
    require_one_of(range(8), radius=radius)
    hashed = materialize(fingerprints(docs, width))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = spanning_links(build_trees(distinct, radius), radius)
    components = materialize(
        connected_components(edges, distinct.toDF("node", "first_id"))
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels = lookup(components, min_ids, "component").selectExpr(
        "node AS fingerprint", "component_id"
    )
    labelled = lookup(hashed, materialize(labels), "fingerprint")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Return ``doc_id, text`` for the smallest id in each of the ``simhash_components``."""
    prepared = prepare_documents(docs)
    duplicates = simhash_components(prepared, width, radius).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return prefiltered_anti_join(
        prepared, materialize(duplicates.select("doc_id")), "doc_id"
    )


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``, the 64-bit majority vote over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. A shingle is ``width`` words joined by
    single spaces, or all words of a shorter text. Repeated shingles vote each time, and a tied bit
    is 0.
    """
    require_at_least(1, width=width)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fingerprint_block(block, width) for block in arrays.iter_blocks(batches)
        )

    return prepare_documents(docs).mapInArrow(
        hash_batches, "doc_id bigint, fingerprint bigint"
    )


def build_trees(distinct: DataFrame, radius: int) -> DataFrame:
    """Build BK-trees over the ``fingerprint`` column as materialized ``TREE_SCHEMA`` rows.

    Any two fingerprints within ``radius`` bits share at least one tree.
    """
    members, n_members = _assign_shards(distinct, radius)
    group = F.pmod("shard", F.lit(n_members // GROUP_NODES + 1))
    return materialize(
        members.withColumn("group", group)
        .repartition(task_count(distinct.sparkSession, n_members, GROUP_NODES), "group")
        .groupBy("group")
        .applyInArrow(_build_forest_table, TREE_SCHEMA)
    )


def spanning_links(trees: DataFrame, radius: int) -> DataFrame:
    """Return ``src, dst`` edges that give the same components as all pairs within ``radius``.

    Large trees are the slowest to search, so the largest are broadcast and their queries are spread
    across tasks. Trees that do not fit in ``MAX_BROADCAST_NODES`` are searched by the task that
    reads them.
    """
    spark = trees.sparkSession
    tree_size = F.size("values")
    # Safe to collect: there is one row per tree size, and no tree exceeds MAX_TREE_NODES.
    nodes_by_size = dict(trees.groupBy(tree_size).agg(F.sum(tree_size)).collect())
    sizes = sorted(nodes_by_size, reverse=True)
    running_totals = zip(sizes, accumulate(nodes_by_size[size] for size in sizes))
    broadcast_sizes = [
        size for size, total in running_totals if total <= MAX_BROADCAST_NODES
    ]
    is_broadcast = tree_size >= min(broadcast_sizes, default=MAX_TREE_NODES + 1)
    largest_trees = Forest.from_table(trees.filter(is_broadcast).toArrow())
    broadcast_forest = spark.sparkContext.broadcast(tuple(largest_trees))

    def search_broadcast_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = Forest(*broadcast_forest.value)
        for batch in batches:
            roots = forest.offsets[
                forest.shards.searchsorted(batch["shard"].to_numpy())
            ]
            yield _find_links(forest, roots + batch["place"].to_numpy(), radius)

    def search_local_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest in map(Forest.from_table, batches):
            yield _find_links(forest, np.arange(len(forest.values)), radius)

    node_indices = F.explode(F.sequence(F.lit(0), tree_size - 1)).alias("place")
    n_tasks = task_count(
        spark, sum(size * nodes_by_size[size] for size in broadcast_sizes), GROUP_NODES
    )
    queries = (
        trees.filter(is_broadcast).select("shard", node_indices).repartition(n_tasks)
    )
    local_edges = trees.filter(~is_broadcast).mapInArrow(
        search_local_trees, _LINK_SCHEMA
    )
    return queries.mapInArrow(search_broadcast_trees, _LINK_SCHEMA).union(local_edges)


def _assign_shards(distinct: DataFrame, radius: int) -> tuple[DataFrame, int]:
    """Return ``shard, fingerprint`` rows and their count, for shards of size 2 to ``MAX_TREE_NODES``.

    Shard ids are hashes. Colliding shards share a tree, which does not affect the result.
    """
    to_split = distinct.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, assigned, n_members = {0}, [], 0
    while True:
        band_masks = {mask: _extend_mask_by_band(mask, radius + 1) for mask in masks}
        mask_map = F.create_map(
            *[F.lit(part) for entry in band_masks.items() for part in entry]
        )
        members = to_split.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "shard", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        size = F.col("count")
        within_limit = F.col("count") <= MAX_TREE_NODES
        shard_sizes, stats = measure(
            members.groupBy("shard").count().filter(size > 1),
            n_settled=F.sum(F.when(within_limit, size)),
            n_crowded=F.count_if(~within_limit),
        )
        filter_members = partial(lookup, members, on="shard", how="left_semi")
        assigned.append(filter_members(shard_sizes.filter(within_limit)).drop("mask"))
        n_members += stats["n_settled"] or 0
        if not stats["n_crowded"]:
            return reduce(DataFrame.unionByName, assigned), n_members
        to_split = materialize(filter_members(shard_sizes.filter(~within_limit)))
        masks = {row.mask for row in to_split.select("mask").distinct().collect()}


def _extend_mask_by_band(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits round-robin into bands; return ``mask`` plus each band, as signed ints."""
    bits = [1 << position for position in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    unset_bits = [bit for bit in bits if not mask & bit]
    return sorted({mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)})


def _build_forest_table(members: pa.Table) -> pa.Table:
    members = members.group_by(["shard", "fingerprint"]).aggregate([])
    shards = members["shard"].to_numpy()
    values = members["fingerprint"].to_numpy().view(np.uint64)
    # Insert in pseudorandom order to keep the trees shallow.
    order = np.lexsort((arrays.splitmix64(values), shards))
    return Forest.build(shards[order], values[order]).to_table()


def _find_links(forest: Forest, asking: np.ndarray, radius: int) -> pa.RecordBatch:
    """Query the nodes in ``asking`` and link each connected node to its component's representative."""
    shards = forest.shards[arrays.offsets_to_parent_indices(forest.offsets)[asking]]
    n = len(forest.values)
    labels, pending_edges, n_pending = np.arange(n), [], 0

    def merge_pending_edges() -> np.ndarray:
        return label_components(*labels[np.concatenate(pending_edges, axis=1)], n)[
            labels
        ]

    for query, node in forest.search(shards, forest.values[asking], radius):
        if n_pending > n:
            labels, pending_edges, n_pending = merge_pending_edges(), [], 0
        pending_edges.append(np.stack([asking[query], node]))
        n_pending += len(query)
    labels, values = merge_pending_edges(), forest.values.view(np.int64)
    non_roots = np.flatnonzero(labels != np.arange(n))
    return pa.record_batch(
        [values[non_roots], values[labels[non_roots]]], ["src", "dst"]
    )


def _fingerprint_block(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = arrays.split_words(pc.ascii_lower(block["text"]))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    widths = np.minimum(n_words, width).repeat(n_shingles)

    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        tokens = words.vocabulary.take(
            words.codes[arrays.concat_ranges(starts[chunk], widths[chunk])]
        )
        shingles = pc.binary_join(
            arrays.list_array(tokens, arrays.lengths_to_offsets(widths[chunk])), " "
        )
        encoded = shingles.cast(pa.binary()).to_numpy(False)
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), np.uint64
        )

    non_empty = np.flatnonzero(n_shingles)
    doc_starts = arrays.lengths_to_offsets(n_shingles)[non_empty]
    simhashes = np.zeros(len(block), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), doc_starts)
        simhashes[non_empty[2 * votes > n_shingles[non_empty]]] |= np.uint64(1) << bit
    return pa.record_batch(
        [block["doc_id"], simhashes.view(np.int64)], ["doc_id", "fingerprint"]
    )
