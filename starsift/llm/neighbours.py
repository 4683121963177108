"""Approximate nearest neighbour search by inner product, with one small-world graph per shard.

Rows are clustered by direction into cells (see ``cells``). Each cell is one shard, unless it is too
large, in which case it is hash-partitioned by id so that frequent vectors do not cause skew. An
index is a table with one ``SHARD_SCHEMA`` row of flat arrays per graph, and can be saved and loaded
like any other table.

A query probes the shards of its nearest cells, and their top results are merged. The number of
probes is estimated from a sample of queries: clustered vectors need few cells, while uniformly
distributed vectors need nearly all of them.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import is_finite
from starsift.llm.arrays import (
    flatten_values,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from starsift.llm.cells import Cells, group_by_width, get_cells
from starsift.llm.hnsw import NO_NODE, Graph
from starsift.llm.rows import deduplicate_by_key
from starsift.plans.checkpoints import materialize, measure
from starsift.plans.joins import lookup
from starsift.plans.ordering import top_k_per_group
from starsift.plans.tasks import MAX_TASKS, register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_SCHEMA = (
    "width int, cell int, shard int, degree int, centre array<double>, vectors array<double>, "
    "neighbours array<int>, ids array<bigint>, id_offsets array<int>"
)
# A graph is replicated only once per block of this many queries that probe it.
QUERY_BLOCK_ROWS = 50_000
# Approximate cap on the elements in a shard, query block or sample, regardless of vector dimension.
MAX_GROUP_ELEMENTS = 4_000_000
MIN_PROBES = 4
# Cell sizes are uneven, so target this fraction of a shard's capacity to leave headroom.
_TARGET_FILL_RATIO = 0.9
_SAMPLED_PER_CELL, _MIN_SAMPLED_PER_CELL = 200, 10
_MAX_SCORING_ELEMENTS = 2_000_000


def build_index(
    embeddings: DataFrame,
    degree: int = 16,
    beam: int = 64,
    shard_rows: int = 10_000,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Index all valid ``vec_id, embedding`` rows, considering ``beam`` candidate links per node.

    Cell centroids are fitted on a sample of at most ``sample_rows`` rows, at least ten per cell.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are skipped.
    Vectors of different dimensions go to separate shards. Identical vectors in a shard share one
    node with multiple ids. Rows with a null id are dropped, ids are deduplicated, and other columns
    are ignored. Empty input returns an empty index.
    """
    require_at_least(2, degree=degree)
    require_at_least(1, beam=beam, shard_rows=shard_rows, sample_rows=sample_rows)
    rows = _filter_valid_embeddings(embeddings)
    broadcast_cells = rows.sparkSession.sparkContext.broadcast(
        _fit_cells(rows, shard_rows, sample_rows)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, group, vectors in group_by_width(batch):
                cell_ids = get_cells(broadcast_cells.value, width).nearest(vectors)
                yield group.append_column("cell", pa.array(cell_ids, pa.int32()))

    def build_shard(group: pa.Table) -> pa.Table:
        cells = broadcast_cells.value.get(group["width"][0].as_py())
        centre = (
            Cells(*cells).centres[group["cell"][0].as_py()] if cells else np.zeros(0)
        )
        return _build_shard(group, centre, degree, beam)

    with_cells = materialize(
        rows.mapInArrow(assign_cells, f"{rows.schema.toDDL()}, cell int")
    )
    with_shards, _, n_shards = _assign_groups(with_cells, "shard", shard_rows)
    # Hash partitioning would give some tasks several graphs to build and leave others idle.
    partition_id = (F.col("width") + F.col("cell") + F.col("shard")) % n_shards
    shards = with_shards.withColumn("task", partition_id).repartitionById(
        n_shards, "task"
    )
    return materialize(
        shards.groupBy("task", "width", "cell", "shard").applyInArrow(
            build_shard, SHARD_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    coverage: float = 0.98,
    sample_queries: int = 300,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each valid query's ``k`` approximate neighbours.

    All queries probe enough cells to cover the fraction ``coverage`` of the true nearest neighbours,
    as estimated on ``sample_queries`` queries. A ``coverage`` of 1 probes every cell. A wider
    ``beam`` improves recall within each shard.

    A query is compared only with vectors of the same dimension, excluding the row with its own id.
    Scores are double-precision inner products, and ties are broken by the smaller id. A query with
    fewer than ``k`` candidates returns all of them, and one with no candidates returns no rows.
    """
    require_at_least(1, k=k, sample_queries=sample_queries)
    if not 0 < coverage <= 1:
        raise ValueError(f"coverage must be above 0 and at most 1, got {coverage}")
    search = _IndexSearch(index, queries, k)
    n_probes = search.probes_for(coverage, sample_queries)
    return search.merged(n_probes, partial(Graph.search, beam=max(beam, k + 1)))


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Return the recall at ``k`` of ``results``, using a brute-force scan as ground truth."""
    search = _IndexSearch(index, queries, k)
    ground_truth = search.merged(search.most_cells, _all_nodes)
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    matched = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return matched.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


class _IndexSearch:
    """Search an index once per distinct query, fetching ``k + 1`` rows to allow for a self-match."""

    def __init__(self, index: DataFrame, queries: DataFrame, k: int):
        self._index = index
        self._k = k
        self._asked = _filter_valid_embeddings(queries)
        distinct = self._asked.groupBy("width", "vector").agg(
            F.min("vec_id").alias("vec_id")
        )
        self._distinct = materialize(distinct)
        self._cells = _load_cells(index)
        self._context = index.sparkSession.sparkContext
        self.most_cells = max(
            (len(centres) for centres, _ in self._cells.values()), default=1
        )

    def probes_for(self, coverage: float, sample_queries: int) -> int:
        """Estimate the probes needed for ``coverage`` from a query sample and one index scan."""
        if coverage == 1 or self.most_cells <= MIN_PROBES:
            return self.most_cells
        sample = _sample_vectors(self._distinct, sample_queries)[0]
        n_best = self._k + 1
        broadcast_sample = self._context.broadcast(sample)
        scored = self._index.select("width", "cell", "vectors").mapInArrow(
            lambda shards: _scan_shards(shards, broadcast_sample.value, n_best),
            "width int, cell int, query int, score double",
        )
        top_hits = top_k_per_group(
            scored, ["width", "query"], [F.desc("score"), "cell"], n_best
        )
        top_hits = top_hits.toArrow()
        probes_needed = [MIN_PROBES]
        for width, queries in sample.items():
            group = top_hits.filter(top_hits["width"].to_numpy() == width)
            cell_ranks = np.argsort(
                np.vstack(list(get_cells(self._cells, width).rankings(queries)))
            )
            probes_needed.extend(
                cell_ranks[group["query"].to_numpy(), group["cell"].to_numpy()] + 1
            )
        return max(math.ceil(np.quantile(probes_needed, coverage)), MIN_PROBES)

    def merged(self, n_probes: int, find: Callable) -> DataFrame:
        """Run ``find`` on the shards of each query's ``n_probes`` cells and merge the top results."""
        index = self._index
        k = self._k
        keys = ["width", "cell"]

        def explode_group_ids(name: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1)).alias(name)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, find)

        routed, block_counts, _ = _assign_groups(
            self._routed(n_probes), "block", QUERY_BLOCK_ROWS
        )
        shard_counts = materialize(
            index.groupBy(keys).agg((F.max("shard") + 1).alias("n_groups"))
        )
        shards = lookup(index, block_counts, keys).select(
            *index.columns, explode_group_ids("block")
        )
        probes = lookup(routed, shard_counts, keys).select(
            *routed.columns, explode_group_ids("shard")
        )
        hits = (
            shards.groupBy(*keys, "shard", "block")
            .cogroup(probes.groupBy(*keys, "shard", "block"))
            .applyInArrow(search_shard, "searcher bigint, vec_id bigint, score double")
        )
        nearest_first = [F.desc("score"), "vec_id"]
        top_hits = materialize(
            top_k_per_group(hits, ["searcher"], nearest_first, k + 1)
        )
        distinct_queries = self._distinct.selectExpr("vector", "vec_id AS searcher")
        queries = lookup(
            self._asked.withColumnRenamed("vec_id", "query_id"),
            distinct_queries,
            "vector",
        )
        candidates = lookup(queries.drop("vector"), top_hits, "searcher").filter(
            "query_id != vec_id"
        )
        ranked = top_k_per_group(candidates, ["query_id"], nearest_first, k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _routed(self, n_probes: int) -> DataFrame:
        """Return one row per distinct query and probed ``cell``."""
        broadcast_cells = self._context.broadcast(self._cells)
        min_rows = self._k + 1

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for width, group, queries in group_by_width(batch):
                    cells = get_cells(broadcast_cells.value, width)
                    cell_ids, counts = cells.route(queries, n_probes, min_rows)
                    cell_lists = list_array(
                        cell_ids.astype(np.int32), lengths_to_offsets(counts)
                    )
                    yield group.append_column("cell", cell_lists)

        schema = f"{self._distinct.schema.toDDL()}, cell array<int>"
        routed = materialize(self._distinct.mapInArrow(route_queries, schema))
        return routed.withColumn("cell", F.explode("cell"))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = deduplicate_by_key(
        embeddings, "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = F.forall("vector", lambda x: is_finite(x)) & F.exists(
        "vector", lambda x: x != 0
    )
    return rows.filter(is_valid).withColumn("width", F.size("vector"))


def _sample_vectors(
    rows: DataFrame, max_rows: int, share: float = 1
) -> tuple[dict[int, np.ndarray], float]:
    """Return a shuffled sample matrix per width, and the number of input rows per sampled vector."""
    n_rows, max_width = rows.agg(F.count("*"), F.max("width")).first()
    size = max(
        min(max_rows, int(n_rows * share), MAX_GROUP_ELEMENTS // (max_width or 1)), 1
    )
    sample_key = F.xxhash64(F.lit("sample"), "vec_id")
    sample = (
        rows.filter(sample_key % max(n_rows // size, 1) == 0)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
    return {
        width: vectors for width, _, vectors in group_by_width(sample)
    }, n_rows / max(len(sample), 1)


def _fit_cells(rows: DataFrame, shard_rows: int, sample_rows: int) -> dict[int, tuple]:
    """Fit ``Cells`` for each width that needs more than one cell."""
    (sample, weight), cells_by_width = (
        _sample_vectors(rows, sample_rows, _SAMPLED_PER_CELL / shard_rows),
        {},
    )
    for width, vectors in sample.items():
        rows_per_cell = _TARGET_FILL_RATIO * min(shard_rows, MAX_GROUP_ELEMENTS / width)
        target_cells = math.ceil(len(vectors) * weight / rows_per_cell)
        if (n_cells := min(target_cells, len(vectors) // _MIN_SAMPLED_PER_CELL)) > 1:
            cells_by_width[width] = tuple(Cells.fit(vectors, n_cells))
    return cells_by_width


def _load_cells(index: DataFrame) -> dict[int, tuple]:
    """Collect an index's ``Cells`` to the driver. Their count is bounded by the training sample."""
    with_centres = index.filter(F.size("centre") > 0).withColumnRenamed(
        "centre", "vector"
    )
    grouped = with_centres.groupBy("width", "cell", "vector")
    cells_by_width = {}
    for width, group, vectors in group_by_width(
        grouped.agg(F.sum(F.size("ids")).alias("n")).toArrow()
    ):
        cell_ids = group["cell"].to_numpy()
        centres = np.zeros((cell_ids.max() + 1, width))
        n_rows = np.zeros(cell_ids.max() + 1)
        centres[cell_ids], n_rows[cell_ids] = vectors, group["n"]
        cells_by_width[width] = centres, n_rows
    return cells_by_width


def _assign_groups(
    rows: DataFrame, name: str, group_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with a per-cell group id in ``name``, ``n_groups`` per cell, and a task count."""
    keys = ["width", "cell"]
    capacity = F.least(F.lit(group_rows), MAX_GROUP_ELEMENTS / F.col("width"))
    counts, stats = measure(
        rows.groupBy(keys).agg(
            F.ceil(F.count("*") / capacity).cast("int").alias("n_groups")
        ),
        total=F.sum("n_groups"),
    )
    group_id = F.pmod(F.xxhash64("vec_id"), "n_groups").cast("int")
    assigned = lookup(rows, counts, keys).select(*rows.columns, group_id.alias(name))
    return assigned, counts, min(stats["total"] or 1, MAX_TASKS)


def _scan_shards(
    batches: Iterator[pa.RecordBatch], sample: dict[int, np.ndarray], n_best: int
) -> Iterator[pa.RecordBatch]:
    """Score all nodes and yield the top ``n_best`` scores per shard and sampled query."""
    for batch in batches:
        for width, cell, vectors in zip(*batch.columns):
            if (queries := sample.get(width.as_py())) is not None:
                nodes = vectors.values.to_numpy().reshape(-1, queries.shape[1])
                top_scores = np.sort(queries @ nodes.T)[:, -n_best:]
                query_indices = np.arange(len(queries), dtype=np.int32).repeat(
                    top_scores.shape[1]
                )
                keys = [pa.repeat(key, top_scores.size) for key in (width, cell)]
                yield pa.record_batch(
                    [*keys, query_indices, top_scores.ravel()],
                    ["width", "cell", "query", "score"],
                )


def _build_shard(
    rows: pa.Table, centre: np.ndarray, degree: int, beam: int
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    matrix = flatten_values(rows["vector"]).reshape(len(rows), -1)
    _, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(splitmix64(ids[first_indices]))
    row_to_node = np.argsort(permutation)[inverse.ravel()]
    graph = Graph.build(matrix[first_indices[permutation]], degree, beam)
    arrays = {
        "centre": centre,
        "vectors": graph.vectors.ravel(),
        "neighbours": graph.flat_neighbours(),
        "ids": ids[np.argsort(row_to_node, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(row_to_node)).astype(np.int32),
    }
    return pa.table(
        {name: rows[name][:1] for name in ("width", "cell", "shard")}
        | {"degree": np.int32([degree])}
        | {
            name: list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, find: Callable) -> pa.Table:
    """Return the rows of the top ``k + 1`` nodes, since a query's own row may be among them."""
    column_names = ["searcher", "vec_id", "score"]
    if not len(shard) or not len(block):
        return pa.table([np.int64([]), np.int64([]), np.float64([])], column_names)
    queries = flatten_values(block["vector"]).reshape(len(block), -1)
    vectors = flatten_values(shard["vectors"]).reshape(-1, queries.shape[1])
    graph = Graph.from_flat(
        vectors, flatten_values(shard["neighbours"]), shard["degree"][0].as_py()
    )
    ids = flatten_values(shard["ids"])
    offsets = flatten_values(shard["id_offsets"])
    nodes, scores = _top_k_nodes(
        vectors, ids[offsets[:-1]], queries, find(graph, queries), k + 1
    )

    n_rows = np.where(
        nodes == NO_NODE, 0, np.minimum(np.diff(offsets)[nodes], k + 1)
    ).ravel()
    query_ids = block["vec_id"].to_numpy().repeat(nodes.shape[1]).repeat(n_rows)
    neighbour_ids = ids[concat_ranges(offsets[nodes.ravel()], n_rows)]
    return pa.table(
        [query_ids, neighbour_ids, scores.ravel().repeat(n_rows)], column_names
    )


def _top_k_nodes(
    vectors: np.ndarray,
    first_ids: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    n: int,
) -> tuple[np.ndarray, np.ndarray]:
    batch_size = _MAX_SCORING_ELEMENTS // (nodes.shape[1] * vectors.shape[1]) + 1
    best_nodes, best_scores = [], []
    for start in range(0, len(queries), batch_size):
        candidates = nodes[start : start + batch_size]
        # Sum from left to right so that a pair gets a bit-identical score in every shard.
        sums = np.cumsum(
            vectors[candidates] * queries[start : start + batch_size, None, :], axis=2
        )[:, :, -1]
        scores = np.where(candidates == NO_NODE, -np.inf, sums)
        order = np.lexsort((first_ids[candidates], -scores))[:, :n]
        best_nodes.append(np.take_along_axis(candidates, order, axis=1))
        best_scores.append(np.take_along_axis(scores, order, axis=1))
    return np.concatenate(best_nodes), np.concatenate(best_scores)


def _all_nodes(graph: Graph, queries: np.ndarray) -> np.ndarray:
    return np.broadcast_to(
        np.arange(len(graph.vectors)), (len(queries), len(graph.vectors))
    )
