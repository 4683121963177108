"""Build a prefix trie of conversations to find shared opening turns and the bytes sharing saves.

Conversations are inserted longest first, in batches, into z-fast tries (``zfast``). A branch with
few conversations fits in one batch. For a skewed branch, such as a common system prompt, only the
first batch is inserted. Parallel tasks then look up the exit nodes of the remaining conversations
in that trie, which partitions them into smaller branches for the next iteration.

Each insertion adds one edge, from the conversation's exit depth to its last turn. Expanding the
edges yields every node exactly once. All counts are also derived from the exit depths, so subtrees
are never traversed or collected. Prefixes are compared by 128-bit signatures, and texts are not
shuffled.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.zfast import ZFastTrie
from starsift.plans.checkpoints import (
    materialize,
    measure,
    row_count,
    materialize_with_cleanup,
)
from starsift.plans.joins import lookup
from starsift.plans.ordering import with_running_aggregates, top_k_per_group
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer conversations are split into multiple keys to bound the number of turns in a trie.
KEY_TURNS = 256
BATCH_KEYS = 2_000
# Skewed branches are salted into blocks of about this many keys. The branch's first batch is
# replicated to every block.
BLOCK_KEYS = 50_000
_SIGNATURE_BYTES = 16
ROOT_SIGNATURE = bytes(_SIGNATURE_BYTES)
_ROWS_PER_BATCH = 5_000
_KEY_SCHEMA = "conv_id bigint, n_turns bigint, start bigint, shared bigint, branch binary, path binary"


class PrefixTrie(NamedTuple):
    """Trie nodes, plus ``conv_id, node`` rows mapping each conversation to its terminal node.

    A node's members are the conversations that start with its prefix of ``depth`` turns.

    Columns of ``nodes``:
        node, parent: Prefix signatures. The root has depth 0 and no parent.
        conv_id, parent_conv_id: Minimum member ID of the node and of its parent.
        n_convs, n_children: Number of members and number of children.
        n_leaves: Number of leaves in the subtree, which includes the node itself.
        saved_bytes: Subtree sum of each node's last-turn text size (UTF-8) times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of ``conv_id, turn, role, text`` rows.

    ``conv_ids`` can add conversations that have no turns. Turns are ordered by ``turn``, nulls
    first, with ties broken by role and text. A null role or text is treated as empty, and duplicate
    rows count as separate turns. Texts and conversations are never truncated. Rows with a null
    ``conv_id`` are dropped, and other columns are ignored. If there are no conversations, the trie
    has no nodes, not even a root.
    """
    prefixes = materialize_with_cleanup(
        turns.sparkSession, lambda: _compute_prefixes(turns)
    )
    ends = materialize(_ends(prefixes, conv_ids))
    exit_depths = materialize(_compute_exit_depths(prefixes, ends))
    return PrefixTrie(
        _expand_edges(prefixes, exit_depths), ends.select("conv_id", "node")
    )


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Return ``node, ends_sha256``: the SHA-256 of the sorted, comma-joined IDs ending at a node.

    IDs are hashed incrementally in ascending order, so the full list is never held in memory.
    """
    sorted_ends = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return sorted_ends.select("node", "conv_id").mapInArrow(
        _digest_batches, "node binary, ends_sha256 string"
    )


def _compute_prefixes(turns: DataFrame) -> DataFrame:
    """Return one ``conv_id, depth, node, parent, n_bytes`` row per turn.

    A prefix's signature is the XOR of the hashes of its (depth, turn) pairs.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", role, text)
    rows = rows.toDF("conv_id", "turn", "role", "text").filter(F.isnotnull("conv_id"))
    turn_key = F.xxhash64("conv_id", "turn").alias("place")
    ties = materialize(rows.groupBy(turn_key).count().filter(F.col("count") > 1))
    hashed = lookup(rows.select("*", turn_key), ties, "place", "left").select(
        "conv_id",
        "turn",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias(
            "content"
        ),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.lit(1).alias("one"),
    )
    with_depth = with_running_aggregates(
        materialize(hashed), ["turn", "tie"], {"depth": "one"}, by=["conv_id"]
    )
    hash_cols = [
        F.xxhash64(F.lit(half), "depth", "content").alias(f"own_{half}")
        for half in "ab"
    ]
    turn_hashes = with_depth.select("conv_id", "depth", "n_bytes", *hash_cols)
    prefix_hashes = with_running_aggregates(
        turn_hashes, ["depth"], {"a": "own_a", "b": "own_b"}, F.bit_xor, by=["conv_id"]
    )
    node = _build_signature("a", "b")
    parent = _build_signature("a ^ own_a", "b ^ own_b")
    return prefix_hashes.select(
        "conv_id", "depth", node.alias("node"), parent.alias("parent"), "n_bytes"
    )


def _build_signature(*half_exprs: str) -> Column:
    return F.unhex(
        F.concat(*[F.lpad(F.hex(F.expr(half)), 16, "0") for half in half_exprs])
    )


def _ends(prefixes: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    path_nodes = prefixes.select("conv_id", "depth", "node")
    if conv_ids is not None:
        ids = conv_ids.select(F.col("conv_id").cast("bigint")).dropna()
        path_nodes = path_nodes.union(ids.select("*", F.lit(0), F.lit(ROOT_SIGNATURE)))
    last_turn_aggs = F.max("depth").alias("n_turns"), F.max_by("node", "depth").alias(
        "node"
    )
    return path_nodes.groupBy("conv_id").agg(*last_turn_aggs)


def _compute_exit_depths(prefixes: DataFrame, ends: DataFrame) -> DataFrame:
    """Return ``conv_id, n_turns, exit``, where ``exit`` counts the turns already in the trie."""
    start = (F.col("depth") - 1 - (F.col("depth") - 1) % KEY_TURNS).alias("start")
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("depth", F.hex("node").alias("node")))
    )
    paths = prefixes.groupBy("conv_id", start).agg(
        F.unhex(F.array_join(sorted_nodes["node"], "")).alias("path")
    )
    pending = materialize(
        lookup(paths, ends.drop("node"), "conv_id", keys_like=prefixes).withColumns(
            {
                "shared": F.lit(0).cast("bigint"),
                "branch": F.substring("path", 1, _SIGNATURE_BYTES),
            }
        )
    )
    resolved_dfs = [ends.select("conv_id", "n_turns", F.lit(0).alias("shared"))]
    while True:
        keys, stats = measure(_insert_batches(pending), n_waiting=F.count("branch"))
        resolved_dfs.append(
            keys.filter(F.isnull("branch")).select("conv_id", "n_turns", "shared")
        )
        if not stats["n_waiting"]:
            grouped = reduce(DataFrame.union, resolved_dfs).groupBy(
                "conv_id", "n_turns"
            )
            return grouped.agg(F.sum("shared").alias("exit"))
        pending = keys.filter(F.isnotnull("branch"))


def _insert_batches(keys: DataFrame) -> DataFrame:
    """Run one insertion round, updating ``shared``. Only pending keys get a non-null ``branch``."""
    sort_cols = [F.desc("n_turns"), F.xxhash64("conv_id"), F.col("conv_id")]
    skewed_counts = keys.groupBy("branch").count().filter(F.col("count") > BATCH_KEYS)
    skewed_branches = materialize(
        skewed_counts.withColumn("blocks", F.ceil(F.col("count") / BLOCK_KEYS))
    )
    with_counts = lookup(keys, skewed_branches, "branch", "left")
    is_skewed = F.isnotnull("blocks")
    salt = F.pmod(F.xxhash64("conv_id"), F.coalesce("blocks", F.lit(1)))
    salted = with_counts.withColumns(
        {"block": salt, "inserts": ~is_skewed, "reports": F.lit(True)}
    )
    if row_count(skewed_branches):
        first_batch = top_k_per_group(
            with_counts.filter(is_skewed), ["branch"], sort_cols, BATCH_KEYS
        )
        replicas = first_batch.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        replicas = replicas.withColumns(
            {"inserts": F.lit(True), "reports": F.lit(False)}
        )
        salted = salted.unionByName(replicas.drop("place"))
    return (
        salted.repartition("branch", "block")
        .sortWithinPartitions("branch", "block", F.desc("inserts"), *sort_cols)
        .mapInArrow(_insert_and_locate, _KEY_SCHEMA)
    )


def _insert_and_locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def process_block(rows: Iterator[dict]) -> Iterator[tuple]:
        trie, inserted = ZFastTrie(), {}
        for row in rows:
            path, conv_id = row["path"], row["conv_id"]
            key = [
                path[i : i + _SIGNATURE_BYTES]
                for i in range(0, len(path), _SIGNATURE_BYTES)
            ]
            if row["inserts"]:
                inserted[conv_id] = trie.insert(key)
            if row["reports"]:
                depth = inserted[conv_id] if conv_id in inserted else trie.exit(key)[1]
                is_pending = conv_id not in inserted and depth < len(key)
                branch_and_path = (key[depth], path) if is_pending else (None, None)
                yield conv_id, row["n_turns"], row["start"], max(
                    depth, row["shared"]
                ), *branch_and_path

    rows = (row for batch in batches for row in batch.to_pylist())
    blocks = groupby(rows, key=lambda row: (row["branch"], row["block"]))
    fields = dict.fromkeys(("conv_id", "n_turns", "start", "shared"), pa.int64())
    schema = pa.schema(fields | {"branch": pa.binary(), "path": pa.binary()})
    return _to_record_batches(
        (key for _, block in blocks for key in process_block(block)), schema
    )


def _expand_edges(prefixes: DataFrame, exit_depths: DataFrame) -> DataFrame:
    """Return a row for the root and each node on an edge, with counts that include later inserts.

    Conversations are inserted longest first, so every edge ends in a leaf. A conversation's saved
    bytes come from the turns that were already in the trie when it was inserted.
    """
    depth, exit_depth = F.col("depth"), F.col("exit")
    with_exits = materialize(lookup(prefixes, exit_depths, "conv_id"))
    new_nodes = with_exits.filter(depth > exit_depth).withColumn(
        "adds_child", depth < F.col("n_turns")
    )
    root_rows = exit_depths.withColumns(
        {"depth": F.lit(0), "node": F.lit(ROOT_SIGNATURE), "n_bytes": F.lit(0)}
    )
    matched = with_exits.filter(depth <= exit_depth).unionByName(
        root_rows, allowMissingColumns=True
    )
    matched = with_running_aggregates(
        matched, [F.desc("depth")], {"saved": "n_bytes"}, by=["conv_id"]
    )
    has_edge = exit_depth < F.col("n_turns")
    visited_nodes = matched.withColumn("adds_child", has_edge & (depth == exit_depth))
    nodes = materialize(
        new_nodes.unionByName(visited_nodes, allowMissingColumns=True)
        .groupBy("node", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("adds_child").alias("n_children"),
            F.greatest(F.count_if(has_edge), F.lit(1)).alias("n_leaves"),
            F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"),
        )
    )
    # A single-member parent has the same conv_id as its child, so only join shared parents.
    shared_parents = (
        nodes.filter(F.col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "smallest")
    )
    parent_conv_id = F.when(depth > 0, F.coalesce("smallest", "conv_id")).alias(
        "parent_conv_id"
    )
    return lookup(nodes, shared_parents, "parent", "left").select(
        *nodes.columns, parent_conv_id
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, members in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(b"%d" % next(members)[1])
            for _, conv_id in members:
                digest.update(b",%d" % conv_id)
            yield node, digest.hexdigest()

    return _to_record_batches(
        iter_digests(), pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
