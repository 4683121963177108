"""Sharding by vector bin packing, which balances bytes, tokens and rows simultaneously.

Groups of identical texts are assigned in descending size order, each to the shard whose residual
capacity has the highest dot product with the group's demand (Panigrahy et al., 2011). Only shards
with enough byte capacity are eligible, so bytes stay balanced even when tokens and rows cannot.
The few heavy groups, which each take a significant fraction of a shard, are assigned first. The
rest are hash-partitioned into lanes, and each lane is packed in a separate task into its share of
the remaining capacity.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.arrays import iter_blocks, split_words
from starsift.llm.rows import prepare_documents
from starsift.llm.tokens import Encoder, make_encoder_factory
from starsift.plans.checkpoints import (
    materialize,
    measure,
    row_count,
    materialize_and_split,
)
from starsift.plans.joins import lookup
from starsift.plans.ordering import with_running_aggregates
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DIMENSIONS = ("size", "n_tokens", "n_docs")
LANE_GROUPS = 50_000
# A heavy group exceeds this fraction of a shard in some dimension, so there are at most 3 * 32
# heavy groups per shard.
HEAVY_SHARE = 1 / 32
_PARTS_PER_SHARD = 16
_DEMAND_SCHEMA = (
    "doc_id bigint, digest binary, size bigint, text_crc32 bigint, n_tokens bigint"
)
_PLACEMENT_SCHEMA = "digest binary, part bigint, shard int"


def balance_shards(
    docs: DataFrame,
    n_shards: int,
    tokenizer: str | None = None,
    row_bytes: int = 16,
    weights: tuple[float, float, float] = (16, 1, 1),
) -> DataFrame:
    """Assign documents to ``n_shards`` balanced shards and return the manifest.

    The manifest has the columns ``doc_id, size, text_crc32, n_tokens, shard, slot``.

    ``size`` is the text's UTF-8 byte length plus ``row_bytes``. Tokens are counted with the
    ``tokenizer`` file, or as words if none is given. ``weights`` scales bytes, tokens and rows in
    the dot product, which sets their priority when groups are too large to balance all three. Slots
    are numbered from 0 within each shard, ordered by ``doc_id``. Identical texts share a shard,
    unless their total bytes exceed its capacity, in which case the group is split. Ties resolve to
    the lowest shard, and the result does not depend on input partitioning.

    Null text is treated as empty, and a single text is never split. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored. Empty input returns no rows.
    """
    require_at_least(1, n_shards=n_shards)
    require_at_least(0, weight=min(weights))
    demands_df, totals = measure(
        _compute_demands(docs, tokenizer, row_bytes),
        **{name: F.sum(name) for name in DIMENSIONS},
    )
    total_demand = np.array([totals[name] or 0 for name in DIMENSIONS], float)
    capacity = np.maximum(total_demand, 1) / n_shards
    fill_ratio = F.greatest(
        *[F.col(name) / float(limit) for name, limit in zip(DIMENSIONS, capacity)]
    )

    members_df = _split_oversized_groups(
        demands_df, F.col("size") > float(capacity[0]), fill_ratio
    )
    heavy_df, light_df = materialize_and_split(
        _sum_dimensions(members_df, "digest", "part"), fill_ratio > HEAVY_SHARE
    )
    residual = np.tile(total_demand / n_shards / capacity, (n_shards, 1))
    pack_fn = partial(_pack_groups, capacity, np.array(weights))
    placements_df = docs.sparkSession.createDataFrame(
        pack_fn(heavy_df.toArrow(), residual), _PLACEMENT_SCHEMA
    )
    lane_id = F.pmod(
        F.xxhash64("digest", "part"), F.lit(row_count(light_df) // LANE_GROUPS + 1)
    )
    lanes = light_df.withColumn("lane", lane_id).groupBy("lane")
    placements_df = placements_df.union(
        lanes.applyInArrow(
            _make_lane_packer(pack_fn, capacity, residual), _PLACEMENT_SCHEMA
        )
    )

    sharded_df = materialize(
        lookup(members_df, materialize(placements_df), ["digest", "part"]).drop(
            "digest"
        )
    )
    numbered_df = with_running_aggregates(
        sharded_df, ["doc_id"], {"place": "n_docs"}, by=["shard"]
    )
    return numbered_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "n_tokens",
        "shard",
        (F.col("place") - 1).alias("slot"),
    )


def write_shards(docs: DataFrame, manifest_df: DataFrame, path: str) -> None:
    """Write ``doc_id, text, slot`` to a new ``shard=N`` partition per shard, sorted by slot.

    Null and duplicate ids are handled as in ``balance_shards``. Empty input writes no partitions.
    """
    sharded_df = prepare_documents(docs).join(
        manifest_df.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(path))


def _compute_demands(
    docs: DataFrame, tokenizer: str | None, row_bytes: int
) -> DataFrame:
    encoder = make_encoder_factory(docs.sparkSession, tokenizer) if tokenizer else None
    text = F.coalesce("text", F.lit(""))
    input_df = prepare_documents(docs).select(
        "doc_id",
        F.unhex(F.md5(text)).alias("digest"),
        (F.octet_length(text).cast("bigint") + row_bytes).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "text",
    )
    demands_df = input_df.mapInArrow(partial(_count_tokens, encoder), _DEMAND_SCHEMA)
    return demands_df.withColumn("n_docs", F.lit(1).cast("bigint"))


def _count_tokens(
    encoder: Callable[[], Encoder] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = block["text"]
        offsets = encoder().encode(texts)[1] if encoder else split_words(texts).offsets
        yield block.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )


def _sum_dimensions(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in DIMENSIONS])


def _split_oversized_groups(
    rows: DataFrame, is_oversized: Column, fill_ratio: Column
) -> DataFrame:
    """Add a ``part`` salt that splits oversized groups into small parts and is 0 for the rest."""
    n_parts = F.ceil(fill_ratio * _PARTS_PER_SHARD).alias("n_parts")
    oversized_df = materialize(
        _sum_dimensions(rows, "digest").filter(is_oversized).select("digest", n_parts)
    )
    # Safe to broadcast: there are always fewer oversized groups than shards.
    joined_df = rows.join(F.broadcast(oversized_df), "digest", "left")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_parts", F.lit(1)))
    return joined_df.select(*rows.columns, part.alias("part"))


def _make_lane_packer(
    pack_fn: Callable, capacity: np.ndarray, residual: np.ndarray
) -> Callable:
    total_free = np.maximum(residual, 0).sum(axis=0)
    shard_fractions = np.divide(
        residual, total_free, out=np.zeros_like(residual), where=total_free > 0
    )

    def pack_lane(groups: pa.Table) -> pa.Table:
        lane_demand = (
            np.array([groups[name].to_numpy().sum() for name in DIMENSIONS]) / capacity
        )
        return pack_fn(groups, shard_fractions * lane_demand)

    return pack_lane


def _pack_groups(
    capacity: np.ndarray, weights: np.ndarray, groups: pa.Table, residual: np.ndarray
) -> pa.Table:
    """Assign ``groups`` to shards, subtracting their demands from ``residual`` in place.

    Demands and ``residual`` are expressed as fractions of one shard's ``capacity``.
    """
    groups = groups.sort_by([("digest", "ascending"), ("part", "ascending")])
    demands = (
        np.column_stack([groups[name].to_numpy() for name in DIMENSIONS]) / capacity
    )
    shard_ids = np.empty(len(groups), np.int32)
    weighted_demands = demands * weights
    for i in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        scores = residual @ weighted_demands[i]
        best_shard = scores.argmax()
        free_space = residual[:, 0]
        if free_space[best_shard] < demands[i, 0]:
            best_shard = np.where(
                free_space >= min(demands[i, 0], free_space.max()), scores, -np.inf
            ).argmax()
        shard_ids[i] = best_shard
        residual[best_shard] -= demands[i]
    return groups.select(["digest", "part"]).append_column("shard", pa.array(shard_ids))
