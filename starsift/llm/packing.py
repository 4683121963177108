"""Pack documents into training windows with a controlled mixture of sources.

Scheduling uses deficit round-robin (Shreedhar and Varghese, 1996). Each source has a queue of
documents. In every round, a source adds its quantum of ``window * share`` tokens to its deficit,
emits as many whole tokens as the deficit covers, and carries over the remainder. Emitted tokens fill
consecutive windows, and the quanta sum to one window. A rare source, whose small quantum would
fragment its texts, emits whole packets instead, each in the first round that its deficit covers it.

After ``r`` rounds, a source has emitted what fits in the first ``r * quantum`` tokens of its queue.
A document's queue offset therefore determines the deficit left by all earlier documents, regardless
of partitioning, so all partitions can compute the same sequential schedule in parallel.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.arrays import (
    binary_array,
    iter_blocks,
    flatten_bytes,
    lengths_to_offsets,
)
from starsift.llm.rows import prepare_documents
from starsift.llm.tokens import ENCODER_BLOCK_BYTES, Encoder, make_encoder_factory
from starsift.plans.checkpoints import measure, materialize_with_cleanup
from starsift.plans.joins import lookup
from starsift.plans.ordering import with_running_aggregates
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ENCODED_SCHEMA = "doc_id bigint, source string, doc_tokens bigint, ids binary"
_WEIGHT_UNITS = 10**12


def pack_mixture(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
    min_piece: int = 32,
) -> DataFrame:
    """Split ``doc_id, text, source`` rows into ``PIECE_SCHEMA`` rows that fill windows without gaps.

    A piece holds ``length`` token ids of its document beginning at ``start``, as little-endian
    32-bit integers, and is placed at ``offset`` in window ``sequence_id``. Only the last window can
    be partially filled. ``seed`` controls how each source's queue is shuffled.

    ``weights`` maps every source to a positive target share. When a source is exhausted, its share
    is redistributed to the others, so no tokens are dropped. By default the targets are the sources'
    shares of all tokens, so each window reflects the corpus distribution. A source with fewer than
    ``min_piece`` tokens per window accumulates its deficit until it can emit a piece of at least
    that length, or an entire shorter text.

    A null or empty text is encoded as just the end id, long texts span multiple windows, and
    duplicate texts are all packed. A null source is treated as ``""``. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored. Empty input returns no pieces.
    """
    require_at_least(1, window=window, min_piece=min_piece)
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError("weights must be positive")
    rows = prepare_documents(
        docs, F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    )

    def encode() -> DataFrame:
        encoder = make_encoder_factory(docs.sparkSession, tokenizer)
        return rows.mapInArrow(
            partial(_encode_batches, encoder, end_id), _ENCODED_SCHEMA
        )

    encoded = materialize_with_cleanup(docs.sparkSession, encode)
    doc_sizes = encoded.drop("ids")
    pieces = _fill_windows(
        _schedule_parts(
            doc_sizes, _compute_quanta(doc_sizes, window, weights), seed, min_piece
        ),
        window,
    )
    piece = F.struct("start", "length", "sequence_id", "offset")
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    joined = encoded.join(pieces_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.mapInArrow(_slice_pieces, PIECE_SCHEMA)


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into padded windows, returning ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds the start position of each piece. Empty input returns no windows.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    pad_length = (window - F.col("n_tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.concat(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _compute_quanta(
    doc_sizes: DataFrame, window: int, weights: Mapping[str, float] | None
) -> DataFrame:
    """Return each source's quantum as the exact fraction ``credit / price``."""
    sources = doc_sizes.groupBy("source").agg(F.sum("doc_tokens").alias("weight"))
    if weights is not None:
        unit = sum(weights.values()) / _WEIGHT_UNITS
        scaled_weights = [
            F.lit(max(1, round(weight / unit))).cast("bigint")
            for weight in weights.values()
        ]
        source_weight = F.map_from_arrays(
            F.lit(list(weights)), F.array(*scaled_weights)
        )[F.col("source")]
        missing_error = F.raise_error(
            F.format_string("The source '%s' has no weight", "source")
        )
        sources = sources.withColumn("weight", F.coalesce(source_weight, missing_error))
    sources, totals = measure(sources, weight=F.sum("weight"))
    return sources.select(
        "source",
        (F.col("weight").cast("decimal(19,0)") * window).alias("credit"),
        F.lit(totals["weight"]).cast("decimal(19,0)").alias("price"),
    )


def _schedule_parts(
    doc_sizes: DataFrame, quanta: DataFrame, seed: int, min_piece: int
) -> DataFrame:
    """Split each document into ``start, length`` parts and assign the ``round`` that emits each."""
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    queued = with_running_aggregates(
        with_sort_key, ["draw", "doc_id"], {"tail": "doc_tokens"}, by=["source"]
    )
    doc_start = F.col("tail") - F.col("doc_tokens")
    doc_end = F.col("tail")

    def tokens_before_round(round_no: Column) -> Column:
        return _int_divide(round_no * F.col("credit"), F.col("price"))

    def round_for_token(n_tokens: Column) -> Column:
        return _int_divide(n_tokens * F.col("price") - 1, F.col("credit"))

    # `step` is a packet index for rare sources. Other sources emit in every round, so it is the round.
    is_rare = F.col("credit") < F.col("price") * min_piece
    step = F.col("step")
    last_packet = F.greatest(
        _int_divide(F.col("doc_tokens"), F.lit(min_piece)) - 1, F.lit(0)
    )
    packets = F.sequence(F.lit(0), last_packet)
    rounds = F.sequence(round_for_token(doc_start + 1), round_for_token(doc_end))
    steps = F.explode(F.when(is_rare, packets).otherwise(rounds))
    exploded = lookup(queued, quanta, "source", keys_like=doc_sizes).withColumn(
        "step", steps
    )

    packet_end = F.when(
        step < last_packet, doc_start + (step + 1) * min_piece
    ).otherwise(doc_end)
    start = F.when(is_rare, doc_start + step * min_piece).otherwise(
        F.greatest(doc_start, tokens_before_round(step))
    )
    end = F.when(is_rare, packet_end).otherwise(
        F.least(doc_end, tokens_before_round(step + 1))
    )
    round_no = (
        F.when(is_rare, round_for_token(packet_end)).otherwise(step).alias("round")
    )
    part_columns = (start - doc_start).alias("start"), (end - start).alias("length")
    return exploded.select(round_no, "source", "draw", "doc_id", *part_columns)


def _fill_windows(parts: DataFrame, window: int) -> DataFrame:
    """Concatenate the parts in schedule order and split them at window boundaries."""
    with_offsets = with_running_aggregates(
        parts, ["round", "source", "draw", "doc_id"], {"tail": "length"}
    )
    part_start = F.col("tail") - F.col("length")
    part_end = F.col("tail")
    window_ids = F.sequence(
        _int_divide(part_start, F.lit(window)), _int_divide(part_end - 1, F.lit(window))
    )
    window_start = F.col("sequence_id") * window
    start = F.greatest(part_start, window_start)
    end = F.least(part_end, window_start + window)
    return with_offsets.withColumn("sequence_id", F.explode(window_ids)).select(
        "doc_id",
        (F.col("start") + start - part_start).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (start - window_start).alias("offset"),
    )


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _encode_batches(
    encoder: Callable[[], Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, size=ENCODER_BLOCK_BYTES):
        ids, offsets = encoder().encode(block["text"], end_id)
        columns = [
            block["doc_id"],
            block["source"],
            np.diff(offsets),
            binary_array(ids, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "source", "doc_tokens", "ids"])


def _slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "ids"):
        pieces, parent_indices = (
            block["pieces"].flatten(),
            block["pieces"].value_parent_indices(),
        )
        packed = flatten_bytes(block["ids"])[0]
        bytes_per_id = len(packed) // block["doc_tokens"].to_numpy().sum()
        ids = packed.view(f"<u{bytes_per_id}").astype("<u4")
        columns = {
            name: block[name].take(parent_indices)
            for name in ("doc_id", "source", "doc_tokens")
        }
        columns |= {field.name: pieces.field(field.name) for field in pieces.type}
        # A document's pieces are sorted and cover it fully, so their lengths determine the offsets.
        columns["ids"] = binary_array(
            ids, lengths_to_offsets(columns["length"].to_numpy())
        )
        yield pa.record_batch(columns)
