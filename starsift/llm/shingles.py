"""Word shingle sets for documents, globally ordered by ascending document frequency.

Most shingles occur in only one document and cannot contribute to any overlap. To find the shared
ones, the 64-bit hash range is partitioned into slices. Each task packs its shingles into one
payload per slice. Each slice then counts its shingles and shuffles the ranks of the shared ones
back to their documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starsift.llm import arrays, parcels
from starsift.llm.workers import per_worker
from starsift.plans.checkpoints import measure
from starsift.plans.tasks import MAX_TASKS, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLES_PER_SLICE = 2_500_000
MIN_SLICES = 48
# Shingles in at least this many documents are hot keys, salted across all slices to avoid skew.
HOT_DOCUMENTS = 10_000
SAMPLED_PER_HOT_SHINGLE = 20
MAX_HOT_SHINGLES = 1_000_000
_BYTES_PER_WORD = 6
_MIN_TASK_SHINGLES = 500_000
# A rank bit-packs the frequency class, the slice id and the shingle's index within the slice.
_CLASS_SHIFT, _SLICE_SHIFT = 56, 30


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle
    containing all of them, and a text with no words yields none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded_hashes = np.insert(words.hashes(), words.offsets[1:].repeat(padding), 0)
    n_windows = np.maximum(n_words + padding - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words + padding)[:-1], n_windows
    )
    hashes = arrays.splitmix64(arrays.window_hashes(padded_hashes, width)[starts])
    doc_salts = arrays.splitmix64(np.arange(len(texts))).repeat(n_windows)
    is_first = ~pd.Index(hashes + doc_salts).duplicated()
    return (
        hashes[is_first],
        arrays.lengths_to_offsets(is_first)[arrays.lengths_to_offsets(n_windows)],
    )


def shared_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, size, ranks`` for each ``doc_id, text`` row with at least one word.

    ``size`` is the document's number of distinct shingles. ``ranks`` identifies, in ascending
    order, the shingles that also occur in another document. Rarer shingles have lower ranks, to
    within a factor of 1.5 in frequency.
    """
    n_shingles, hot_shingles = _estimate_corpus_stats(rows, width)
    n_slices = max(MIN_SLICES, n_shingles // SHINGLES_PER_SLICE)
    get_hot_frequencies = per_worker(
        rows.sparkSession, _to_frequency_series, hot_shingles
    )
    n_groups = min(n_slices, n_shingles // _MIN_TASK_SHINGLES + 1)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            yield from _partition_shingles(
                block.sort_by("doc_id"), width, n_slices, get_hot_frequencies()
            )

    def rank_slice(received: pa.Table) -> pa.Table:
        rank_payloads = _rank_shared_shingles(
            received, n_slices, n_groups, get_hot_frequencies()
        )
        arrays.release_memory()
        return rank_payloads

    def collect_ranks(received: pa.Table) -> pa.Table:
        doc_ranks = _collect_document_ranks(received)
        arrays.release_memory()
        return doc_ranks

    def group_by_route(payloads_df: DataFrame) -> GroupedData:
        return payloads_df.repartitionById(min(n_groups, MAX_TASKS), "route").groupBy(
            "route"
        )

    shingles_df = rows.mapInArrow(
        partition_batches, f"{parcels.PAYLOAD_SCHEMA}, holds_sizes boolean"
    )
    ranks_df = group_by_route(shingles_df).applyInArrow(
        rank_slice, parcels.PAYLOAD_SCHEMA
    )
    return group_by_route(ranks_df).applyInArrow(
        collect_ranks, "doc_id bigint, size bigint, ranks array<bigint>"
    )


def _estimate_corpus_stats(rows: DataFrame, width: int) -> tuple[int, pa.Table]:
    """Estimate the total shingle count and detect hot shingles from a sample.

    Both estimates only determine the data layout and do not affect correctness.
    """
    stride = HOT_DOCUMENTS // SAMPLED_PER_HOT_SHINGLE
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0
    sample_df, totals = measure(
        rows.select(
            F.octet_length("text").alias("size"),
            F.when(is_sampled, F.col("text")).alias("text"),
        ),
        size=F.sum("size"),
    )
    hashes_df = sample_df.dropna().mapInArrow(
        partial(_emit_shingle_hashes, width), "hash bigint"
    )
    counts_df = hashes_df.groupBy("hash").agg(
        (F.count("*") * stride).alias("frequency")
    )
    hot_df = counts_df.where(F.col("frequency") >= HOT_DOCUMENTS).orderBy(
        F.desc("frequency"), "hash"
    )
    return (totals["size"] or 0) // _BYTES_PER_WORD, hot_df.limit(
        MAX_HOT_SHINGLES
    ).toArrow()


def _emit_shingle_hashes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_blocks(batches):
        yield pa.record_batch(
            [shingle_sets(block["text"], width)[0].view(np.int64)], ["hash"]
        )


def _to_frequency_series(hot: pa.Table) -> pd.Series:
    return pd.Series(
        hot["frequency"].to_numpy(), hot["hash"].to_numpy().view(np.uint64)
    )


def _partition_shingles(
    block: pa.RecordBatch, width: int, n_slices: int, hot: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Partition the block's shingles into one payload per slice, plus one payload of set sizes."""
    hashes, offsets = shingle_sets(block["text"], width)
    doc_ids = block["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    shingle_doc_ids = doc_ids.repeat(sizes)
    partition_keys = hashes.copy()
    hot_indices = np.flatnonzero(hot.index.get_indexer(hashes) >= 0)
    partition_keys[hot_indices] += arrays.splitmix64(shingle_doc_ids[hot_indices])
    shingle_payloads = parcels.pack_payloads(
        _share(partition_keys, n_slices), shingle_doc_ids, hashes
    )

    non_empty = np.flatnonzero(sizes)
    size_slice_ids = _share(arrays.splitmix64(doc_ids[:1]), n_slices).repeat(
        len(non_empty)
    )
    size_payloads = parcels.pack_payloads(
        size_slice_ids, doc_ids[non_empty], sizes[non_empty]
    )
    for payloads, holds_sizes in ((shingle_payloads, False), (size_payloads, True)):
        yield payloads.append_column(
            "holds_sizes", pa.repeat(holds_sizes, len(payloads))
        )


def _rank_shared_shingles(
    received: pa.Table, n_slices: int, n_groups: int, hot: pd.Series
) -> pa.Table:
    """Return one payload per document group, with this slice's ranks and negated set sizes."""
    shingle_doc_ids, hashes = parcels.unpack_payloads(
        received.filter(pc.invert(received["holds_sizes"]))
    )
    hashes = hashes.view(np.uint64)
    sorted_hashes = np.sort(hashes)
    shared_hashes, n_repeats = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )

    ranks = np.zeros(len(hashes), np.int64)
    local_frequencies = pd.Series(n_repeats + 1, shared_hashes)
    for frequencies, slice_id in (
        (local_frequencies, received["route"][0].as_py()),
        (hot, n_slices),
    ):
        positions = frequencies.index.get_indexer(hashes)
        matched = np.flatnonzero(positions >= 0)
        frequency_classes = (
            2 * np.log2(frequencies.to_numpy()[positions[matched]])
        ).astype(np.int64)
        ranks[matched] = (
            frequency_classes << _CLASS_SHIFT
            | slice_id << _SLICE_SHIFT
            | positions[matched]
        )

    size_doc_ids, sizes = parcels.unpack_payloads(
        received.filter(received["holds_sizes"])
    )
    shared_indices = np.flatnonzero(ranks)
    doc_ids = np.append(shingle_doc_ids[shared_indices], size_doc_ids)
    values = np.append(ranks[shared_indices], -sizes)
    order = np.argsort(doc_ids)
    group_ids = _share(arrays.splitmix64(doc_ids[order]), n_groups)
    return pa.table(parcels.pack_payloads(group_ids, doc_ids[order], values[order]))


def _collect_document_ranks(received: pa.Table) -> pa.Table:
    """Aggregate payloads into one row per document. Sizes are negated so they sort before ranks."""
    doc_ids, values = parcels.unpack_payloads(received)
    order = np.lexsort((values, doc_ids))
    doc_ids, values = doc_ids[order], values[order]
    offsets = arrays.run_offsets(doc_ids)
    starts = offsets[:-1]
    ranks = arrays.list_array(
        np.delete(values, starts), offsets - np.arange(len(offsets))
    )
    return pa.table(
        {"doc_id": doc_ids[starts], "size": -values[starts], "ranks": ranks}
    )


def _share(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).view(np.int64) * n_buckets) >> 32
