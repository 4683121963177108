"""SentencePiece sampling for subword regularisation, and decoding of the sampled token ids."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.arrays import iter_blocks
from starsift.llm.lattice import PieceModel
from starsift.llm.workers import per_worker

SAMPLED_SCHEMA = "doc_id bigint, ids array<int>, n_pieces int, lossless boolean"


def sample_pieces(
    docs: DataFrame, model: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample one segmentation per text using the SentencePiece model file ``model``.

    The output follows ``SAMPLED_SCHEMA``. Each segmentation is weighted by its probability raised
    to the power ``alpha``: 0 samples uniformly, and large values favour the most likely one.
    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so reruns, task retries and
    repartitioning produce the same ids. Use a new seed for each epoch. ``lossless`` is true if
    decoding the ids reproduces the text.

    Returns one row per input row. Null and empty texts have no pieces, and long texts are not
    truncated. Duplicate rows get the same ids, and a null ``doc_id`` is treated like any other key.
    Other columns are ignored. Empty input returns no rows.
    """
    require_at_least(0, alpha=alpha)
    get_model = per_worker(docs.sparkSession, PieceModel, Path(model).read_bytes())

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ids = get_model().sample(
                block["text"], block["seed"].to_numpy().view(np.uint64), alpha
            )
            lossless = pc.equal(
                get_model().decode(ids), block["text"].cast(pa.binary())
            )
            columns = [block["doc_id"], ids, pc.list_value_length(ids), lossless]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_pieces", "lossless"])

    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    input_df = docs.select(doc_id, text, F.xxhash64(F.lit(seed), doc_id)).toDF(
        "doc_id", "text", "seed"
    )
    return input_df.mapInArrow(sample_batches, SAMPLED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row into ``doc_id, text``.

    Null ids decode to an empty string, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    An out-of-vocabulary id raises an error. Other columns are ignored. Empty input returns no rows.
    """
    get_model = per_worker(
        encoded_df.sparkSession, PieceModel, Path(model).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = get_model().decode(batch["ids"])
            yield pa.record_batch([batch["doc_id"], texts], ["doc_id", "text"])

    input_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    decoded_df = input_df.mapInArrow(decode_batches, "doc_id bigint, text binary")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
