"""Read and write token ids as ORC, sorted by document id.

ORC stores the ids in each stripe as one run-length encoded, bit-packed integer stream. Stripes are
decoded independently, so Spark can split one file across several tasks. The row index holds min/max
``doc_id`` statistics and a Bloom filter for each row group, so document lookups skip non-matching
row groups.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.arrays import iter_blocks, list_array
from starsift.llm.rows import prepare_documents
from starsift.llm.tokens import make_encoder_factory

TOKENS_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
    false_positive_rate: float = 0.01,
) -> None:
    """Tokenize each text, append ``end_id`` and write ``TOKENS_SCHEMA`` rows to ``path``.

    ``path`` must be a new directory. File names follow ``doc_id`` range order, and each file is
    sorted by ``doc_id``. A null or empty text is stored as just ``end_id``, long texts are not
    truncated, and identical texts are stored once per id. Rows with a null id are dropped, ids are
    deduplicated, and other columns are ignored. Empty input produces an empty store.
    """
    require_at_least(1000, index_stride=index_stride)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ids, offsets = get_encoder().encode(block["text"], end_id)
            columns = [
                block["doc_id"],
                np.diff(offsets),
                list_array(ids.astype(np.int32), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": false_positive_rate,
    }
    # Sort before encoding: sampling the range boundaries would otherwise run the encoder twice.
    sorted_docs = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(encode_batches, TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(str(path))


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the ``TOKENS_SCHEMA`` rows of a store, optionally filtered to ``doc_ids``.

    This filter, like any later one on ``doc_id``, is pushed down to the file, stripe and row group
    statistics and the Bloom filters before any token ids are decoded.
    """
    tokens = spark.read.schema(TOKENS_SCHEMA).orc(str(path))
    return (
        tokens
        if doc_ids is None
        else tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    )
