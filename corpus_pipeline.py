"""Turn raw documents into packed training sequences: filter, deduplicate, redact PII and pack.

Each stage maps ``(spark, docs, sf_dir)`` to a DataFrame, which is materialized and becomes the next
stage's ``docs``. All but the last return ``doc_id, text, lang, source, n_chars``. Every stage drops
rows with a null id, deduplicates by id, ignores extra columns, processes texts of any length
without truncation, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.sharing import evaluate_once
from starsift.llm.arrays import BLOCK_BYTES
from starsift.llm.jaccard import jaccard_components
from starsift.llm.line_chunks import remove_repeated_chunks
from starsift.llm.packing import pack_mixture
from starsift.llm.quality import MIN_WORDS, evaluate_quality
from starsift.llm.queries import WORD_TOKENIZER, read_documents
from starsift.llm.rows import prepare_documents
from starsift.llm.sanitise import sanitise
from starsift.llm.tokens import get_tokenizer_path
from starsift.plans.checkpoints import (
    drop_materialized,
    scratch_space,
    materialize_with_cleanup,
)
from starsift.plans.prefilter import prefiltered_anti_join
from starsift.session import build_session

ATTRIBUTES = ("lang", "source", "n_chars")
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outside their perplexity range."""
    prepared = prepare_documents(docs, *ATTRIBUTES)
    return _drop_rejected(
        prepared, lambda: evaluate_quality(prepared).filter(~F.col("kept"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, then drop near-duplicates that are reduced to fragments.

    A fragment has lost more than half of its text, or is now too short for the quality rules.
    Documents with no chunks removed pass through unchanged, including null and empty ones.
    """

    def is_fragment(text: Column) -> Column:
        is_short = F.regexp_count(text, F.lit(r"\S+")) < MIN_WORDS
        return (2 * F.length(text) < F.col("n_chars")) | is_short

    cleaned = remove_repeated_chunks(_recompute_n_chars(docs), keep=ATTRIBUTES)
    is_modified = F.col("n_chunks_removed") > 0
    return _recompute_n_chars(
        cleaned.filter(~is_modified | ~evaluate_once(F.col("text"), is_fragment))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Null and empty
    texts never match and are always kept.
    """
    prepared = prepare_documents(docs, *ATTRIBUTES)
    is_duplicate = F.col("doc_id") != F.col("component_id")
    return _drop_rejected(
        prepared,
        lambda: jaccard_components(prepared, width=5, threshold=0.8).filter(
            is_duplicate
        ),
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and terms that reveal them. Null and empty texts are unchanged."""
    return _recompute_n_chars(sanitise(docs, keep=ATTRIBUTES))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows and return the segments of each window.

    A null or empty text is encoded as just the end-of-sequence token.
    """
    with _limit_arrow_batch_size(spark):
        segments = pack_mixture(docs, get_tokenizer_path(WORD_TOKENIZER), end_id=1)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("pii", remove_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        drop_materialized(previous)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the packed segments to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_space(spark):
        run(spark, args.folder).write.parquet(args.output)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at the block size that Python workers process at a time."""
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    spark.conf.set(ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, original_limit)


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    with _limit_arrow_batch_size(docs.sparkSession):
        rejected_ids = materialize_with_cleanup(
            docs.sparkSession, lambda: find_rejected().select("doc_id")
        )
    return prefiltered_anti_join(docs, rejected_ids, "doc_id")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("bigint").alias("n_chars"),
    )


if __name__ == "__main__":
    main()
