"""Queries that run the corpus operators with their production settings.

Each query takes a Spark session and a data folder containing ``documents.parquet`` and
``embeddings.parquet``. If an operator's output is as large as the corpus, the query returns
checksums of it instead.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.arrays import flatten_values, lengths_to_offsets
from starsift.llm.identifiers import IDENTIFIER_TYPES
from starsift.llm.jaccard import jaccard_components
from starsift.llm.languages import fit_language_model, identify_languages
from starsift.llm.line_chunks import remove_repeated_chunks
from starsift.llm.neighbours import build_index, search_index
from starsift.llm.packing import pack_mixture
from starsift.llm.pieces import sample_pieces
from starsift.llm.quality import evaluate_quality
from starsift.llm.sanitise import sanitise
from starsift.llm.sharding import balance_shards
from starsift.llm.simhash import simhash_components
from starsift.llm.token_store import read_token_store, write_token_store
from starsift.llm.tokens import get_tokenizer_path
from starsift.plans.checkpoints import new_checkpoint_path, materialize
from starsift.plans.ordering import with_running_aggregates

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus in ``folder`` as ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing 40 shards by bytes, tokens and rows."""
    manifest_df = balance_shards(
        read_documents(spark, folder), 40, get_tokenizer_path(BYTE_TOKENIZER)
    )
    return manifest_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def texts_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_index(
        build_index(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected identifiers, disclosive terms and redacted text."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    kind_names = [kind.name for kind in IDENTIFIER_TYPES]
    return sanitise(read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ],
        F.sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to ORC, then read them back to report each document's offset and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = flatten_values(batch["ids"]).astype("<i4", copy=False)
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            checksums = np.int64(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
            )
            columns = [batch["doc_id"], np.diff(offsets), checksums]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_crc32"])

    path = new_checkpoint_path(spark, "tokens")
    write_token_store(
        read_documents(spark, folder),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    tokens_df = read_token_store(spark, path).select("doc_id", "ids")
    checksums_df = tokens_df.mapInArrow(
        compute_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    offsets_df = with_running_aggregates(
        materialize(checksums_df), ["doc_id"], {"end": "n_tokens"}
    )
    start = F.col("end") - F.col("n_tokens")
    return offsets_df.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's languages, holding out a third of the corpus from training."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document segments into 2,048-token windows that each match the corpus mixture."""
    segments_df = pack_mixture(
        read_documents(spark, folder), get_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates by Jaccard similarity of four-word shingles, at a 0.85 threshold."""
    return jaccard_components(read_documents(spark, folder), width=4, threshold=0.85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, perplexity and keep flag, fitting the model on the corpus."""
    return evaluate_quality(read_documents(spark, folder))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one reproducible segmentation per document and verify it by decoding."""
    return sample_pieces(read_documents(spark, folder), get_tokenizer_path(PIECE_MODEL))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 2."""
    groups_df = simhash_components(read_documents(spark, folder), width=3, radius=2)
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
