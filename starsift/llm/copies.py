"""Select one document per group of near-duplicates so that duplicates do not bias statistics.

Near-duplicates are detected with banded MinHash LSH (Broder, 1997). No candidate pairs are
generated, so a group of any size costs the same as an equal number of unrelated documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import arrays
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
N_BANDS = 16
HASHES_PER_BAND = 4


def select_representatives(fingerprints_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each ``doc_id`` that is the minimum in all its LSH buckets, within ``group_cols``."""
    bands = fingerprints_df.select(
        "doc_id", *group_cols, F.posexplode("fingerprints").alias("band", "value")
    )
    bucket = F.xxhash64(*group_cols, "band", "value")
    min_doc_ids = bands.groupBy(bucket).agg(F.min("doc_id").alias("doc_id"))
    return (
        min_doc_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == N_BANDS)
        .select("doc_id")
    )


def minhash_fingerprints(words: arrays.TokenizedTexts) -> pa.ListArray:
    """Compute ``N_BANDS`` MinHash band hashes over the full length of each text.

    Two texts whose shingle sets have Jaccard similarity ``s`` collide in each band with probability
    ``s ** HASHES_PER_BAND``. The probability of at least one collision is 100% for identical texts,
    99% at a similarity of 0.7, and 2.5% at 0.2.
    """
    n_words = np.diff(words.offsets)
    # Pad short texts so that every text has at least one shingle.
    lengths = np.maximum(n_words, SHINGLE_WORDS)
    offsets = arrays.lengths_to_offsets(lengths)
    n_shingles = lengths - SHINGLE_WORDS + 1
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], n_words)] = words.hashes()
    windows = arrays.window_hashes(padded, SHINGLE_WORDS)[
        arrays.concat_ranges(offsets[:-1], n_shingles)
    ]
    shingles = arrays.splitmix64(windows)
    shingle_starts = arrays.lengths_to_offsets(n_shingles)[:-1]

    bands = np.zeros((len(n_words), N_BANDS), np.uint64)
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = arrays.splitmix64(np.arange(N_BANDS * HASHES_PER_BAND)) | np.uint64(1)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, shingle_starts)
        bands[:, i % N_BANDS] = arrays.splitmix64(bands[:, i % N_BANDS] ^ min_hashes)
    return arrays.list_array(
        bands.ravel().view(np.int64), np.arange(len(bands) + 1) * N_BANDS
    )
