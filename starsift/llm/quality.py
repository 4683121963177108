"""Quality filtering with count-based rules followed by a per-language n-gram perplexity band.

Perplexity above the band indicates noise, markup or a different language. Perplexity below it
indicates text that is more predictable than natural prose, such as templates and spam.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm import arrays
from starsift.llm.copies import minhash_fingerprints, select_representatives
from starsift.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, compute_perplexities
from starsift.llm.rows import prepare_documents
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.prefilter import prefiltered_anti_join
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
# How far the main mode extends beyond the shortest half, in multiples of that interval's width.
MODE_REACH = 1.5
# Histogram bins per unit of log perplexity. Bands are exact at this resolution, and binning bounds
# the number of rows collected per language.
_GRID_STEPS = 1000


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
    fence: float = 6.0,
    min_margin: float = 0.1,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it.

    Returns ``doc_id``, ``COUNT_COLUMNS`` and ``base_failed, kept, perplexity, lowest, highest``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated windows. Otherwise it is kept if its
    perplexity is between ``lowest`` and ``highest``, the band for its ``lang`` (see
    ``compute_perplexity_bands``). If no ``model`` is given, one is fitted on the documents that
    pass the base rules. The perplexity filter rejects nothing in languages the model lacks.

    Every document is scored and evaluated, but exact and near duplicates within a language count
    only once when fitting the model and the band. Otherwise the model would memorise a large
    duplicate group, which would become the main mode. Only documents that pass the base rules can
    represent their duplicate group.

    Null text is treated as empty and fails. A null language is treated as a separate language. Long
    texts are not truncated, and identical texts in the same language get the same result. Rows with
    a null id are dropped, ids are deduplicated, and other columns are ignored. Empty input returns
    no rows.
    """
    input_df = prepare_documents(docs, F.col("lang").cast("string").alias("lang"))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    counts_df = materialize(
        compute_text_counts(input_df).withColumn("base_failed", base_failed)
    )
    representatives_df = select_representatives(
        counts_df.where(~F.col("base_failed")), "language"
    )
    excluded_df = materialize(
        counts_df.select("doc_id").join(representatives_df, "doc_id", "anti")
    )
    model = model or fit_kneser_ney(
        prefiltered_anti_join(input_df, excluded_df, "doc_id")
    )
    scored_df = materialize(
        counts_df.drop("fingerprints").join(
            compute_perplexities(input_df, model), "doc_id"
        )
    )
    calibration_df = scored_df.join(excluded_df, "doc_id", "anti")
    bands_df = materialize(compute_perplexity_bands(calibration_df, fence, min_margin))
    in_band = F.coalesce(
        F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True)
    )
    is_kept = (~F.col("base_failed") & in_band).alias("kept")
    joined_df = lookup(scored_df, bands_df, "language", "left")
    return joined_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept,
        "perplexity",
        "lowest",
        "highest",
    )


def compute_perplexity_bands(
    scored_df: DataFrame, fence: float, min_margin: float
) -> DataFrame:
    """Compute ``language, lowest, highest`` bounds from ``language, perplexity`` rows.

    On a log scale, the band is the shortest half of the language's main mode, extended on each side
    by ``fence`` times its width and by at least ``min_margin``. The main mode consists of the
    values near the shortest half of all values (Rousseeuw and Leroy, 1988). The band is therefore
    robust as long as less than half of a language is noise and, unlike fixed percentiles, rejects
    nothing in a corpus without outliers.
    """
    require_at_least(0, fence=fence, min_margin=min_margin)

    def find_main_mode(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("step")
        bins = histogram["step"].to_numpy()
        counts = histogram["count"].to_numpy()
        low, high = _shortest_half(bins, counts)
        mode_margin = MODE_REACH * (high - low)
        in_mode = (low - mode_margin <= bins) & (bins <= high + mode_margin)
        low, high = _shortest_half(bins[in_mode], counts[in_mode])
        return pa.table(
            {"language": histogram["language"][:1], "low": [low], "high": [high]}
        )

    bin_index = F.rint(F.log("perplexity") * _GRID_STEPS).alias("step")
    histograms_df = (
        scored_df.dropna(subset="perplexity").groupBy("language", bin_index).count()
    )
    schema = "language bigint, low double, high double"
    modes_df = histograms_df.groupBy("language").applyInArrow(find_main_mode, schema)
    low = F.col("low") / _GRID_STEPS
    high = F.col("high") / _GRID_STEPS
    margin = F.greatest(fence * (high - low), F.lit(min_margin))
    bounds = F.exp(low - margin).alias("lowest"), F.exp(high + margin).alias("highest")
    return modes_df.select("language", *bounds)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, a ``language`` hash and MinHash ``fingerprints``.

    Words are split on ASCII whitespace (space, and tab through carriage return). ``word_chars``
    counts the code points in words, and ``n_symbols`` counts the characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a three-word window that occurs at least twice in the text.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_block, arrays.iter_blocks(batches))

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS, "language")
    )
    input_df = prepare_documents(docs, F.xxhash64("lang").alias("language"))
    return input_df.mapInArrow(
        count_batches, f"{bigint_fields}, fingerprints array<bigint>"
    )


def _shortest_half(values: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Return the bounds of the shortest interval that holds more than half of the total count.

    ``values`` must be sorted. Ties resolve to the first interval.
    """
    cumulative = arrays.lengths_to_offsets(counts)
    end_indices = cumulative[1:].searchsorted(cumulative[:-1] + cumulative[-1] // 2 + 1)
    end_indices = end_indices[end_indices < len(values)]
    start_index = (values[end_indices] - values[: len(end_indices)]).argmin()
    return values[start_index], values[end_indices[start_index]]


def _count_block(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = block["text"].fill_null("")
    words = arrays.split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    text_bytes, offsets = arrays.flatten_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS)).take(text_bytes)
    )
    counts = [
        np.diff(words.offsets),
        arrays.range_sums(word_lengths, words.offsets),
        np.diff(symbol_positions.searchsorted(offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    columns = [block["doc_id"], *counts, block["language"], minhash_fingerprints(words)]
    return pa.record_batch(
        columns, ["doc_id", *COUNT_COLUMNS, "language", "fingerprints"]
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(
        arrays.offsets_to_parent_indices(offsets).astype(np.int64) << 32 | codes
    ).duplicated()
    return arrays.range_sums(is_duplicate & has_word, offsets)


def _count_repeated_words(words: arrays.TokenizedTexts) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    doc_salts = arrays.splitmix64(np.arange(len(n_windows))).repeat(n_windows)
    hashes = arrays.window_hashes(arrays.splitmix64(words.codes), REPEAT_WINDOW)[starts]
    repeated_starts = starts[
        pd.Index(arrays.splitmix64(hashes) + doc_salts).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return arrays.range_sums(is_repeated, words.offsets)
