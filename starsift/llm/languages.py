"""Language identification for multilingual documents (Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, which assigns a
likelihood to every word. A document is a mixture in which each word is drawn from one language, and
expectation-maximisation (EM) estimates the proportions. Languages are then selected greedily in
descending order of proportion, as long as each improves the log likelihood by more than a penalty.
"""

import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm import arrays
from starsift.llm.rows import prepare_documents
from starsift.plans.checkpoints import drop_materialized, materialize
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
N_BUCKETS = 1 << 18
# The model is broadcast in pages of at most this many 8-byte entries. Languages never span pages.
MAX_PAGE_ENTRIES = 1 << 23
_SMOOTHING = 0.01
# Clip each word's log likelihood to within this many nats of its best language, so that a single
# outlier such as a key or a name cannot rule out a language.
_MAX_EVIDENCE = 10.0
_LANGUAGES_PER_FLUSH = 32
_EVIDENCE_SCHEMA = "doc_id bigint, text string, evidence binary"
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "mixture array<struct<lang: string, share: double>>"
)


class LanguageModel(NamedTuple):
    """Materialized ``lang, bucket, n`` counts, the sorted languages, and their bucket counts."""

    counts: DataFrame
    languages: list[str]
    n_entries: list[int]


class _ModelPage(NamedTuple):
    """The non-empty buckets and their log probabilities for a subset of a model's languages."""

    buckets: np.ndarray
    log_probs: np.ndarray
    offsets: np.ndarray


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Count n-grams in all ``doc_id, text, lang`` rows with a language and at least one letter."""
    prepared_docs = prepare_documents(
        labelled, F.col("lang").cast("string").alias("lang")
    ).dropna()
    partial_counts = prepared_docs.drop("doc_id").mapInArrow(
        _count_ngrams, "lang string, bucket int, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    entry_counts = dict(sorted(counts.groupBy("lang").count().collect()))
    return LanguageModel(counts, list(entry_counts), list(entry_counts.values()))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, tolerance: float = 1e-6
) -> DataFrame:
    """Predict languages from the text alone, returning ``doc_id, lang_pred, score, mixture``.

    ``mixture`` lists the selected languages and their shares of the words, sorted by descending
    share and then by name; ``lang_pred`` and ``score`` come from its first entry. Each additional
    language must improve the log likelihood by more than ``penalty * log(1 + words)``. EM converges
    for a document once every share changes by less than ``tolerance`` in an iteration. A multi-page
    model needs one pass over the texts per page and gives the same result.

    A text that is null or has no letters gets ``und``, score 0 and an empty mixture, as does every
    text if the model has no languages. Long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns no
    rows.
    """
    require_at_least(0, penalty=penalty)
    require_at_least(1e-12, tolerance=tolerance)
    block_bytes = arrays.BLOCK_BYTES // (len(model.languages) // 8 + 1)

    def make_mapper(broadcast_page: Broadcast, block_fn: Callable) -> Callable:
        return lambda batches: (
            block_fn(_ModelPage(*broadcast_page.value), block)
            for block in arrays.iter_blocks(batches, size=block_bytes)
        )

    *earlier_pages, last_page = _paginate_languages(model)
    df = prepare_documents(docs).withColumn("evidence", F.lit(b""))
    for languages in earlier_pages:
        broadcast_page = _broadcast_page(model, languages)
        previous_df = df
        df = materialize(
            df.mapInArrow(
                make_mapper(broadcast_page, _update_evidence), _EVIDENCE_SCHEMA
            )
        )
        drop_materialized(previous_df)
        broadcast_page.destroy()
    identify_fn = partial(_identify_block, model.languages, penalty, tolerance)
    return df.mapInArrow(
        make_mapper(_broadcast_page(model, last_page), identify_fn), _PREDICTION_SCHEMA
    )


def _paginate_languages(model: LanguageModel) -> list[list[str]]:
    pages, page_size = [[]], 0
    for language, n_entries in zip(model.languages, model.n_entries):
        if page_size and page_size + n_entries > MAX_PAGE_ENTRIES:
            pages, page_size = [*pages, []], 0
        pages[-1].append(language)
        page_size += n_entries
    return pages


def _broadcast_page(model: LanguageModel, languages: list[str]) -> Broadcast:
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    entries = (
        model.counts.select(lang_index.alias("place"), "bucket", "n")
        .filter("place >= 0")
        .toArrow()
    )
    lang_indices, buckets, counts = (
        column.to_numpy() for column in entries.sort_by("place").columns
    )
    totals = np.bincount(lang_indices, counts)
    smoothed_probs = (1 - _SMOOTHING) * counts / totals[
        lang_indices
    ] + _SMOOTHING / N_BUCKETS
    page = (
        buckets,
        np.log(smoothed_probs).astype(np.float32),
        arrays.run_offsets(lang_indices),
    )
    return model.counts.sparkSession.sparkContext.broadcast(page)


class Bags(NamedTuple):
    """A batch of documents in bag-of-words form.

    Each column holds one word's likelihood per language and its count. ``offsets`` delimits each
    document's range of columns.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each document's columns."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def restricted(
        self, doc_indices: np.ndarray, languages: np.ndarray | None = None
    ) -> "Bags":
        """Select documents, optionally limiting each to its column of ``languages``."""
        lengths = np.diff(self.offsets)[doc_indices]
        columns = arrays.concat_ranges(self.offsets[doc_indices], lengths)
        if languages is None:
            likelihoods = self.likelihoods.take(columns, axis=1)
        else:
            likelihoods = self.likelihoods[languages.repeat(lengths, axis=1), columns]
        return Bags(
            likelihoods, self.counts[columns], arrays.lengths_to_offsets(lengths)
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        """Return the word likelihoods weighted by each language's share of the document."""
        return shares.repeat(np.diff(self.offsets), axis=1) * self.likelihoods


def estimate_shares(
    bags: Bags, tolerance: float = 1e-6
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language shares, estimated with EM, and its log likelihood."""
    n_languages = len(bags.likelihoods)
    n_docs = len(bags.offsets) - 1
    shares = np.full((n_languages, n_docs), 1 / n_languages)
    active_docs = np.arange(n_docs if n_languages > 1 else 0)
    active_bags = bags
    while len(active_docs):
        joint = active_bags.joint(shares[:, active_docs])
        expected_counts = active_bags.per_document(
            joint * (active_bags.counts / joint.sum(axis=0))
        )
        new_shares = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active_docs]).max(axis=0) >= tolerance
        )
        shares[:, active_docs] = new_shares
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            active_bags = active_bags.restricted(np.flatnonzero(unconverged))
    return shares, bags.per_document(
        bags.counts * np.log(bags.joint(shares).sum(axis=0))
    )


def select_languages(bags: Bags, penalty: float, tolerance: float) -> np.ndarray:
    """Greedily select each document's languages and return their shares, with 0 for the rest."""
    ranking = np.argsort(-estimate_shares(bags, tolerance)[0], axis=0, kind="stable")
    language_penalty = penalty * np.log1p(bags.per_document(bags.counts))
    selected_shares = np.zeros(ranking.shape)
    best_scores = np.full(len(language_penalty), -np.inf)
    active_docs = np.arange(len(language_penalty))
    for n_languages in range(1, len(ranking) + 1):
        candidate_bags = bags.restricted(
            active_docs, ranking[:n_languages, active_docs]
        )
        shares, log_likelihood = estimate_shares(candidate_bags, tolerance)
        penalised_scores = log_likelihood - n_languages * language_penalty[active_docs]
        improved = penalised_scores > best_scores[active_docs]
        active_docs = active_docs[improved]
        if not len(active_docs):
            break
        best_scores[active_docs] = penalised_scores[improved]
        selected_shares[ranking[:n_languages, active_docs], active_docs] = shares[
            :, improved
        ]
    return selected_shares


def _letter_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams around each letter; return buckets (one row per order) and word offsets."""
    code_points, offsets = arrays.to_code_points(pc.utf8_lower(vocabulary))
    alphabet = pa.array(code_points).dictionary_encode()
    characters = alphabet.dictionary.to_numpy()
    codes = alphabet.indices.to_numpy()
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in characters], str
    )
    # Treat everything except letters and combining marks as a word separator.
    symbols = np.where(
        np.isin(categories, ["L", "M"]), arrays.splitmix64(characters), np.uint64(0)
    )
    is_letter = (categories == "L")[codes]
    padding = max(NGRAM_ORDERS) // 2

    positions = np.arange(len(code_points)) + padding * (
        arrays.offsets_to_parent_indices(offsets) + 1
    )
    padded = np.zeros(len(code_points) + padding * len(offsets), np.uint64)
    padded[positions] = symbols[codes]
    letter_positions = positions[is_letter]
    buckets = np.empty((len(NGRAM_ORDERS), len(letter_positions)), np.int32)
    for row, order in zip(buckets, NGRAM_ORDERS):
        hashes = arrays.window_hashes(padded, order).take(letter_positions - order // 2)
        row[:] = ((hashes >> np.uint64(32)) + np.uint64(order)) & np.uint64(
            N_BUCKETS - 1
        )
    return buckets, arrays.lengths_to_offsets(is_letter)[offsets]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
            columns = [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    for block in arrays.iter_blocks(batches):
        for language in pc.unique(block["lang"]).to_pylist():
            words = arrays.split_words(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            buckets, offsets = _letter_ngrams(words.vocabulary)
            weights = np.bincount(words.codes).astype(float).repeat(np.diff(offsets))
            counts = sum(np.bincount(row, weights, N_BUCKETS) for row in buckets)
            totals[language] = totals.get(language, 0) + counts
            if len(totals) >= _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _compute_log_likelihoods(
    page: _ModelPage, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log likelihoods and counts for each text's distinct words, plus the text offsets.

    Words with no letters are skipped. Rows cover the languages already in the block's ``evidence``
    column, followed by those in ``page``. ``evidence`` orders words by first occurrence in the
    text.
    """
    words = arrays.split_words(block["text"])
    buckets, offsets = _letter_ngrams(words.vocabulary)
    has_letter = np.diff(offsets) > 0
    log_likelihoods = np.zeros((len(page.offsets) - 1, len(has_letter)))
    for row, (start, end) in zip(log_likelihoods, pairwise(page.offsets)):
        log_probs = np.full(N_BUCKETS, np.log(_SMOOTHING / N_BUCKETS), np.float32)
        log_probs[page.buckets[start:end]] = page.log_probs[start:end]
        # Average over n-gram orders rather than summing, since they all describe the same letter.
        letter_log_probs = log_probs.take(buckets).mean(axis=0)
        row[has_letter] = np.add.reduceat(
            letter_log_probs, offsets[:-1][has_letter], dtype=float
        )

    doc_word_keys = (
        arrays.offsets_to_parent_indices(words.offsets).astype(np.int64) << 32
        | words.codes
    )
    encoded = pa.array(doc_word_keys[has_letter[words.codes]]).dictionary_encode()
    doc_word_keys = encoded.dictionary.to_numpy()
    counts = np.bincount(encoded.indices.to_numpy())
    log_likelihoods = log_likelihoods.take(doc_word_keys & 0xFFFFFFFF, axis=1)
    if len(previous_evidence := arrays.flatten_bytes(block["evidence"])[0]):
        log_likelihoods = np.vstack(
            [
                previous_evidence.view(float).reshape(len(doc_word_keys), -1).T,
                log_likelihoods,
            ]
        )
    return (
        log_likelihoods,
        counts,
        (doc_word_keys >> 32).searchsorted(np.arange(len(block) + 1)),
    )


def _update_evidence(page: _ModelPage, block: pa.RecordBatch) -> pa.RecordBatch:
    log_likelihoods, _, offsets = _compute_log_likelihoods(page, block)
    # Clip early: later pages can only raise the lower bound, and repeated values compress well.
    log_likelihoods = np.maximum(
        log_likelihoods, log_likelihoods.max(axis=0) - _MAX_EVIDENCE
    )
    packed = arrays.binary_array(
        log_likelihoods.T.ravel(), offsets * len(log_likelihoods)
    )
    return block.drop_columns("evidence").append_column("evidence", packed)


def _identify_block(
    languages: list[str],
    penalty: float,
    tolerance: float,
    page: _ModelPage,
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    labels = pa.array([UNDETERMINED, *languages])
    shares = np.zeros((len(block), len(labels)))
    log_likelihoods, counts, offsets = _compute_log_likelihoods(page, block)
    if log_likelihoods.size:
        max_per_word = log_likelihoods.max(axis=0)
        likelihoods = np.exp(
            np.maximum(log_likelihoods, max_per_word - _MAX_EVIDENCE) - max_per_word
        )
        bags = Bags(likelihoods, counts.astype(float), np.unique(offsets))
        shares[np.diff(offsets) > 0, 1:] = select_languages(bags, penalty, tolerance).T
    ranking = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, ranking, axis=1)
    is_selected = shares > 0
    mixture_entries = pa.StructArray.from_arrays(
        [labels.take(ranking[is_selected]), shares[is_selected]], ["lang", "share"]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "lang_pred": labels.take(ranking[:, 0]),
            "score": shares[:, 0],
            "mixture": arrays.list_array(
                mixture_entries, arrays.lengths_to_offsets(is_selected.sum(axis=1))
            ),
        }
    )
