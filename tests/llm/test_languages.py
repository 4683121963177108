"""Test language mixtures against known proportions, a Python reference and held-out labels."""

import math
import random
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import regex

from starsift.llm import arrays, languages, queries
from tests.helpers import assert_same_rows
from tests.llm.corpora import collect_by_doc_id, create_documents_df, make_document_rows

# Three synthetic languages, two of which share a script.
ALPHABETS = {"aa": "abdegiklmo", "bb": "aeinprstuz", "cc": "αβγδεζηθικ"}


def generate_words(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=6)) for _ in range(n_words)
    )


@cache
def bucket(gram):
    char_hashes = [
        arrays.splitmix64(np.uint64([ord(c)]))[0] if c != " " else 0 for c in gram
    ]
    return (
        (int(arrays.window_hashes(np.uint64(char_hashes), len(gram))[0]) >> 32)
        + len(gram)
    ) % 2**18


@cache
def buckets(word):
    """Return the hash buckets of the character 1- to 4-grams around each letter."""
    normalized = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in word.lower()
    )
    padded = f"  {normalized}  "
    letter_positions = [pos for pos, c in enumerate(padded) if c.isalpha()]
    return [
        bucket(padded[pos - n // 2 :][:n])
        for pos in letter_positions
        for n in (1, 2, 3, 4)
    ]


def bag_of_words(text):
    return Counter(filter(buckets, regex.findall(r"[^\x20\x09-\x0D]+", text or "")))


def reference_language_identifier(training_rows):
    counts = defaultdict(Counter)
    for _, text, language, _ in training_rows:
        for word in bag_of_words(text).elements():
            counts[language].update(buckets(word))
    labels = sorted(counts)
    totals = {lang: bucket_counts.total() for lang, bucket_counts in counts.items()}

    @cache
    def compute_log_probs(bucket_id):
        return [
            math.log(0.99 * counts[lang][bucket_id] / totals[lang] + 0.01 / 2**18)
            for lang in labels
        ]

    @cache
    def compute_likelihoods(word):
        log_scores = (
            np.sum(
                [compute_log_probs(bucket_id) for bucket_id in buckets(word)], axis=0
            )
            / 4
        )
        return np.exp(np.maximum(log_scores - log_scores.max(), -10))

    def fit_shares(likelihoods, weights):
        shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
        prev_shares = 0
        while np.abs(shares - prev_shares).max() >= 1e-6:
            shares, prev_shares = (
                shares
                * (weights / (likelihoods @ shares) @ likelihoods)
                / weights.sum(),
                shares,
            )
        return shares, weights @ np.log(likelihoods @ shares)

    def predict_mixture(text):
        if not (word_counts := bag_of_words(text)):
            return []
        likelihoods = np.array([compute_likelihoods(word) for word in word_counts])
        weights = np.array([*word_counts.values()])
        ranking = np.argsort(-fit_shares(likelihoods, weights)[0], kind="stable")
        best_score = -math.inf
        for size in range(1, len(labels) + 1):
            shares, log_likelihood = fit_shares(likelihoods[:, ranking[:size]], weights)
            if (
                penalised_score := log_likelihood
                - 2 * size * math.log(1 + word_counts.total())
            ) <= best_score:
                break
            best_score = penalised_score
            best_mixture = [(labels[i], share) for i, share in zip(ranking, shares)]
        return sorted(best_mixture, key=lambda entry: (-entry[1], entry[0]))

    return predict_mixture


def create_training_df(spark):
    rows = [
        (n, generate_words(language, 3_000, 1), language, None)
        for n, language in enumerate(ALPHABETS)
    ]
    return create_documents_df(
        spark, [*rows, (7, "unlabelled", None, None), (8, "123", "digits", None)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return languages.fit_language_model(create_training_df(spark))


def test_estimated_shares_maximise_likelihood():
    rng = np.random.default_rng(0)
    likelihoods = rng.uniform(0.001, 1, (2, 60)) ** 6
    counts = rng.integers(1, 5, 60).astype(float)
    shares, log_likelihoods = languages.estimate_shares(
        languages.Bags(likelihoods, counts, np.array([0, 60]))
    )
    grid = np.linspace(0, 1, 1_001)
    grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ counts
    assert shares[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.002)
    assert log_likelihoods[0] == pytest.approx(grid_scores.max(), abs=0.01)


def test_recovers_proportions_and_ignores_isolated_foreign_words(spark, model):
    mixes = [{"aa": 300}, {"bb": 210, "aa": 90}, {"cc": 150, "aa": 100, "bb": 50}]
    texts = [
        " ".join(generate_words(language, n) for language, n in mix.items())
        for mix in mixes
    ]
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [*texts, f"{generate_words('bb', 300).upper()} {generate_words('cc', 1)}"]
        ),
    )
    predictions = collect_by_doc_id(
        languages.identify_languages(docs_df.drop("lang"), model)
    )
    assert model.languages == list(ALPHABETS)
    for doc_id, mix in enumerate([*mixes, {"bb": 300}]):
        assert predictions[doc_id].mixture == [
            (lang, pytest.approx(n / 300, abs=0.02)) for lang, n in mix.items()
        ]
        assert predictions[doc_id][1:3] == predictions[doc_id].mixture[0]
    high_penalty_rows = languages.identify_languages(
        docs_df, model, penalty=1_000
    ).collect()
    assert {len(row.mixture) for row in high_penalty_rows} == {1}


def test_paged_model_matches_unpaged_model_for_200_languages(spark, monkeypatch):
    def generate_cjk_text(language_id, n_words, seed):
        rng = random.Random(seed)
        alphabet = [chr(0x4E00 + 3 * language_id + n) for n in range(8)]
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))

    training_rows = [
        (n, generate_cjk_text(n, 60, 0), f"l{n:03}", None) for n in range(200)
    ]
    texts = [
        f"{generate_cjk_text(n, 30, 1)} 7 {generate_cjk_text(199 - n, 10, 2)}"
        for n in range(0, 200, 23)
    ]
    docs_df = create_documents_df(spark, make_document_rows([*texts, None, "7"]))
    model = languages.fit_language_model(create_documents_df(spark, training_rows))
    unpaged_rows = collect_by_doc_id(languages.identify_languages(docs_df, model))
    predict_mixture = reference_language_identifier(training_rows)
    for doc_id, text in enumerate(texts):
        expected = [
            (lang, pytest.approx(share, abs=1e-4))
            for lang, share in predict_mixture(text)
        ]
        assert unpaged_rows[doc_id].mixture == expected and len(expected) > 1
    monkeypatch.setattr(languages, "MAX_PAGE_ENTRIES", sum(model.n_entries) // 3)
    assert_same_rows(
        languages.identify_languages(docs_df.repartition(2), model),
        unpaged_rows.values(),
    )


def test_texts_without_letters_are_undetermined(odd, odd_docs):
    predictions = collect_by_doc_id(
        languages.identify_languages(odd_docs, languages.fit_language_model(odd_docs))
    )
    known = ("xx", 1.0, [("xx", 1.0)])
    unknown = ("und", 0.0, [])
    assert {doc_id: row[1:] for doc_id, row in predictions.items()} == {
        doc_id: known if any(map(str.isalpha, text or "")) else unknown
        for doc_id, text, *_ in odd
    }


def test_handles_empty_training_and_prediction_input(odd_docs, no_docs, model):
    predictions_df = languages.identify_languages(
        odd_docs, languages.fit_language_model(no_docs)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"und"}
    assert languages.identify_languages(no_docs, model).isEmpty()


def test_corpus_predictions_match_held_out_labels_and_reference(spark, folder, corpus):
    predictions = collect_by_doc_id(queries.document_languages(spark, folder))
    is_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang, _ in corpus
        if predictions[doc_id].held_out
    ]
    assert (
        len(predictions) == len(corpus) and 0.25 < len(is_correct) / len(corpus) < 0.4
    )
    assert np.mean(is_correct) >= 0.99 and all(
        0 < row.score <= 1 for row in predictions.values()
    )

    held_out_ids = {
        doc_id for doc_id in predictions if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    predict_mixture = reference_language_identifier(
        [row for row in corpus if row[0] not in held_out_ids]
    )
    for doc_id, text, *_ in corpus:
        expected = [
            (lang, pytest.approx(share, abs=1e-4))
            for lang, share in predict_mixture(text)
        ]
        assert predictions[doc_id] == (
            doc_id,
            doc_id in held_out_ids,
            *expected[0],
            expected,
        )
