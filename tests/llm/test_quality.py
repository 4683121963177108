"""Test the Kneser-Ney model and quality rules against reference implementations."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.llm import kneser_ney, quality, queries
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for symbols in sequences for ngram in self.ngrams(symbols)
        )
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(n, count) for count in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(n, count):
        is_defined = n[count] and n[1] + n[2]
        value = (
            is_defined
            and count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return value if 0 < value < count else count / 2

    def ngrams(self, symbols):
        padded = [0] * (self.order - 1) + [*symbols, 1]
        return [tuple(padded[i : i + self.order]) for i in range(len(symbols) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(n, 3)]
            for symbol, n in counts.items()
        }
        discounted = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def cost(self, symbols):
        return -sum(math.log(self.probability(ngram)) for ngram in self.ngrams(symbols))


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def assert_counts(results, input_rows):
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: reference_counts(text) for doc_id, text, *_ in input_rows
    }
    for row in results.values():
        assert row.kept == (
            not row.base_failed and row.lowest <= row.perplexity <= row.highest
        )


@pytest.mark.parametrize("unit, order", [("character", 4), ("word", 2)])
def test_perplexities_match_reference_at_any_broadcast_limit(
    spark, monkeypatch, unit, order
):
    monkeypatch.setattr(kneser_ney, "ARRAY_ENTRIES", 100)
    tokenize = list if unit == "character" else WORD_PATTERN.findall
    training = [
        (n, generate_text(n % 9, 10 * n), None if n % 3 else "xx", None)
        for n in range(20)
    ]
    held_out = [
        (20, generate_text(20, 30), "xx", None),
        (21, "Ωμέγα 42", None, None),
        (22, "ba", "new", None),
    ]
    model = kneser_ney.fit_kneser_ney(create_documents_df(spark, training), order, unit)
    assert all(
        row["keys"] == sorted(row["keys"]) and len(row["keys"]) < 200
        for row in model.table.collect()
    )

    expected = {22: None}
    for language in ("xx", None):
        reference = ReferenceKneserNey(
            [tokenize(row[1]) for row in training if row[2] == language], order
        )
        vocabulary = [*reference.followers[()], "unknown"]
        probabilities = [
            reference.probability((0,) * (order - 1) + (x,)) for x in vocabulary
        ]
        assert sum(probabilities) == pytest.approx(1)
        for doc_id, text, *_ in (
            row for row in training + held_out if row[2] == language
        ):
            length = (
                sum(map(str.isalpha, text))
                if unit == "character"
                else len(tokenize(text))
            )
            perplexity = math.exp(reference.cost(tokenize(text)) / (length + 1))
            expected[doc_id] = pytest.approx(perplexity, rel=1e-4)
    docs_df = create_documents_df(spark, training + held_out)
    broadcast_result = dict(kneser_ney.compute_perplexities(docs_df, model).collect())
    assert broadcast_result == expected
    for limit in (200, 0):
        monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", limit)
        assert (
            dict(kneser_ney.compute_perplexities(docs_df, model).collect())
            == broadcast_result
        )


def test_rejects_perplexities_outside_per_language_bounds(spark):
    rng = random.Random(0)

    def generate_noise(alphabet, min_length, max_length):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(90)
        )

    noise = [generate_noise("qwxyzjfvhc", 3, 9) for _ in range(30)]
    outliers = [
        noise[0],
        generate_noise(["la"], 5, 40),
        generate_noise("0123456789", 3, 9),
    ]
    rows = make_document_rows([*outliers, *(generate_text(n, 90) for n in range(60))])
    rows += [(100 + n, text, "yy", None) for n, text in enumerate(noise)]
    training = [
        (0, f"{generate_text(99, 30_000)} {'la' * 3_000}", "xx", None),
        (1, " ".join(noise), "yy", None),
    ]
    model = kneser_ney.fit_kneser_ney(create_documents_df(spark, training))
    results = collect_by_doc_id(
        quality.evaluate_quality(create_documents_df(spark, rows), model)
    )
    assert [doc_id for doc_id, row in sorted(results.items()) if not row.kept] == [
        0,
        1,
        2,
    ]
    assert (
        results[1].perplexity
        < results[1].lowest
        < results[0].highest
        < results[0].perplexity
    )
    assert_counts(results, rows)


@pytest.mark.parametrize(
    "copied_lang, n_edits", [("en", 0), ("es", 0), ("en", 3), ("es", 3)]
)
def test_heavy_duplication_does_not_change_results(spark, corpus, copied_lang, n_edits):
    rng = random.Random(0)
    # Synthetic noise text.
    noise = " ".join("".join(rng.choices("qwxz#%0123456789", k=7)) for _ in range(90))
    rows = [*corpus, (-1, noise, copied_lang, None)]
    before = collect_by_doc_id(
        quality.evaluate_quality(create_documents_df(spark, rows))
    )
    original = next(
        text
        for doc_id, text, lang, _ in rows
        if lang == copied_lang
        and before[doc_id].kept
        and 150 < before[doc_id].n_words < 400
    )

    def make_near_duplicate():
        words = original.split(" ")
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = rng.choice(words)
        return " ".join(words)

    duplicates = [
        (10**12 + n, make_near_duplicate(), copied_lang, None)
        for n in range(len(rows) // 2)
    ]
    after = collect_by_doc_id(
        quality.evaluate_quality(create_documents_df(spark, rows + duplicates))
    )
    assert not after[-1].base_failed and not after[-1].kept
    assert all(after[doc_id].kept for doc_id, *_ in duplicates)
    assert {doc_id: after[doc_id] for doc_id in before} == before


def shortest_half(values):
    values = sorted(values)
    return min(
        zip(values, values[len(values) // 2 :]),
        key=lambda bounds: bounds[1] - bounds[0],
    )


def test_perplexity_bounds_and_kept_flag_match_reference(spark):
    rng = random.Random(0)
    # Synthetic noise text.
    noise = [" ".join(f"{rng.getrandbits(30):x}" for _ in range(70)) for _ in range(20)]
    texts = [*noise, *(generate_text(n, 40 + n) for n in range(120))]
    rows = [(n, text, "xx" if n % 3 else "yy", None) for n, text in enumerate(texts)]
    results = collect_by_doc_id(
        quality.evaluate_quality(create_documents_df(spark, rows), fence=3)
    )
    for language in ("xx", "yy"):
        lang_rows = [results[n] for n, text, lang, _ in rows if lang == language]
        scores = [
            round(1000 * math.log(row.perplexity))
            for row in lang_rows
            if row.n_words >= 50
        ]
        low, high = shortest_half(scores)
        low, high = shortest_half(
            s for s in scores if abs(s - (low + high) / 2) <= 2 * (high - low)
        )
        margin = max(3 * (high - low), 100)
        bounds = math.exp((low - margin) / 1000), math.exp((high + margin) / 1000)
        for row in lang_rows:
            assert (row.lowest, row.highest) == pytest.approx(bounds)
            assert row.kept == (
                row.n_words >= 50 and bounds[0] <= row.perplexity <= bounds[1]
            )
    assert not any(results[n].kept for n in range(len(noise)))


@pytest.mark.parametrize("share", [0.3, 0.4])
def test_perplexity_bounds_are_robust_to_heavy_noise(spark, folder, corpus, share):
    rng = random.Random(0)
    valid_ids = {
        row[0] for row in corpus if row[2] == "en" and not reference_counts(row[1])[-1]
    }

    def generate_noise(alphabet):
        """Generate synthetic corrupted text from the given alphabet."""
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(120)
        )

    alphabets = string.ascii_lowercase, string.ascii_letters + string.digits + "#%&"
    n_noisy = round(len(valid_ids) * share / (1 - share))
    noisy_rows = [
        (-1 - n, generate_noise(alphabets[n % 2]), "en", None) for n in range(n_noisy)
    ]
    results = collect_by_doc_id(
        quality.evaluate_quality(create_documents_df(spark, corpus + noisy_rows))
    )
    good_ids = [
        row[0]
        for row in read_table_rows(folder, "labels")
        if row[1] and row[0] in valid_ids
    ]
    assert np.mean([results[doc_id].kept for doc_id, *_ in noisy_rows]) <= 0.1
    assert np.mean([results[doc_id].kept for doc_id in good_ids]) >= 0.98


def test_duplicate_text_is_counted_in_each_language(spark):
    rows = [
        (n, generate_text(0, 80), lang, None)
        for n, lang in enumerate(["xx", "yy", None] * 2)
    ]
    assert_counts(
        collect_by_doc_id(quality.evaluate_quality(create_documents_df(spark, rows))),
        rows,
    )


def test_handles_edge_case_rows(odd, odd_docs):
    assert_counts(collect_by_doc_id(quality.evaluate_quality(odd_docs)), odd)


def test_counts_match_reference_for_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é \n\n\r ", k=rng.randint(0, 120))) for _ in range(400)
    ]
    results = sorted(
        quality.compute_text_counts(
            create_documents_df(spark, make_document_rows(texts))
        ).collect()
    )
    assert [row[1:6] for row in results] == [
        reference_counts(text)[:5] for text in texts
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert quality.evaluate_quality(no_docs).isEmpty()


def test_corpus_results_agree_with_manual_labels(spark, folder, corpus):
    results = collect_by_doc_id(queries.quality_verdicts(spark, folder))
    assert_counts(results, corpus)
    kept_by_label = defaultdict(list)
    for doc_id, is_good, *_ in read_table_rows(folder, "labels"):
        if not results[doc_id].base_failed:
            kept_by_label[is_good].append(results[doc_id].kept)
    assert np.mean(kept_by_label[1]) >= 0.98 and np.mean(kept_by_label[0]) <= 0.25
