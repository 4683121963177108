"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from starsift.llm import jaccard, queries, shingles
from tests import brute_force
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, make_document_rows, generate_text


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def reference_links(shingle_sets, threshold_pct):
    links = []
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            n_common = len(set_a & set_b)
            if 100 * n_common >= threshold_pct * (len(set_a) + len(set_b) - n_common):
                links.append((id_a, id_b, n_common, len(set_a | set_b)))
    return links


def reference_components(rows, width, threshold_pct):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text, *_ in rows}
    labels = brute_force.connected_components(
        [link[:2] for link in reference_links(shingle_sets, threshold_pct)],
        list(shingle_sets),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates():
    """Generate documents through successive small edits so that similarity links form chains."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 15 * n + 5)} {generate_text(99, 30)}" for n in range(6)
    ]
    for _ in range(140):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 4), rng))
    return make_document_rows([*texts, texts[0].upper(), "a b", "A  B", "a b c"])


@pytest.fixture
def hot_shingles(monkeypatch):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 40)
    monkeypatch.setattr(shingles, "MIN_SLICES", 5)


def test_finds_all_links_between_equivalence_classes(spark, at_scale, hot_shingles):
    rows = generate_near_duplicates()
    shingle_sets = [shingle_set(text, 3) for _, text, *_ in rows]
    members_df, pairs_df = jaccard.jaccard_links(
        create_documents_df(spark, rows), 3, 0.7, n_fragments=7
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(s), shingle_sets.index(s))
            for doc_id, s in enumerate(shingle_sets)
        ],
    )
    assert_same_rows(
        pairs_df, reference_links({shingle_sets.index(s): s for s in shingle_sets}, 70)
    )


def test_components_include_transitive_links(spark, hot_shingles):
    rows = generate_near_duplicates()
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), 4, 0.85
    )
    assert_same_rows(components_df.drop("class_id"), reference_components(rows, 4, 85))


def test_similarity_threshold_is_inclusive(spark):
    def make_word_range(prefix, start, end):
        return " ".join(f"{prefix}{n}" for n in range(start, end))

    texts = [
        make_word_range("a", 0, 20),
        make_word_range("a", 0, 17),
        make_word_range("b", 0, 19),
        make_word_range("b", 2, 20),
        make_word_range("c", 0, 19),
        make_word_range("c", 3, 19),
    ]
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, make_document_rows(texts)), 1, 0.85
    )
    assert [row.component_id for row in sorted(components_df.collect())] == [
        0,
        0,
        2,
        2,
        4,
        5,
    ]


def test_avoids_all_pairs_comparison_for_near_duplicates_and_templates(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_verify = jaccard._SimilarityJoin.verify

    def verify_spy(self, pairs, segments):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, segments)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verify", verify_spy)
    near_duplicates = [
        apply_random_edits(generate_text(0, 300), 3, rng) for _ in range(600)
    ]
    templates = [
        f"{generate_text(1, 100)} {generate_text(n, 15)}" for n in range(2, 602)
    ]
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, make_document_rows(near_duplicates + templates))
    )
    assert [row.component_id for row in sorted(components_df.collect())] == [
        0
    ] * 600 + [*range(600, 1_200)]
    assert sum(pair_counts) <= 1_200


def test_handles_edge_case_rows(odd, odd_docs):
    assert_same_rows(
        jaccard.jaccard_components(odd_docs).drop("class_id"),
        reference_components(odd, 5, 80),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard.jaccard_components(no_docs).isEmpty()


def test_corpus_near_duplicates_match_reference(spark, folder, corpus):
    components_df = queries.near_duplicate_groups(spark, folder)
    assert_same_rows(
        components_df.drop("class_id"), reference_components(corpus, 4, 85)
    )


def test_outliers_are_checked_against_all_cluster_members(spark):
    """Outliers differ in a high-frequency suffix, so their prefix shingles match the cluster's."""
    rng = random.Random(0)
    base_text = generate_text(0, 100)
    suffixes = [generate_text(n, 14) for n in (1, 2)]
    texts = [
        apply_random_edits(f"{base_text} {suffixes[n % 7 == 0]}", 1, rng)
        for n in range(140)
    ]
    rows = make_document_rows(
        [*texts, *(f"{generate_text(n, 40)} {suffixes[n % 2]}" for n in range(3, 500))]
    )
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), 4, 0.85
    )
    assert_same_rows(components_df.drop("class_id"), reference_components(rows, 4, 85))
