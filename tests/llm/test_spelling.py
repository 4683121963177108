"""Test spelling variant groups against a pairwise reference. All words are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import sorted_scan, spelling
from starsift.llm.arrays import to_code_points, lengths_to_offsets
from tests.helpers import assert_same_rows, create_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_runs(text):
    return [
        run.translate(ASCII_LOWERCASE_TABLE)
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_variants(words, min_length=7, min_count=2, ratio=10):
    """Group variants, comparing only words that match after at most one deletion from each."""
    counts = {
        w: k
        for w, k in Counter(words).items()
        if k >= min_count and len(w) >= min_length
    }
    deletion_index = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for a, b in (
        pair for group in deletion_index.values() for pair in combinations(group, 2)
    ):
        if is_one_edit_apart(a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
    }
    parents = {
        word: other
        for word, other in best.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in counts
    ]


def create_words_df(spark, words):
    return create_df(spark, zip(words), "word string")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.text("abé", min_size=3, max_size=5), min_size=1), min_size=1)
)
def test_scan_finds_words_one_edit_apart_within_each_list(word_lists):
    words = [
        (list_id, word)
        for list_id, word_list in enumerate(word_lists)
        for word in sorted(word_list)
    ]
    queries = np.int64([i for i, (_, word) in enumerate(words) if len(word) == 3])
    encoded = to_code_points(pa.array([word for _, word in words]))
    batches = sorted_scan.find_near_pairs(
        *encoded, lengths_to_offsets(list(map(len, word_lists))), queries
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (query, candidate, word[:-1] == words[query][1])
        for query in queries
        for candidate, (list_id, word) in enumerate(words)
        if list_id == words[query][0] and is_one_edit_apart(word, words[query][1])
    ]


def test_scan_prunes_prefixes_that_cannot_match(monkeypatch):
    class LookupCountingArray(np.ndarray):
        rows = 0

        def __getitem__(self, index):
            LookupCountingArray.rows += len(index[0])
            return np.asarray(self)[index]

    monkeypatch.setattr(
        sorted_scan, "_NEXT_ROW", sorted_scan._NEXT_ROW.view(LookupCountingArray)
    )
    words = ["aaaaaaa", "aaaaaab", *(f"zz{number:05}" for number in range(5_000))]
    list_offsets = np.int64([0, len(words)])
    queries = np.int64([0])
    [(_, matches, _)] = sorted_scan.find_near_pairs(
        *to_code_points(pa.array(words)), list_offsets, queries
    )
    assert matches.tolist() == [1] and LookupCountingArray.rows == 7 + 1 + 2


@pytest.mark.parametrize("list_words", [50_000, 12])
def test_dense_vocabulary_matches_reference_at_any_list_size(
    spark, at_scale, monkeypatch, list_words
):
    monkeypatch.setattr(spelling, "MAX_LIST_WORDS", list_words)
    monkeypatch.setattr(spelling, "GROUP_WORDS", 500)
    monkeypatch.setattr(sorted_scan, "WAVE_LETTERS", 200)
    rng = random.Random(0)
    vocabulary = {"".join(rng.choices("ab é", k=rng.randint(1, 6))) for _ in range(700)}
    vocabulary |= {f"common{word}" for word in sorted(vocabulary)[::2]}
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 1, 2, 2, 5, 11, 30]))
    ]
    result_df = spelling.group_variants(
        create_words_df(spark, words), min_length=1, min_count=1, ratio=2
    )
    assert_same_rows(
        result_df, reference_variants(words, min_length=1, min_count=1, ratio=2)
    )


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    counts = {
        "kalamiro": 20_000,
        "kalamira": 2_000,
        "kalamura": 200,
        "kalemura": 20,
        "kolemura": 2,
    }
    counts |= {
        "tibonesa": 30,
        "tibonesé": 30,
        "tibones": 3,
        "tiboneso": 4,
        "tibonesu": 1,
    }
    words = [*Counter(counts).elements(), None, "", "short", "short"]
    colliding_columns_df = create_words_df(spark, words).selectExpr(
        "*", "1 AS n", "2 AS form", "3 AS count"
    )
    result_df = spelling.group_variants(colliding_columns_df)
    assert sorted(map(tuple, result_df.collect())) == [
        ("kalamira", "kalamiro", "kalamiro", 2_000, 2, 20_000),
        ("kalamiro", None, "kalamiro", 20_000, 1, None),
        ("kalamura", "kalamira", "kalamiro", 200, 2, 2_000),
        ("kalemura", "kalamura", "kalamiro", 20, 2, 200),
        ("kolemura", "kalemura", "kalamiro", 2, 1, 20),
        ("tibones", "tibonesa", "tibonesa", 3, 3, 30),
        ("tibonesa", None, "tibonesa", 30, 3, None),
        ("tiboneso", None, "tiboneso", 4, 3, None),
        ("tibonesé", None, "tibonesé", 30, 3, None),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, odd, odd_docs):
    runs_df = spelling.extract_letter_runs(odd_docs)
    expected = [(doc_id, word) for doc_id, text, *_ in odd for word in plain_runs(text)]
    assert_same_rows(runs_df, expected)
    long_words = ["x" * 2_999, "x" * 1_000 + "y" + "x" * 1_999]
    result_df = spelling.group_variants(
        runs_df.drop("doc_id").union(create_words_df(spark, long_words)), 7, 1
    )
    assert_same_rows(
        result_df, reference_variants([word for _, word in expected] + long_words, 7, 1)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert spelling.group_variants(spelling.extract_letter_runs(no_docs)).isEmpty()
