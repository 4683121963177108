"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from starsift.llm import bk_trees, queries, simhash
from starsift.llm.bk_trees import Forest
from starsift.plans.checkpoints import materialize
from tests import brute_force
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.llm.test_spelling import ASCII_LOWERCASE_TABLE


def reference_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(values, radius):
    """Map each unsigned value to the minimum value in its connected component."""
    values = np.unique(np.uint64(list(values)))
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return brute_force.connected_components(values[near_pairs].tolist())


def reference_components(rows, radius=2):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, *_ in rows}
    groups = reference_groups(fingerprints.values(), radius)
    labels = {}
    return [
        (n, fingerprints[n], labels.setdefault(groups[fingerprints[n]], n))
        for n in sorted(fingerprints)
    ]


def generate_clustered_values(seed, n_centres, n_per_centre, bits=range(64)):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flips = (
        rng.sample(bits, rng.randint(0, 5)) for _ in range(n_centres * n_per_centre)
    )
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in flipped) for flipped in flips}
    )


def test_bulk_built_tree_matches_sequential_insertion():
    values = generate_clustered_values(0, 3, 100)
    random.Random(0).shuffle(values)
    children = {value: {} for value in values}
    for value in values[1:]:
        node = values[0]
        while node != value:
            node = children[node].setdefault((node ^ value).bit_count(), value)
    bfs_order = values[:1]
    for node in bfs_order:
        bfs_order += [child for _, child in sorted(children[node].items())]

    built = Forest.build(np.zeros(len(values), np.int64), np.uint64(values))
    forest = Forest.from_table(built.to_table())
    assert forest.values.tolist() == bfs_order
    assert forest.edges.tolist() == [
        sum(1 << d - 1 for d in children[node]) for node in bfs_order
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_search_finds_all_values_within_radius_in_same_shard(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "FRONTIER_PAIRS", 300)
    values = np.uint64([0, *generate_clustered_values(1, 4, 150), 2**64 - 1])
    shards = np.arange(len(values)) % 3
    forest = Forest.build(np.sort(shards), values[np.argsort(shards)])
    batches = forest.search(shards, values, radius)
    actual = [
        pair
        for query, node in batches
        for pair in zip(values[query], forest.values[node])
    ]
    is_match = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        shards[:, None] == shards
    )
    assert sorted(actual) == sorted(map(tuple, values[np.argwhere(is_match)]))


@pytest.mark.parametrize("broadcast_nodes", [0, 600, 10**6])
def test_splitting_oversized_shards_preserves_components(
    spark, at_scale, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_TREE_NODES", 150)
    monkeypatch.setattr(simhash, "GROUP_NODES", 500)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    values = generate_clustered_values(2, 40, 15) + generate_clustered_values(
        3, 1, 900, range(0, 64, 2)
    )
    df = create_df(
        spark, zip(np.uint64(values).view(np.int64).tolist()), "fingerprint bigint"
    )
    trees_df = simhash.build_trees(materialize(df), radius=2)
    assert max(len(tree["values"]) for tree in trees_df.collect()) <= 150
    edges = [
        (a % 2**64, b % 2**64) for a, b in simhash.spanning_links(trees_df, 2).collect()
    ]
    assert brute_force.connected_components(edges, values) == reference_groups(
        values, 2
    )


def test_drops_near_duplicates_and_keeps_distinct_texts(spark, at_scale):
    long_text = generate_text(0, 3_000)
    texts = [
        long_text,
        long_text.upper(),
        *[f"{long_text} {n}" for n in range(20)],
        *[generate_text(1, 60)] * 30,
    ]
    rows = make_document_rows(texts + [generate_text(n, 60) for n in range(2, 40)])
    deduplicated = collect_by_doc_id(
        simhash.drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert deduplicated.keys() == {label for *_, label in reference_components(rows)}
    assert deduplicated.keys() == {0, 22, *range(len(texts), len(rows))}


def test_handles_edge_case_rows(odd, odd_docs):
    actual = simhash.simhash_components(odd_docs).collect()
    assert_same_rows(
        [(n, fingerprint % 2**64, label) for n, fingerprint, label in actual],
        reference_components(odd),
    )


def test_handles_input_with_only_null_or_blank_texts(spark):
    result_df = simhash.simhash_components(
        create_documents_df(spark, make_document_rows([None, "", " "]))
    )
    assert_same_rows(result_df, [(n, 0, 0) for n in range(3)])


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.simhash_components(no_docs).isEmpty()


def test_corpus_groups_match_reference(spark, folder, corpus):
    expected = [
        (n, f"{fingerprint:016x}", label)
        for n, fingerprint, label in reference_components(corpus)
    ]
    assert_same_rows(queries.fingerprint_groups(spark, folder), expected)
