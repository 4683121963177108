"""Test shard balance and compare assignments with a sequential bin-packing reference."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starsift.llm import queries, sharding
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.llm.test_tokens import BYTE_BPE, reference_token_ids


def measure_shard_skew(manifest, n_shards):
    """Check slots and return the max relative deviation from mean shard bytes, tokens and rows."""
    shards = defaultdict(list)
    for row in sorted(manifest.values()):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append((row.size, row.n_tokens, 1))
    assert sorted(shards) == list(range(n_shards))
    loads = np.array([np.sum(rows, axis=0) for rows in shards.values()])
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def reference_packing(groups, n_shards, weights):
    """Pack ``text: count`` groups sequentially and return the shard assigned to each text."""
    demands = {
        text: n * np.array([len(text) + 16, len(text.split()), 1])
        for text, n in groups.items()
    }
    capacity = sum(demands.values()) / n_shards
    residual = np.ones((n_shards, 3))
    shards = {}
    by_digest = sorted(groups, key=lambda text: hashlib.md5(text.encode()).digest())
    for text in sorted(
        by_digest, key=lambda text: -sum(demands[text] / capacity * weights)
    ):
        demand = demands[text] / capacity
        candidates = [
            shard for shard in range(n_shards) if residual[shard, 0] >= demand[0]
        ]
        scores = residual @ (demand * weights)
        shards[text] = max(
            candidates, key=scores.__getitem__, default=residual[:, 0].argmax()
        )
        residual[shards[text]] -= demand
    return shards


@pytest.mark.parametrize("n_groups, weights", [(25, (1, 1, 1)), (900, (16, 1, 1))])
def test_assigns_groups_to_shard_with_highest_dot_product(spark, n_groups, weights):
    """With few groups, all count as heavy; with many, they are packed in a lane."""
    rng = random.Random(1)
    groups = {
        generate_text(n, rng.randint(5, 200)): rng.randint(1, 3)
        for n in range(n_groups)
    }
    texts = [text for text, n in groups.items() for _ in range(n)]
    docs_df = create_documents_df(spark, make_document_rows(texts))
    expected = reference_packing(groups, 4, weights)
    manifest = collect_by_doc_id(sharding.balance_shards(docs_df, 4, weights=weights))
    assert [manifest[n].shard for n in range(len(texts))] == [
        expected[text] for text in texts
    ]


@pytest.mark.parametrize("n_copies", [98, 400])
def test_colocates_short_duplicates_without_byte_skew(spark, n_copies):
    rng = random.Random(2)
    texts = ["Page not found"] * n_copies + [
        generate_text(n, rng.randint(5, 150)) for n in range(3_900)
    ]
    manifest = collect_by_doc_id(
        sharding.balance_shards(
            create_documents_df(spark, make_document_rows(texts)), 40
        )
    )
    assert len({manifest[n].shard for n in range(n_copies)}) == 1
    assert measure_shard_skew(manifest, 40)[0] < 0.02


def test_parallel_packing_balances_independent_dimensions_with_hot_key(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 1_000)
    rng = random.Random(0)
    texts = [
        f"{n} " + "a " * rng.randint(0, 60) + "b" * rng.randint(0, 400)
        for n in range(4_000)
    ]
    docs_df = create_documents_df(
        spark, make_document_rows(texts + texts[:50] + [generate_text(0, 30)] * 2_000)
    )
    manifest = collect_by_doc_id(sharding.balance_shards(docs_df, 8))
    assert measure_shard_skew(manifest, 8).max() < 0.03
    assert all(manifest[n].shard == manifest[4_000 + n].shard for n in range(50))
    assert (
        collect_by_doc_id(sharding.balance_shards(docs_df.repartition(5), 8))
        == manifest
    )


def test_edge_case_rows_are_assigned_and_written_once(spark, odd, odd_docs, tmp_path):
    manifest_df = sharding.balance_shards(odd_docs, 40)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in odd]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    sharding.write_shards(odd_docs, manifest_df, tmp_path / "shards")
    manifest = collect_by_doc_id(manifest_df)
    expected_output = [
        (doc_id, text, manifest[doc_id].slot, manifest[doc_id].shard)
        for doc_id, text, *_ in odd
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), expected_output)


def test_empty_input_returns_empty_manifest(no_docs):
    assert sharding.balance_shards(no_docs, 3).isEmpty()


def test_corpus_shards_are_balanced(spark, folder, corpus):
    manifest = collect_by_doc_id(queries.balanced_shards(spark, folder))
    assert measure_shard_skew(manifest, 40)[0] < 0.05
    assert {(row.law, row.grown_shard) for row in manifest.values()} == {
        ("bytes", None)
    }
    for doc_id, text, *_ in corpus:
        assert (
            manifest[doc_id].n_tokens == len(reference_token_ids(BYTE_BPE, text, 0)) - 1
        )
