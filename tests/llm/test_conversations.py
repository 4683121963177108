"""Test the prefix trie against a dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import conversations
from starsift.llm.zfast import ZFastTrie, two_fattest_number
from tests.helpers import assert_same_rows, create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


def group_ordered_turns(rows):
    """Group ``(role, text)`` pairs by conversation ID, in turn order."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in chats.items()
    }


def reference_trie(chats):
    """Return each prefix's ``COUNT_COLUMNS`` and a digest of the conversation IDs ending there."""
    members = defaultdict(list)
    children = defaultdict(list)
    leaf_counts = {}
    saved_bytes = {}
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_bytes[node] = sum(map(saved_bytes.get, child_nodes))
        if node:
            children[node[:-1]].append(node)
            saved_bytes[node] += (len(conv_ids) - 1) * len(node[-1][1].encode())
        ending_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(chats[conv_id]) == len(node)
        )
        parent_id = members[node[:-1]][0] if node else None
        counts = (
            conv_ids[0],
            len(node),
            parent_id,
            len(conv_ids),
            len(child_nodes),
            leaf_counts[node],
            saved_bytes[node],
        )
        rows.append((*counts, hashlib.sha256(ending_ids.encode()).hexdigest()))
    return rows


def select_trie_summary(trie):
    nodes_df = trie.nodes.join(
        conversations.compute_end_digests(trie.ends), "node", "left"
    )
    return nodes_df.select(
        *COUNT_COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def prefixes(word):
    return [word[: depth + 1] for depth in range(len(word))]


def test_two_fattest_number_has_most_trailing_zeros():
    for low in range(70):
        for high in range(low + 1, 70):
            assert two_fattest_number(low, high) == max(
                range(low + 1, high + 1), key=lambda n: n & -n
            )


@given(st.lists(st.text("ab", max_size=20)))
def test_insert_returns_longest_common_prefix_length(words):
    trie = ZFastTrie()
    for i, word in enumerate(words):
        prefix_length = max(
            (len(commonprefix([word, other])) for other in words[:i]), default=0
        )
        assert trie.insert(prefixes(word)) == prefix_length
    assert len(trie.handles) == len(trie.children) <= 2 * len(words)


def test_search_probes_logarithmic_number_of_handles():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, handle):
            self.probes += 1
            return super().get(handle)

    trie = ZFastTrie()
    for depth in range(500):
        trie.insert(prefixes("a" * depth + "b"))
    trie.handles = ProbeCountingDict(trie.handles)
    assert trie.exit(prefixes("a" * 477 + "c" * 30))[1] == 477
    assert trie.handles.probes <= 9


@pytest.mark.parametrize("batch_keys, key_turns", [(2_000, 256), (12, 4)])
def test_trie_matches_reference_with_batching_and_skewed_branches(
    spark, at_scale, monkeypatch, batch_keys, key_turns
):
    monkeypatch.setattr(conversations, "BATCH_KEYS", batch_keys)
    monkeypatch.setattr(conversations, "BLOCK_KEYS", 40)
    monkeypatch.setattr(conversations, "KEY_TURNS", key_turns)
    rng = random.Random(0)
    chats = [
        rng.choices(["hi", "why?", "né"], [6, 2, 1], k=rng.randint(1, 10))
        for _ in range(200)
    ]
    chats += [["hi", "hi", "bye"]] * 100 + [["hi"] * 50, ["hi"] * 48]
    rng.shuffle(chats)
    rows = [
        (7 * chat_index - 300, 3 * turn + chat_index, "user", text)
        for chat_index, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    trie = conversations.build_prefix_trie(
        create_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    assert_same_rows(
        select_trie_summary(trie), reference_trie(group_ordered_turns(rows))
    )


def test_handles_edge_case_rows(spark):
    long_text = "ha" * 200_000
    rows = [
        *[
            (1, None, None, None),
            (1, -5, "user", long_text),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
        ],
        *[
            (2, 0, "", ""),
            (2, 1, "user", long_text),
            (2, 2, "user", "a"),
            (2, 2, "user", "a"),
        ],
        *[(3, 0, "", ""), (3, 1, "user", f"{long_text}!"), (None, 0, "user", "no id")],
        *[(-(2**63), 0, "a:", "b"), (2**63 - 1, 0, "a", ":b"), (10, 0, "a", ":b")],
    ]
    conflicting_columns = {
        name: F.lit("clash") for name in ("depth", "node", "place", "count", "n_turns")
    }
    turns_df = create_df(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
    ids_df = create_df(spark, [(9,), (9,), (100,), (1,), (None,)], "conv_id int")
    trie = conversations.build_prefix_trie(turns_df, ids_df)
    assert_same_rows(
        select_trie_summary(trie),
        reference_trie(group_ordered_turns(rows) | {9: [], 100: []}),
    )


def test_empty_conversations_end_at_root_and_empty_input_has_no_nodes(spark):
    empty_df = create_df(spark, [], TURN_SCHEMA)
    trie = conversations.build_prefix_trie(
        empty_df, create_df(spark, [(4,)], "conv_id bigint")
    )
    assert_same_rows(select_trie_summary(trie), reference_trie({4: []}))
    assert select_trie_summary(conversations.build_prefix_trie(empty_df)).isEmpty()
