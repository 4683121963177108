"""Test sequence packing against a sequential deficit round-robin reference."""

import math
import random
from collections import Counter, defaultdict, deque
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.llm import packing, queries
from starsift.llm.packing import assemble_windows, pack_mixture
from tests.helpers import create_df
from tests.llm.corpora import create_documents_df, generate_text
from tests.llm.test_tokens import WORD_BPE, checksum, reference_token_ids

THREE_SOURCES = ["hot"] * 40 + ["books"] * 15 + ["rare"]


def reference_round_robin(docs_by_source, weights, window_size, min_piece):
    """Return the tokens of all sources in sequential deficit round-robin order."""
    quanta = {
        source: Fraction(window_size * weights[source], sum(weights.values()))
        for source in docs_by_source
    }
    queues = defaultdict(deque)
    deficits = Counter()
    scheduled_tokens = []
    for source, quantum in quanta.items():
        piece_size = min_piece if quantum < min_piece else 1
        for tokens in docs_by_source[source]:
            boundaries = [
                0,
                *range(piece_size, len(tokens) - piece_size + 1, piece_size),
                len(tokens),
            ]
            queues[source] += [tokens[start:end] for start, end in pairwise(boundaries)]
    while any(queues.values()):
        for source, queue in sorted(queues.items()):
            deficits[source] += quanta[source]
            while queue and deficits[source] >= len(queue[0]):
                deficits[source] -= len(queue[0])
                scheduled_tokens += queue.popleft()
    return scheduled_tokens


def expand_token_positions(pieces, window_size):
    """Return ``(doc_id, position)`` for every token, asserting that the pieces are contiguous."""
    tokens = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(len(tokens), window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window_size - piece.offset
        tokens += [(piece.doc_id, piece.start + i) for i in range(piece.length)]
    return tokens


def list_token_positions(ids_by_doc):
    return [
        (doc_id, position)
        for doc_id in sorted(ids_by_doc)
        for position in range(len(ids_by_doc[doc_id]))
    ]


@pytest.mark.parametrize(
    "sources, weights, min_piece",
    [
        (THREE_SOURCES, None, 1),
        (THREE_SOURCES, {"hot": 30, "books": 69, "rare": 1}, 1),
        (THREE_SOURCES, {"hot": 30, "books": 69, "rare": 1}, 8),
        ([f"site{i}" for i in range(56)], None, 8),
    ],
)
def test_distributed_packing_matches_sequential_schedule(
    spark, at_scale, sources, weights, min_piece
):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, rng.randint(0, 40)), None, source)
        for n, source in enumerate(sources)
    ]
    docs_df = create_documents_df(spark, rows)
    docs_by_source = defaultdict(list)
    for doc in docs_df.orderBy(F.xxhash64(F.lit(7), "doc_id")).collect():
        docs_by_source[doc.source].append(
            list_token_positions(
                {doc.doc_id: reference_token_ids(WORD_BPE, doc.text, 1)}
            )
        )
    effective_weights = weights or {
        source: sum(map(len, docs)) for source, docs in docs_by_source.items()
    }
    pieces_df = pack_mixture(
        docs_df, WORD_BPE, 1, 32, weights, seed=7, min_piece=min_piece
    )
    assert expand_token_positions(pieces_df.collect(), 32) == reference_round_robin(
        docs_by_source, effective_weights, 32, min_piece
    )


def test_rare_source_in_large_corpus_produces_one_row_per_piece(spark):
    sizes_df = create_df(
        spark, [(0, "rare", 500)], "doc_id bigint, source string, doc_tokens bigint"
    )
    quanta_df = spark.sql(
        "SELECT 'rare' AS source, 500 * 2048BD AS credit, 5000000000000BD AS price"
    )
    scheduled_rows = sorted(
        packing._schedule_parts(sizes_df, quanta_df, seed=0, min_piece=32).collect()
    )
    assert [row.length for row in scheduled_rows] == [32] * 14 + [52]
    assert scheduled_rows[-1]["round"] == 5 * 10**12 // 2048 - 1


def test_packs_edge_case_rows_and_pads_last_window(odd, odd_docs):
    ids_by_doc = {
        doc_id: reference_token_ids(WORD_BPE, text, 1) for doc_id, text, *_ in odd
    }
    pieces_df = pack_mixture(odd_docs, WORD_BPE, end_id=1)
    tokens = expand_token_positions(pieces_df.collect(), 2048)
    assert sorted(tokens) == list_token_positions(ids_by_doc)
    windows = sorted(assemble_windows(pieces_df, pad_id=70_000).collect())
    packed_ids = np.frombuffer(
        b"".join(window.ids for window in windows), "<u4"
    ).tolist()
    assert packed_ids == [ids_by_doc[doc_id][pos] for doc_id, pos in tokens] + [
        70_000
    ] * (-len(tokens) % 2048)


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_mixture(no_docs, WORD_BPE, end_id=1).isEmpty()


def test_rejects_zero_or_missing_source_weight(spark):
    docs_df = create_documents_df(spark, [(0, "a", None, "web")])
    with pytest.raises(ValueError, match="positive"):
        pack_mixture(docs_df, WORD_BPE, 1, weights={"web": 0})
    with pytest.raises(PySparkException, match="'web' has no weight"):
        pack_mixture(docs_df, WORD_BPE, 1, weights={"books": 1})


def test_windows_match_corpus_source_proportions(spark, folder, corpus):
    ids_by_doc = {
        doc_id: reference_token_ids(WORD_BPE, text, 1) for doc_id, text, *_ in corpus
    }
    pieces = queries.packed_windows(spark, folder).collect()
    assert sorted(expand_token_positions(pieces, 2048)) == list_token_positions(
        ids_by_doc
    )
    source_totals = Counter()
    window_counts = defaultdict(Counter)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
        source_totals[piece.source] += piece.length
        window_counts[piece.sequence_id][piece.source] += piece.length
    assert len(window_counts) == math.ceil(source_totals.total() / 2048)
    errors = [
        abs(window_counts[sequence_id][source] - 2048 * total / source_totals.total())
        for sequence_id in range(len(window_counts) - 2)
        for source, total in source_totals.items()
    ]
    assert max(errors) <= len(source_totals) and np.mean(errors) < 1
