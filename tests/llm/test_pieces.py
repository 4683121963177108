"""Test subword sampling against the exact distribution and verify lossless round trips."""

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starsift.llm import queries
from starsift.llm.arrays import splitmix64
from starsift.llm.lattice import PieceModel
from starsift.llm.pieces import decode_pieces, sample_pieces
from starsift.llm.tokens import get_tokenizer_path
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)

MODEL = get_tokenizer_path(queries.PIECE_MODEL)


@cache
def library_and_model():
    return SentencePieceProcessor(model_file=MODEL), PieceModel(
        Path(MODEL).read_bytes()
    )


def enumerate_segmentations(text):
    processor, _ = library_and_model()
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        prefix_ids = (processor.piece_to_id(text[:length]),)
        if processor.is_unknown(prefix_ids[0]) and length == 1:
            prefix_ids = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        if not processor.is_unknown(prefix_ids[0]):
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(text[length:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.0), ("on été", 0.2), ("an🦩de", 0.5)]
)
def test_sampled_segmentations_match_exact_distribution(text, alpha):
    model, n_samples = library_and_model()[1], 40_000
    samples = model.sample(
        pa.array([text] * n_samples), splitmix64(np.arange(n_samples)), alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    segmentations = list(enumerate_segmentations("▁" + text.replace(" ", "▁")))
    weights = np.exp(
        [alpha * model.log_probs[list(ids)].sum() for ids in segmentations]
    )
    assert counts.keys() <= set(segmentations)
    assert [counts[ids] / n_samples for ids in segmentations] == pytest.approx(
        weights / weights.sum(), abs=0.008
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\t<s>aé\x00"), min_size=1), st.floats(0, 50))
def test_arbitrary_text_round_trips_with_both_decoders(texts, alpha):
    processor, model = library_and_model()
    samples = model.sample(pa.array(texts), splitmix64(np.arange(len(texts))), alpha)
    assert model.decode(samples).to_pylist() == [text.encode() for text in texts]
    assert [processor.decode(ids) for ids in samples.to_pylist()] == texts


def test_sampling_is_deterministic_per_seed_and_key(spark):
    docs_df = create_documents_df(
        spark, make_document_rows([generate_text(n % 10, 40) for n in range(30)])
    )
    baseline = collect_by_doc_id(sample_pieces(docs_df, MODEL))
    subset = collect_by_doc_id(
        sample_pieces(docs_df.filter("doc_id > 10").repartition(3), MODEL)
    )
    reseeded = collect_by_doc_id(sample_pieces(docs_df, MODEL, seed=1))
    assert all(baseline[doc_id] == row for doc_id, row in subset.items())
    assert (
        len({tuple(row.ids) for row in [*baseline.values(), *reseeded.values()]}) == 60
    )


def test_edge_case_rows_round_trip(odd_docs):
    sampled_df = sample_pieces(odd_docs, MODEL)
    assert_same_rows(
        decode_pieces(sampled_df, MODEL), odd_docs.select("doc_id", "text").fillna("")
    )
    assert sampled_df.distinct().count() == odd_docs.distinct().count()


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark):
    processor, _ = library_and_model()
    ids = [
        None,
        [1, processor.piece_to_id("▁the"), None, 2],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        create_df(spark, enumerate(ids), "doc_id int, ids array<int>"), MODEL
    )
    assert_same_rows(decoded_df, enumerate(["", "the", "�"]))


def test_empty_input_returns_no_rows(no_docs):
    assert decode_pieces(sample_pieces(no_docs, MODEL), MODEL).isEmpty()


def test_corpus_tokenization_is_lossless(spark, folder, corpus):
    processor = library_and_model()[0]
    rows = collect_by_doc_id(queries.sampled_pieces(spark, folder))
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in rows.values())
    assert {doc_id: processor.decode(row.ids) for doc_id, row in rows.items()} == {
        r[0]: r[1] for r in corpus
    }
