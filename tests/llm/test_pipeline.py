"""Test each pipeline stage's effect on synthetic bad documents and edge-case rows."""

import re

import numpy as np
import pytest

import corpus_pipeline
from starsift.plans.checkpoints import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.llm.test_tokens import WORD_BPE, reference_token_ids

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tmp_path):
    clean_texts = [
        generate_text(n, 300, line_words=300 if n == 1 else 12) for n in range(30)
    ]
    bad_texts = {
        "short": "too few words",
        "repetitive": "buy it now " * 40,
        "markup": " ".join(f"{word}$%&#*" for word in generate_text(30, 100).split()),
        "copy": clean_texts[0],
        "near copy": clean_texts[1] + " kala",
        "near copy of many lines": f"{clean_texts[2]}\n{generate_text(32, 20)}",
        # A synthetic name and email address, each appearing once.
        "personal": f"{generate_text(31, 300)} Kalamirotu kala@example.com",
    }
    rows = make_document_rows([*clean_texts, *bad_texts.values()])
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_ids = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    # With 31 documents, any word or prefix unique to the PII document reveals the email address.
    shared_words = set(" ".join(clean_texts).split())
    prefix_masks = {word[:3]: f"{word[:3]}*" for word in shared_words}

    def mask_word(match):
        return (
            match[0]
            if match[0] in shared_words
            else prefix_masks.get(match[0][:3], "[REMOVED]")
        )

    redacted_text = re.sub(r"\w+", mask_word, generate_text(31, 300)) + " kal* [EMAIL]"
    expected = {**dict(enumerate(clean_texts)), len(rows) - 1: redacted_text}
    assert packed_ids == {
        doc_id: reference_token_ids(WORD_BPE, text, 1)
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, odd, odd_docs, name):
    texts = {doc_id: text for doc_id, text, *_ in odd}
    duplicate_ids = [
        doc_id for doc_id, text in texts.items() if text == generate_text(1, 80)
    ][1:]
    short_doc_ids = [
        doc_id for doc_id, text in texts.items() if len((text or "").split()) < 50
    ]
    dropped_by_stage = {
        "quality_rules": short_doc_ids,
        "line_dedup": duplicate_ids,
        "jaccard_join": duplicate_ids,
    }
    result_df = materialize(STAGES[name](spark, odd_docs, ""))
    if name == "packing":
        assert {
            row.doc_id for row in result_df.select("doc_id").collect()
        } == texts.keys()
        return
    assert result_df.dtypes == odd_docs.select(*COLUMNS).dtypes
    assert collect_by_doc_id(result_df) == {
        row[0]: (*row, None if row[1] is None else len(row[1]))
        for row in odd
        if row[0] not in dropped_by_stage.get(name, [])
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_docs, name):
    assert materialize(STAGES[name](spark, no_docs, "")).isEmpty()
