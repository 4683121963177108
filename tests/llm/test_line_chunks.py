"""Test chunk deduplication against a sequential reference and verify its guarantees."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm import line_chunks, queries
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)

SPARK_HASH_SEED = 42


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_chunks(lines, window, rotation):
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag, line_hash in enumerate(
            reversed(hashes[max(i + 1 - window, 0) : i + 1])
        ):
            window_hash ^= rotate_left(line_hash, (lag + rotation) % 64)
        rolling_hashes.append(window_hash - 2**64 * (window_hash >= 2**63))
    candidates = range(1, len(lines) - 2)
    boundaries = [
        i + 1
        for i in candidates
        if rolling_hashes[i - 1] < rolling_hashes[i] >= rolling_hashes[i + 1]
    ]
    return list(zip([0, *boundaries], [*boundaries, len(lines)]))


def reference_deduplicate(rows, window=2, min_lines=2, n_cuts=8):
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows):
        lines, removed_ranges = (text or "").split("\n"), []
        chunkings = [
            reference_chunks(lines, window, 64 * i // n_cuts) for i in range(n_cuts)
        ]
        for start, end in sorted(set().union(*chunkings)):
            chunk = tuple(lines[start:end])
            n_nonblank = sum(bool(line.strip(" \t\x0b\x0c\r")) for line in chunk)
            if chunk in seen and n_nonblank >= min_lines:
                removed_ranges.append(range(start, end))
            seen.add(chunk)
        removed_indices = set().union(*removed_ranges)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, deduped_text, len(removed_ranges), len(removed_indices)))
    return result


def generate_repetitive_rows():
    rng = random.Random(0)
    lines = ["", " ", "a", "b", "c", "A", "a "]
    return make_document_rows(
        "\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(150)
    )


@pytest.mark.parametrize("window, min_lines, n_cuts", [(2, 2, 1), (3, 3, 1), (2, 2, 8)])
def test_keeps_only_first_occurrence_of_duplicate_chunks(
    spark, at_scale, window, min_lines, n_cuts
):
    rows = generate_repetitive_rows()
    docs_df = create_documents_df(spark, rows)
    deduped_df = line_chunks.remove_repeated_chunks(
        docs_df, window, min_lines, n_cuts=n_cuts
    )
    assert_same_rows(deduped_df, reference_deduplicate(rows, window, min_lines, n_cuts))


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_fingerprint", lambda hashes: F.size(hashes) % 2)
    rows = generate_repetitive_rows()
    assert_same_rows(
        line_chunks.remove_repeated_chunks(create_documents_df(spark, rows)),
        reference_deduplicate(rows),
    )


def test_deduplicates_passages_at_any_offset_and_keeps_single_lines(spark):
    passage = generate_text(0, 480).split("\n")
    surrounding_lines = [
        ["Home | About", *generate_text(n + 1, 12 * (n + 2)).split("\n")]
        for n in range(8)
    ]
    texts = [
        "\n".join([*lines[:-1], *passage, lines[-1]]) for lines in surrounding_lines
    ]
    deduped_rows = collect_by_doc_id(
        line_chunks.remove_repeated_chunks(
            create_documents_df(spark, make_document_rows(texts))
        )
    )
    assert deduped_rows[0].text == texts[0]
    for doc_id in range(1, 8):
        assert deduped_rows[doc_id].n_lines_removed >= 0.75 * len(passage)
        lines = deduped_rows[doc_id].text.split("\n")
        assert [line for line in lines if line not in passage] == surrounding_lines[
            doc_id
        ]


def test_deduplicates_most_short_passage_lines_without_losing_distinct_lines(spark):
    passages = [generate_text(n, 60) for n in range(100)]
    texts = [
        "\n".join([generate_text(1000 + n, 36), passage, generate_text(2000 + n, 36)])
        for n, passage in enumerate(passages * 2)
    ]
    deduped_rows = line_chunks.remove_repeated_chunks(
        create_documents_df(spark, make_document_rows(texts))
    ).collect()
    assert sum(row.n_lines_removed for row in deduped_rows) >= 0.8 * 5 * len(passages)
    remaining_lines = {line for row in deduped_rows for line in row.text.split("\n")}
    assert remaining_lines == {line for text in texts for line in text.split("\n")}


def test_removes_all_lines_of_large_duplicate_document(spark):
    text = "\n".join(map(str, range(100_000)))
    deduped_df = line_chunks.remove_repeated_chunks(
        create_documents_df(spark, make_document_rows([text, text]))
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), [(0, text), (1, "")])


def test_preserves_passthrough_columns_for_edge_case_rows(odd, odd_docs):
    deduped_df = line_chunks.remove_repeated_chunks(odd_docs, keep=["suspects", "text"])
    assert_same_rows(
        deduped_df, [(*row, "clash") for row in reference_deduplicate(odd)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert line_chunks.remove_repeated_chunks(no_docs).isEmpty()


def test_corpus_deduplication_matches_reference(spark, folder, corpus):
    assert_same_rows(
        queries.texts_without_repeated_chunks(spark, folder),
        reference_deduplicate(corpus),
    )
