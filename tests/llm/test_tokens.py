"""Test the caching encoder against the reference tokenizer, and round-trip the ORC token store."""

import re
import zlib
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starsift.llm import queries, tokens
from starsift.llm.token_store import read_token_store, write_token_store
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

BYTE_BPE = tokens.get_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_BPE = tokens.get_tokenizer_path(queries.WORD_TOKENIZER)
FRAGMENTS = [*"  \n\n\t.,!;:'<aZs1é́ \u0085 　Σ😀\x00", "<|endoftext|>", "the"]


@cache
def library_and_encoder(path):
    return Tokenizer.from_file(path), tokens.Encoder(Path(path).read_text())


def reference_token_ids(path, text, eos_id):
    return [
        *library_and_encoder(path)[0].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def encode_to_lists(encoder, texts, eos_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), eos_id)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_cached_encoding_matches_full_text_encoding(path, texts):
    encoder = library_and_encoder(path)[1]
    assert encode_to_lists(encoder, texts, 2) == [
        reference_token_ids(path, text, 2) for text in texts
    ]


def test_encoding_is_correct_after_repeated_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_SLOTS", 16)
    encoder = tokens.Encoder(Path(BYTE_BPE).read_text())
    for text in [generate_text(seed % 2, 300) for seed in range(4)]:
        assert encode_to_lists(encoder, [text], 2) == [
            reference_token_ids(BYTE_BPE, text, 2)
        ]


def test_encodes_full_text_when_tokens_span_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "f": 2, "f ": 3}, [("f", " ")]))
    assert encode_to_lists(tokens.Encoder(tokenizer.to_str()), ["f e e"]) == [
        [3, 0, 1, 0]
    ]


def test_store_round_trips_all_documents_in_order(
    spark, odd, odd_docs, tmp_path, at_scale
):
    write_token_store(odd_docs, tmp_path / "store", BYTE_BPE, end_id=2)
    expected = [
        (doc_id, reference_token_ids(BYTE_BPE, text, 2))
        for doc_id, text, *_ in sorted(odd)
    ]
    part_files = sorted((tmp_path / "store").glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in read_token_store(spark, part_file).collect()
    ]
    assert len(part_files) > 1
    assert rows == [(doc_id, len(ids), ids) for doc_id, ids in expected]


def test_empty_input_writes_empty_store(spark, no_docs, tmp_path):
    write_token_store(no_docs, tmp_path / "store", BYTE_BPE, end_id=2)
    assert read_token_store(spark, tmp_path / "store").isEmpty()


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    docs_df = create_documents_df(
        spark, [(2 * n, generate_text(n, 8), None, None) for n in range(12_000)]
    )
    write_token_store(
        docs_df, tmp_path / "store", BYTE_BPE, 2, 1 << 16, false_positive_rate=1e-6
    )
    [part_file] = (tmp_path / "store").glob("part-*")
    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = orc.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(part_file)),
        orc.readerOptions(hadoop_conf),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 2
    kinds = set(re.findall(r"kind: (\w+)", footer))
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2"} <= kinds

    def count_matched_and_scanned_rows(doc_id):
        df = read_token_store(spark, part_file, [doc_id])
        n_matched = len(df.collect())
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(5_000)
    assert n_matched == 1 and n_scanned <= 1_000
    # An odd id is absent but within a row group's min/max, so only the Bloom filter can prune it.
    assert count_matched_and_scanned_rows(5_001) == (0, 0)
    configure("spark.sql.files.maxPartitionBytes", str(part_file.stat().st_size // 4))
    partition_ids_df = read_token_store(spark, part_file).selectExpr(
        "spark_partition_id()"
    )
    assert (
        partition_ids_df.count() == 12_000 and partition_ids_df.distinct().count() > 2
    )


def test_stored_corpus_tokens_match_reference(spark, folder, corpus):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(corpus):
        ids = reference_token_ids(BYTE_BPE, text, 2)
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert_same_rows(queries.stored_tokens(spark, folder), expected)
