"""Small test corpora. All texts and identifiers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "carried component_id count digest ids kept language length mentions n_tokens offset part "
    "perplexity rank row score seed shard size slot spans start suspects vector weight width _salt"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "12 345 !?",
    "It's  Élan,  é　 ΟΔΟΣ İ.\n\n  \x1c\x00 漢字、かな 😀﻿ ▁x\r\nend ",
    "a  <|endoftext|> b<|startoftext|> <s> </s> <0x41>",
    "x" * 3_000,
]


def generate_text(seed, n_words, line_words=12):
    """Generate lines of random pronounceable words from a large vocabulary."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_document_rows(texts, lang="xx", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, duplicates, null fields and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *[generate_text(1, 80)] * 3,
        *[generate_text(n, 70) for n in range(2, 12)],
    ]
    extreme_id_rows = [
        (-(2**63), generate_text(12, 60), None, None),
        (2**63 - 1, None, None, ""),
    ]
    return make_document_rows(texts) + extreme_id_rows


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def create_dirty_df(spark, rows):
    """Create a documents DataFrame, adding two duplicates, a null-ID row and conflicting columns."""
    df = create_documents_df(
        spark, [*rows, rows[0], rows[-2], (None, "no id", None, None)]
    )
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
