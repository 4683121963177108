"""Test PII redaction against a reference implementation. All addresses and numbers are synthetic."""

import hashlib
import math
import random
from collections import Counter

import regex

from starsift.llm import queries
from starsift.llm.sanitise import sanitise
from starsift.plans.joins import expand
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in regex.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_identifiers(text):
    matches = [
        (kind, m)
        for kind in PATTERNS
        for m in regex.finditer(PATTERNS[kind], text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def mask_spans(text, spans):
    for _, start, end in spans:
        text = text[:start] + "\n" * (end - start) + text[end:]
    return text


def find_identifiers_after_masking(text):
    return sorted(
        find_identifiers(mask_spans(text, find_identifiers(text))),
        key=lambda span: span[1:],
    )


def reference_spans(rows):
    """Return each document's identifier and quasi-identifier spans under the default settings."""
    terms = {}
    pairs = {}
    entity_counts = Counter()
    term_counts = Counter()
    for doc_id, text, *_ in rows:
        identifiers, mentions = (
            find_identifiers(text) + find_identifiers_after_masking(text),
            [],
        )
        for kind, start, end in identifiers:
            value = text[start:end].lower()
            digits = regex.sub("[^0-9]", "", value)
            mentions.append(
                ((kind, digits if kind in ("card", "phone") else value), start, end)
            )
        words = regex.finditer(r"[\p{L}\p{M}\p{N}]+", mask_spans(text, identifiers))
        terms[doc_id] = [(word[0].lower(), *word.span()) for word in words]
        pairs[doc_id] = {
            (entity, term) for entity, *_ in mentions for term, *_ in terms[doc_id]
        }
        entity_counts.update({entity for entity, *_ in mentions})
        term_counts.update({term for term, *_ in terms[doc_id]})
    pair_counts = Counter(pair for doc_pairs in pairs.values() for pair in doc_pairs)

    def is_quasi_identifier(entity, term):
        prior = entity_counts[entity] / len(rows)
        posterior = pair_counts[entity, term] / term_counts[term]
        outcomes = (posterior, prior), (1 - posterior, 1 - prior)
        log_likelihood_ratio = term_counts[term] * sum(
            p * math.log(p / q) for p, q in outcomes if p
        )
        has_high_pmi = math.log(posterior / prior) >= -0.8 * math.log(prior)
        return has_high_pmi and log_likelihood_ratio >= 0.8 * math.log(len(rows))

    spans = {}
    for doc_id, text, *_ in rows:
        quasi_identifiers = {
            term for entity, term in pairs[doc_id] if is_quasi_identifier(entity, term)
        }
        spans[doc_id] = find_identifiers(text) + [
            ("exposed", a, b) for _, a, b in find_identifiers_after_masking(text)
        ]
        spans[doc_id] += [
            ("term", a, b) for term, a, b in terms[doc_id] if term in quasi_identifiers
        ]
    return spans


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def get_identifier_spans(row):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind in PATTERNS
    ]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"@..+- (_😀é﻿",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "0255",
        "256",
        "10.0.0",
        "+1 555 0100 12",
    ]
    parts += ["4111 1111-1111 1111", "0" * 8]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1_500)]
    rows = collect_by_doc_id(
        sanitise(
            create_documents_df(spark, make_document_rows(texts)), min_support=10_000
        )
    )
    assert {kind for text in texts for kind, *_ in find_identifiers(text)} == set(
        PATTERNS
    )
    for doc_id, text in enumerate(texts):
        spans = find_identifiers(text)
        assert get_identifier_spans(rows[doc_id]) == spans
        spans += find_identifiers_after_masking(text)
        unmasked = [
            c for i, c in enumerate(text) if not any(a <= i < b for _, a, b in spans)
        ]
        assert regex.sub(r"\[[A-Z]+\]", "", rows[doc_id].text) == "".join(unmasked)


def test_quasi_identifiers_are_generalised_or_removed(spark, at_scale):
    clean_texts = [
        f"The market sells a marble, says the baker. {generate_text(n, 10)}"
        for n in range(40)
    ]
    padding = "the " * 40
    texts = [
        f"Marisol Quixley, the baker: MQ@example.com {padding} ask MARISOL",
        "mq@example.com says Marisol Quixley",
        "The baker has Fenwick fever and takes zolpiram",
        "zolpiram, says the baker, cures fenwick fever",
        "Only once is Yarrow near +1 (555) 555-0100 192.0.2.1",
    ]
    docs_df = create_documents_df(spark, make_document_rows(texts + clean_texts))
    result_df = sanitise(docs_df, protected=["Fenwick fever"])
    assert [row.text for _, row in sorted(collect_by_doc_id(result_df).items())] == [
        f"mar* [REMOVED], the baker: [EMAIL] {padding} [REMOVED] mar*",
        "[EMAIL] says mar* [REMOVED]",
        "The baker [REMOVED] [PROTECTED] [REMOVED] [REMOVED] [REMOVED]",
        "[REMOVED], says the baker, [REMOVED] [PROTECTED]",
        "[REMOVED] " * 5 + "[EXPOSED] [IP]",
        *clean_texts,
    ]
    assert not regex.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_quasi_identifiers_at_any_distance_from_entity(spark):
    padding = "the " * 100
    # Names and addresses are synthetic.
    cases = {
        "Quixley mq@example.com": "[REMOVED] [EMAIL]",
        "mq@example.com Quixley": "[EMAIL] [REMOVED]",
        f"Quixley {padding} mq@example.com": f"[REMOVED] {padding} [EMAIL]",
        f"Theobald {padding} t@example.com 192.0.2.1": f"the* {padding} [EMAIL] [IP]",
        f"ΟΔΟΣ.the {padding} o@example.com": f"[REMOVED].the {padding} [EMAIL]",
        "Quixley": "Quixley",
    }
    rows = collect_by_doc_id(
        sanitise(
            create_documents_df(
                spark, make_document_rows([*cases, *["the market"] * 40])
            )
        )
    )
    assert [rows[n].text for n in range(len(cases))] == list(cases.values())


def test_redacts_every_name_in_contact_list(spark):
    # Synthetic contact list.
    contact_list = " ".join(f"name{n} u{n}@example.com" for n in range(5_000))
    rows = collect_by_doc_id(
        sanitise(
            create_documents_df(
                spark, make_document_rows([contact_list, *["name"] * 9])
            )
        )
    )
    assert rows[0].text == " ".join(["nam* [EMAIL]"] * 5_000)


def test_contact_list_avoids_cross_join_when_emails_also_have_own_pages(
    spark, monkeypatch
):
    """Cross joining the contact list's emails and words would produce 400 million rows."""
    expanded_counts = []

    def expand_spy(*args):
        expanded_counts.append(expand(*args).count())
        return expand(*args)

    monkeypatch.setattr("starsift.llm.sanitise.expand", expand_spy)
    # Synthetic pages, plus two copies of a contact list that concatenates them.
    pages = [f"name{n} u{n}@example.com" for n in range(20_000)]
    rows = collect_by_doc_id(
        sanitise(
            create_documents_df(
                spark, make_document_rows([" ".join(pages)] * 2 + pages)
            )
        )
    )
    assert rows[0].text == rows[1].text == " ".join([rows[2].text] * 20_000)
    assert rows[2].text == "nam* [EMAIL]" and expanded_counts == [20_000]


def test_expands_only_rare_terms_cooccurring_with_shared_entity(spark, monkeypatch):
    candidate_forms = set()

    def expand_spy(counts_df, *args):
        candidate_forms.update(row.form for row in counts_df.collect())
        return expand(counts_df, *args)

    monkeypatch.setattr("starsift.llm.sanitise.expand", expand_spy)
    # Synthetic pages; only one email co-occurs with different entities across documents.
    pages = [f"the name{n} u{n}@example.com" for n in range(200)]
    pages += [
        "the Quixley mq@example.com 192.0.2.1",
        "the Quixley mq@example.com 192.0.2.2",
    ]
    rows = collect_by_doc_id(
        sanitise(create_documents_df(spark, make_document_rows(pages)))
    )
    actual = {
        n: [(s.kind, s.start, s.end) for s in row.spans] for n, row in rows.items()
    }
    assert actual == reference_spans(make_document_rows(pages)) and candidate_forms == {
        "quixley",
        "qui*",
    }


def test_common_footer_causes_few_redactions(spark, corpus):
    # The footer's email address is synthetic.
    footer_ids = {
        doc_id for doc_id, text, *_ in corpus[::3] if not find_identifiers(text)
    }
    rows = [
        (n, text + "\noffice@example.com" * (n in footer_ids), *rest)
        for n, text, *rest in corpus
    ]
    result = collect_by_doc_id(sanitise(create_documents_df(spark, rows)))
    n_redacted = sum(
        span.kind == "term" for doc_id in footer_ids for span in result[doc_id].spans
    )
    assert n_redacted < 0.01 * sum(
        len(text.split()) for n, text, *_ in rows if n in footer_ids
    )


def test_aggregates_term_counts_across_documents_per_entity(spark, at_scale):
    # Synthetic texts: terms correlate with people, who co-occur in varying combinations.
    rng, texts = random.Random(0), []
    for _ in range(150):
        people = rng.sample(range(25), rng.choice([0, 0, 1, 1, 2, 3]))
        words = [f"w{person}x{rng.randrange(4)}" for person in people for _ in range(2)]
        words += [
            f"w{rng.randrange(40)}x{rng.randrange(9)}" for _ in range(rng.randrange(3))
        ]
        texts.append(" ".join(words + [f"p{person}@example.com" for person in people]))
    rows = collect_by_doc_id(
        sanitise(create_documents_df(spark, make_document_rows(texts)))
    )
    expected = reference_spans(make_document_rows(texts))
    assert {
        n: [(s.kind, s.start, s.end) for s in row.spans] for n, row in rows.items()
    } == expected
    n_redacted = sum(span[0] == "term" for spans in expected.values() for span in spans)
    assert 50 < n_redacted < sum(text.count("w") for text in texts if "@" in text) - 50


def test_scales_to_long_runs_and_many_identifiers(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "u@example.com é " * 20_000,
    ]
    rows = collect_by_doc_id(
        sanitise(create_documents_df(spark, make_document_rows(texts)))
    )
    masked = ["[EMAIL].", "[EMAIL] [REMOVED] " * 20_000]
    assert [rows[n].text for n in range(4)] == [*texts[:2], *masked]


def test_edge_case_rows_without_identifiers_are_unchanged(odd, odd_docs):
    rows = collect_by_doc_id(sanitise(odd_docs, keep=["mentions", "spans"]))
    assert rows == {doc_id: (doc_id, text, [], "clash") for doc_id, text, *_ in odd}


def test_empty_input_returns_no_rows(no_docs):
    assert sanitise(no_docs).isEmpty()


def test_corpus_pii_matches_reference(spark, folder, corpus):
    rows = collect_by_doc_id(queries.personal_data(spark, folder))
    expected = reference_spans(corpus)
    assert rows.keys() == expected.keys() and any(
        "term" in row.spans for row in rows.values()
    )
    for doc_id, spans in expected.items():
        identifier_spans = [span for span in spans if span[0] != "term"]
        counts = [
            sum(span[0] == kind for span in identifier_spans) for kind in PATTERNS
        ]
        digest = hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest()
        assert rows[doc_id][:7] == (doc_id, *counts, digest, format_spans(spans))
        assert not find_identifiers(rows[doc_id].text)
