"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only Spark SQL functions.

Masking an identifier is not enough if it can be inferred from the surrounding words. In a corpus of
``N`` documents, an entity mentioned in ``n_e`` of them has information content ``log(N / n_e)``. A
term that occurs in ``n_t`` documents, ``n_et`` of which also mention the entity, discloses the
pointwise mutual information ``log(N * n_et / (n_e * n_t))``. A term that discloses too large a
fraction is generalised, or redacted if its generalised form would still disclose too much.

For a common entity, such as an address in a footer, many rare words would appear to disclose it
fully. A term must therefore also co-occur with the entity more often than expected by chance,
according to the log-likelihood ratio test of Dunning (1993).
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.sharing import with_optimizer_barrier
from starsift.llm.identifiers import (
    IDENTIFIER_TYPES,
    TERM_CHARACTER,
    IdentifierType,
    find_identifiers,
    build_protected_type,
)
from starsift.llm.rows import pack_passthrough, prepare_documents, unpack_passthrough
from starsift.llm.spans import find_matches, replace_spans
from starsift.plans.checkpoints import materialize, row_count, materialize_with_cleanup
from starsift.plans.joins import expand, lookup
from starsift.plans.prefilter import split_by_bloom_filter, prefiltered_anti_join

TERM_PATTERN = f"{TERM_CHARACTER}++"
REDACTION_PLACEHOLDER = "[REMOVED]"
_EPSILON = 1e-9
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def initial_letters(term: Column) -> Column:
    """Generalise a term to its three-character prefix plus ``*``. The default needs no taxonomy."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


def sanitise(
    docs: DataFrame,
    disclosure: float = 0.8,
    min_support: int = 1,
    protected: Sequence[str] = (),
    generalise: Callable[[Column], Column] = initial_letters,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Mask identifiers, and generalise or redact the terms that disclose them.

    Returns ``doc_id``, the sanitised ``text``, the replaced ``spans`` and the ``keep`` columns.

    Entities are e-mail and IP addresses, card and phone numbers, and the names in ``protected``.
    Each mention is replaced with a tag such as ``[EMAIL]``, or ``[EXPOSED]`` if it only matches
    after an adjacent mention is masked. Terms are lowercased runs of letters and digits. A term
    discloses an entity if they co-occur, at any distance, in at least ``min_support`` documents,
    the term reveals at least the fraction ``disclosure`` of the entity's information content, and
    the log-likelihood ratio is at least that fraction of ``log(N)``. The term is then replaced with
    ``generalise(term)`` throughout the documents that mention the entity, or redacted if that value
    is null or also discloses an entity in the document. Documents without entities are unchanged.

    ``spans`` holds ``start, end, kind, replacement``, with offsets in code points of the original
    text, ordered by kind (``term`` last) and then by start. Null and empty texts are unchanged,
    long texts are searched in full, and identical texts count as separate documents. Rows with a
    null id are dropped, ids are deduplicated, and other columns are ignored. Empty input returns no
    rows.
    """
    require_at_least(0, disclosure=disclosure)
    require_at_least(
        1, min_support=min_support, name_length=min(map(len, protected), default=1)
    )
    identifier_types = (
        (*IDENTIFIER_TYPES, build_protected_type(protected))
        if protected
        else IDENTIFIER_TYPES
    )
    text = F.col("text")
    input_df = prepare_documents(docs, pack_passthrough(keep))
    scanned_df = input_df.select(
        "*",
        with_optimizer_barrier(find_identifiers(text, identifier_types)).alias(
            "mentions"
        ),
    )
    flagged_df = materialize(
        _with_masked_text(scanned_df.filter(F.size("mentions") > 0), identifier_types)
    )
    # Most documents have no mentions. They are re-read as needed, never materialized or shuffled.
    clean_df = prefiltered_anti_join(input_df, flagged_df, "doc_id")

    clean_texts_df = clean_df.select("doc_id", text.alias("prose"))
    forms_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _count_forms(flagged_df, clean_texts_df, generalise)
    )
    exceeds_limit = partial(
        _exceeds_disclosure_limit, input_df.count(), disclosure, min_support
    )
    term_spans_df = _find_term_spans(
        flagged_df,
        _find_revealing_forms(forms_df, _distinct_entities(flagged_df), exceeds_limit),
        generalise,
    )

    def mention_to_span(mention: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return mention.withField("replacement", tag).dropFields("entity")

    empty_spans = F.array().cast(_SPANS_TYPE)
    spans = F.concat(
        F.transform("mentions", mention_to_span), F.coalesce("terms", empty_spans)
    )
    spans_df = flagged_df.join(term_spans_df, "doc_id", "left").withColumn(
        "spans", spans
    )
    sanitised_text = replace_spans(
        text, F.col("spans"), lambda span, _: span["replacement"]
    )
    sanitised_df = spans_df.select(
        "doc_id", sanitised_text.alias("text"), "spans", "carried"
    )
    return unpack_passthrough(
        sanitised_df.union(clean_df.select("doc_id", text, empty_spans, "carried")),
        keep,
    )


def _with_masked_text(
    flagged_df: DataFrame, identifier_types: Sequence[IdentifierType]
) -> DataFrame:
    """Add the masked text as ``prose``, and append any mentions that masking exposes.

    For example, a phone number directly before an address only matches once the address is masked.
    """
    masked_text = replace_spans(
        F.col("text"), F.col("mentions"), lambda _, n: F.repeat(F.lit("\n"), n)
    )
    masked_df = flagged_df.withColumn("prose", with_optimizer_barrier(masked_text))
    new_mentions = F.sort_array(find_identifiers(F.col("prose"), identifier_types))
    exposed_mentions = F.transform(
        new_mentions, lambda mention: mention.withField("kind", F.lit("exposed"))
    )
    return masked_df.withColumn(
        "mentions", F.concat("mentions", exposed_mentions)
    ).withColumn("prose", masked_text)


def _distinct_entities(flagged_df: DataFrame) -> DataFrame:
    """Return ``doc_id, entity, n_entity``, deduplicating entities with identical document sets.

    The same terms disclose all such entities, so an address list is joined to its terms only once.
    """
    mentions_df = flagged_df.select(
        "doc_id", F.explode(F.array_distinct("mentions.entity"))
    )
    mentions_df = mentions_df.toDF("doc_id", "entity")
    entities_df = mentions_df.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        F.bit_xor(F.xxhash64("doc_id")).alias("documents"),
    )
    representatives_df = entities_df.groupBy("n_entity", "documents").agg(
        F.min("entity").alias("entity")
    )
    return materialize(
        lookup(mentions_df, materialize(representatives_df.drop("documents")), "entity")
    )


def _forms_per_document(texts_df: DataFrame, generalise: Callable) -> DataFrame:
    """Return one ``doc_id, form`` row per distinct term or generalised term in each document."""
    # Lowercase each term separately to match the replacement step: the lowercase form of a Greek
    # sigma depends on what follows it.
    raw_terms = F.array_distinct(F.regexp_extract_all("prose", F.lit(TERM_PATTERN), 0))
    terms = with_optimizer_barrier(
        F.transform(raw_terms, lambda term: F.lower(term))
    ).alias("terms")
    forms = F.array_union("terms", F.transform("terms", lambda term: generalise(term)))
    return texts_df.select("doc_id", terms).select(
        "doc_id", F.explode(forms).alias("form")
    )


def _count_forms(
    flagged_df: DataFrame, clean_df: DataFrame, generalise: Callable
) -> DataFrame:
    """Return ``doc_id, form, n_form`` for flagged documents, with corpus-wide document counts."""
    flagged_forms_df = materialize(_forms_per_document(flagged_df, generalise))
    flagged_counts_df = materialize(
        flagged_forms_df.groupBy("form").agg(F.count("*").alias("n_form"))
    )
    clean_forms_df, _ = split_by_bloom_filter(
        _forms_per_document(clean_df, generalise).select("form"),
        flagged_counts_df,
        "form",
    )
    counts_df = flagged_counts_df.union(clean_forms_df.withColumn("n_form", F.lit(1)))
    frequencies_df = materialize(
        counts_df.groupBy("form").agg(F.sum("n_form").alias("n_form"))
    )
    return lookup(flagged_forms_df, frequencies_df, "form")


def _exceeds_disclosure_limit(
    n_docs: int, disclosure: float, min_support: int, n_both: Column
) -> Column:
    """Build the disclosure predicate for rows with ``n_entity`` and ``n_form`` columns.

    The predicate is monotonic: if it holds for an entity, it also holds for a rarer one.
    """

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    n_entity = F.col("n_entity")
    n_form = F.col("n_form")
    n_docs = F.lit(max(n_docs, 1))
    information_content = F.log(n_docs / n_entity)
    pmi = information_content + F.log(n_both / n_form)
    n_expected = n_form * (n_entity / n_docs)
    llr = log_likelihood_term(n_both, n_expected) + log_likelihood_term(
        n_form - n_both, n_form - n_expected
    )
    has_high_pmi = (pmi > 0) & (pmi >= disclosure * information_content)
    return (
        (n_both >= min_support)
        & has_high_pmi
        & (llr + _EPSILON >= disclosure * F.log(n_docs))
    )


def _find_revealing_forms(
    forms_df: DataFrame, entities_df: DataFrame, exceeds_limit: Callable
) -> DataFrame:
    """Return ``doc_id, form`` rows where the form discloses an entity in that document.

    Documents are grouped by their set of entities. If a group's own counts show that a form
    discloses any of its entities, they also show it for the rarest one, so this case needs no
    form-entity join.

    Most forms are pruned before counting: they would not disclose the document's rarest entity even
    with a co-occurrence count equal to the frequency of its most common entity.
    """
    doc_groups_df = materialize(
        entities_df.groupBy("doc_id").agg(
            F.bit_xor(F.xxhash64("entity")).alias("group"),
            F.min("n_entity").alias("n_entity"),
            F.max("n_entity").alias("n_commonest"),
        )
    )
    is_candidate = exceeds_limit(F.least("n_commonest", "n_form"))
    forms_df = materialize(
        lookup(forms_df, doc_groups_df, "doc_id")
        .filter(is_candidate)
        .drop("n_commonest")
    )
    counts_df = materialize(
        forms_df.groupBy("group", "n_entity", "form", "n_form").count()
    )
    disclosures_df = counts_df.filter(exceeds_limit(F.col("count"))).select(
        "group", "form"
    )
    entity_groups_df = lookup(
        entities_df, doc_groups_df.select("doc_id", "group"), "doc_id"
    ).drop("doc_id")
    secondary_groups_df = _exclude_primary_group(
        materialize(entity_groups_df.distinct()), counts_df
    )
    if row_count(secondary_groups_df):
        disclosures_df = disclosures_df.union(
            _find_cross_group_disclosures(
                counts_df.drop("n_entity"), secondary_groups_df, exceeds_limit
            )
        )
    revealing_df = lookup(
        forms_df, materialize(disclosures_df.distinct()), ["group", "form"], "left_semi"
    )
    return materialize(revealing_df.select("doc_id", "form"))


def _exclude_primary_group(
    entity_groups_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Drop each entity's row for its primary group (``home``), the one with the most forms."""
    group_sizes_df = lookup(
        entity_groups_df, materialize(counts_df.groupBy("group").count()), "group"
    )
    largest_group = F.max(F.struct("count", "group"))["group"].alias("home")
    primary_groups_df = materialize(group_sizes_df.groupBy("entity").agg(largest_group))
    return materialize(
        lookup(entity_groups_df, primary_groups_df, "entity").filter(
            F.col("group") != F.col("home")
        )
    )


def _find_cross_group_disclosures(
    counts_df: DataFrame, secondary_groups_df: DataFrame, exceeds_limit: Callable
) -> DataFrame:
    """Return ``group, form`` for disclosive form-entity pairs that may span multiple groups.

    Such a pair must also co-occur outside the entity's primary group, so candidates come from the
    secondary groups and the primary group only needs a lookup. This avoids joining every address in
    a directory listing to every word in it.
    """
    pair_keys = ["entity", "form"]
    relevant_groups_df = secondary_groups_df.select(
        F.explode(F.array("group", "home")).alias("group")
    ).distinct()
    counts_df = materialize(
        lookup(counts_df, materialize(relevant_groups_df), "group", "left_semi")
    )
    # Prune pairs that stay below the limit even at their maximum possible co-occurrence count.
    is_candidate = exceeds_limit(F.least("n_entity", "n_form"))
    candidates_df = materialize(
        expand(counts_df, secondary_groups_df, "group").filter(is_candidate)
    )
    secondary_counts_df = candidates_df.groupBy(
        *pair_keys, "n_entity", "n_form", "home"
    ).agg(F.sum("count").alias("n_away"))
    primary_counts_df = counts_df.select("group", "form", "count").toDF(
        "home", "form", "n_home"
    )
    totals_df = lookup(
        secondary_counts_df, primary_counts_df, ["home", "form"], "left", candidates_df
    ).fillna(0, ["n_home"])
    revealing_df = materialize(
        totals_df.filter(exceeds_limit(F.col("n_away") + F.col("n_home")))
    )
    secondary_forms_df = lookup(
        candidates_df, revealing_df.select(*pair_keys), pair_keys, "left_semi"
    ).select("group", "form")
    return secondary_forms_df.union(revealing_df.select("home", "form"))


def _find_term_spans(
    flagged_df: DataFrame, revealing_df: DataFrame, generalise: Callable
) -> DataFrame:
    """Return ``doc_id, terms``, with a span for every occurrence of a term to replace."""
    affected_df = flagged_df.join(
        revealing_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    terms_df = affected_df.select(
        "doc_id", F.inline(find_matches(F.col("prose"), TERM_PATTERN))
    )
    revealing_terms_df = terms_df.withColumn("form", F.lower("value")).join(
        revealing_df, ["doc_id", "form"]
    )
    generalised_df = revealing_terms_df.withColumn(
        "form", generalise(F.col("form"))
    ).join(
        revealing_df.withColumn("too_narrow", F.lit(True)), ["doc_id", "form"], "left"
    )
    replacement = F.coalesce(
        F.when(F.isnull("too_narrow"), F.col("form")), F.lit(REDACTION_PLACEHOLDER)
    )
    span = F.struct(
        "start", "end", F.lit("term").alias("kind"), replacement.alias("replacement")
    )
    return generalised_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("terms")
    )
