"""Column expressions that detect personal identifiers (PII) with regexes and checksums."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.llm.spans import find_matches

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class IdentifierType(NamedTuple):
    """Detection rules for an identifier type. ``clue`` prefilters the texts for ``pattern``."""

    name: str
    clue: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent rescanning a
# long alphanumeric run from every position, and avoid stack overflows in the regex engine.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        F.lower,
    ),
    IdentifierType(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        F.lower,
    ),
    IdentifierType(
        "card",
        _always_valid,
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def build_protected_type(names: Sequence[str]) -> IdentifierType:
    """Build the ``protected`` type, which matches ``names`` as whole terms, ignoring case."""
    longest_first = sorted(names, key=len, reverse=True)
    alternation = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in name) for name in longest_first
    )
    pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    return IdentifierType("protected", _always_valid, pattern, _always_valid, F.lower)


def find_identifiers(
    text: Column, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return valid matches as ``start, end, kind, entity`` structs, ordered by type, then start.

    ``entity`` hashes the canonical form, so it is the same for all variants of an identifier.
    Matches of different types may overlap.
    """

    def find_by_type(id_type: IdentifierType) -> Column:
        def annotate_match(match: Column) -> Column:
            entity = F.xxhash64(F.lit(id_type.name), id_type.canonical(match["value"]))
            annotated = match.withField("kind", F.lit(id_type.name)).withField(
                "entity", entity
            )
            return annotated.dropFields("value")

        search_text = F.coalesce(F.when(id_type.clue(text), text), F.lit(""))
        valid_matches = F.filter(
            find_matches(search_text, id_type.pattern),
            lambda match: id_type.is_valid(match["value"]),
        )
        return F.transform(valid_matches, annotate_match)

    return F.concat(*map(find_by_type, identifier_types))
