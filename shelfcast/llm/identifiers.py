"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.spans import find_matches

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class IdentifierType:
    """Detection rules for one type of direct identifier.

    Attributes:
        pattern: Regex that finds the leftmost, non-overlapping candidates.
        hint: Cheaper prefilter regex that matches every text containing a valid candidate.
        is_valid: Validates a candidate. Invalid candidates are dropped and not rescanned.
        canonical: Normalizes a value so that mentions of the same entity compare equal.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def mentions(self, text: Column) -> Column:
        """Return the valid matches in order, as spans with ``kind`` and ``entity`` fields."""

        def to_mention(match: Column) -> Column:
            entity = F.concat(F.lit(f"{self.kind}:"), self.canonical(match["value"]))
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                entity.alias("entity"),
            )

        candidates = find_matches(text, self.pattern, text.rlike(self.hint))
        return F.transform(
            F.filter(candidates, lambda c: self.is_valid(c["value"])), to_mention
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not affect the matches. They prevent the JVM regex
# engine from overflowing its stack or rescanning a long run of characters from every position.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    IdentifierType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _has_valid_octets
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9][ 0-9-]{12}",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def build_name_identifier(names: Sequence[str], kind: str = "name") -> IdentifierType:
    """Build an identifier type that matches the given names as whole words, ignoring case."""
    if not names or not all(names):
        raise ValueError("names must be one or more non-empty strings")
    alternation = "|".join(
        re.escape(name) for name in sorted(names, key=len, reverse=True)
    )
    pattern = f"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"
    return IdentifierType(kind, pattern, hint=pattern)


def find_identifiers(
    text: Column, identifiers: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return all identifier mentions in a non-null text, ordered by kind and then start offset."""
    mentions = F.concat(*(identifier.mentions(text) for identifier in identifiers))
    if not set(identifiers) <= set(IDENTIFIER_TYPES):
        return mentions
    # Searching for single bytes is much cheaper than any regex and rules out most texts.
    may_match = reduce(or_, (text.contains(character) for character in "@0123456789"))
    return F.when(may_match, mentions).otherwise(F.array())
