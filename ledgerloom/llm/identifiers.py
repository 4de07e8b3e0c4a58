"""Pattern-based detection of PII, and of candidate tokens that may be PII depending on their context.

Quantifiers are possessive and matches are anchored to the start of a character run, so long words or numbers cannot
cause backtracking or a stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let
from ledgerloom.llm.spans import matches, replace_spans

LEARNED_KIND = "identifier"

_CANDIDATE_PATTERN = r"(?<![\p{L}\p{N}@_./-])(?=[\p{L}_./-]*+[0-9@])[\p{L}\p{N}@_]++(?:[./-][\p{L}\p{N}@_]++)*+"
_MIN_CANDIDATE_LENGTH = 7

# Dates, ranges of years or pages, decimal and version numbers, and counts with a unit.
_NON_IDENTIFIER_PATTERNS = (
    r"[0-9]{4}[./-][0-9]{1,2}(?:[./-][0-9]{1,2}(?:T[0-9]{2})?)?",
    r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}",
    r"(?:1[0-9]|20)[0-9]{2}[/-](?:1[0-9]|20)[0-9]{2}|[0-9]{1,3}[/-][0-9]{1,3}",
    r"[vV]?[0-9]++(?:\.[0-9]++)++",
    r"[0-9]{1,4}[\p{L}-]++",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.when(
        _extract_digits(value).rlike("^.{13,19}$"),
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0,
    )


def _is_phone(value: Column) -> Column:
    return _extract_digits(value).rlike("^.{9,15}$")


_SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

SEED_KINDS = tuple(_SEED_RULES)


def may_have_mentions(text: Column) -> Column:
    """Check for a digit or `@`, as a cheap prefilter for `find_mentions` with no false negatives."""
    return text.rlike("[0-9@]")


def find_mentions(text: Column) -> Column:
    """Return the validated `matches` of the seed rules, plus `LEARNED_KIND` candidates from the remaining text."""

    def find_seed_matches(kind: str) -> Column:
        pattern, is_valid = _SEED_RULES[kind]
        return F.filter(
            matches(text, pattern, kind), lambda match: is_valid(match["value"])
        )

    def is_candidate(match: Column) -> Column:
        is_non_identifier = match["value"].rlike(
            f"^(?:{'|'.join(_NON_IDENTIFIER_PATTERNS)})$"
        )
        return (F.length(match["value"]) >= _MIN_CANDIDATE_LENGTH) & ~is_non_identifier

    def append_candidates(seeds: Column) -> Column:
        masked_text = replace_spans(
            text, seeds, lambda _, length: F.repeat(F.lit("#"), length)
        )
        return F.concat(
            seeds,
            let(
                masked_text,
                lambda x: F.filter(
                    matches(x, _CANDIDATE_PATTERN, LEARNED_KIND), is_candidate
                ),
            ),
        )

    return let(F.concat(*map(find_seed_matches, SEED_KINDS)), append_candidates)
