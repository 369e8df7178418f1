"""Candidate generation and feature extraction for PII detection."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator

import regex

from latecast.llm.spans import Span

PII_KINDS = ("email", "ip", "card", "phone")

# RE2 prefilter that matches every text containing a candidate.
PREFILTER_PATTERN = r"[0-9@]|:[0-9A-Fa-f]*:|(?i:[\[(]at[\])]|[\[( ]dot[\]) ])"

_CONTEXT_CHARS = 32
_MAX_DIGIT_GROUPS = 7

# Standard formats. Matching only restarts at positions where it can succeed, so it stays linear on very long words.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOOSE_PATTERNS = {
    "email": regex.compile(
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,8}}"
    ),
    "ip": regex.compile(
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
        r"|(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"
    ),
}
_EMAIL_HINT = regex.compile(r"(?i)@|[\[(]at[\])]|[\[( ]dot[\]) ]")
_OBFUSCATED_DOT = regex.compile(rf"(?i){_DOT}")
_NUMBER = regex.compile(r"\+?\(?[0-9]++(?:(?:\) ?|[ ./-]\(?|\()[0-9]++)*+")
_DIGIT_GROUP = regex.compile(r"\+?\(?([0-9]+)")
_DIGITS = regex.compile(r"[0-9]+")
_DATE = regex.compile(
    r"\b(?:(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d)\b"
)
_NATIONAL_PHONE = regex.compile(
    r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[ .-]\d{4}|0[1-9](?:[ .]\d\d){4}"
)
_NUMBER_CONTINUES_LEFT = regex.compile(r"[0-9][ ()./:-]{0,2}\Z")
_NUMBER_CONTINUES_RIGHT = regex.compile(r"[ ()./:-]{0,2}[0-9]")
_WORD = regex.compile(r"\p{L}+")

# Keywords that typically precede each kind of PII, and negative keywords that precede numbers that only resemble PII.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach correo courriel kontakt".split(),
    "ip": "ip host server client address gateway ping adresse".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel telephone call mobile cell fax dial telefon handy téléphone teléfono móvil".split(),
}
NEGATIVE_KEYWORDS = "order invoice isbn version build release serial sku ticket total tracking id section population".split()


def find_candidates(text: str) -> list[Span]:
    """Return all candidate spans, including overlapping ones. Valid strict-pattern matches are flagged ``by_rule``."""
    candidates = {
        (kind, *match.span()): False
        for kind, match in _iter_matches(_LOOSE_PATTERNS, text, overlapped=True)
    }
    candidates |= dict.fromkeys(_iter_digit_ranges(text), False)
    candidates |= {
        (kind, *match.span()): True
        for kind, match in _iter_matches(_STRICT_PATTERNS, text)
        if _passes_rule_validation(kind, match[0])
    }
    return [Span(*span_key, by_rule) for span_key, by_rule in candidates.items()]


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the candidate's format and its surrounding words and characters."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    group_sizes = [len(group) for group in groups]
    words_before = _WORD.findall(before.lower())[::-1]
    feature_values = [
        *(span.kind == kind for kind in PII_KINDS),
        span.by_rule,
        _is_well_formed(span.kind, value),
        len(value),
        sum(group_sizes),
        len(groups),
        max(group_sizes),
        min(group_sizes),
        int(groups[0][:1] or -1),
        value.startswith("+"),
        value.count("(") - value.count(")"),
        value.count(" "),
        _EMAIL_HINT.search(value) is not None,
        _DATE.search(value) is not None,
        bool(
            _NUMBER_CONTINUES_LEFT.search(before)
            or _NUMBER_CONTINUES_RIGHT.match(after)
        ),
        before[-1:].isalpha() or after[:1].isalpha(),
        _keyword_proximity(words_before, CONTEXT_KEYWORDS[span.kind]),
        _keyword_proximity(words_before, NEGATIVE_KEYWORDS),
    ]
    return [float(feature) for feature in feature_values]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _iter_matches(
    patterns: dict[str, regex.Pattern], text: str, overlapped: bool = False
) -> Iterator[tuple[str, regex.Match]]:
    for kind, pattern in patterns.items():
        if kind != "email" or _EMAIL_HINT.search(text):
            yield from (
                (kind, match) for match in pattern.finditer(text, overlapped=overlapped)
            )


def _iter_digit_ranges(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each run of adjacent digit groups with the length of a phone or card number, even within a longer run."""
    for number in _NUMBER.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in _DIGIT_GROUP.finditer(text, *number.span())
        ]
        for first_index, (start, _, _) in enumerate(groups):
            digit_count = 0
            for _, end, size in groups[first_index : first_index + _MAX_DIGIT_GROUPS]:
                digit_count += size
                if 7 <= digit_count <= 15:
                    yield "phone", start, end
                if 13 <= digit_count <= 19:
                    yield "card", start, end


def _passes_rule_validation(kind: str, value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "email":
            tld = _OBFUSCATED_DOT.split(value)[-1]
            return tld.isalpha() and 2 <= len(tld) <= 7
        case "card":
            return _passes_rule_validation(kind, value)
        case "phone":
            return _NATIONAL_PHONE.fullmatch(value) is not None
    try:
        return bool(ipaddress.ip_address(value.replace("[.]", ".")))
    except ValueError:
        return False


def _keyword_proximity(words_before: list[str], keywords: list[str]) -> float:
    """Return the inverse distance in words to the nearest preceding keyword, or 0 if there is none."""
    return next(
        (
            1 / distance
            for distance, word in enumerate(words_before, 1)
            if word in keywords
        ),
        0.0,
    )
