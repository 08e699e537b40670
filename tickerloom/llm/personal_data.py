"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, digits, URL schemes and keywords. A small
parser for each PII type then expands its anchor to the full value and validates it.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Container, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.slabs import add_text_features
from tickerloom.llm.spans import LABELLED_SPANS

# Basic types are detected by format alone; contextual types need context or deobfuscation.
BASIC_PII_TYPES = ("email", "ip", "card", "phone")
CONTEXTUAL_PII_TYPES = (
    "spelled_email",
    "login",
    "ipv6",
    "local_phone",
    "iban",
    "ssn",
    "account",
    "address",
)

# Parsers receive ASCII-lowercased text.
_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_EMAIL_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%!$&*+=:-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = _DIGITS | set("abcdef:")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.\"'")

# Filler words allowed between a keyword and its value, and obfuscated forms of "@" and ".".
_KEYWORD_FILLERS = ("number", "no", "nr", "is")
_OBFUSCATED_AT_TOKENS = ("[at]", "(at)")
_OBFUSCATED_DOT_TOKENS = (" [dot] ", " (dot) ", "[dot]", "(dot)", ".")
_STREET_TYPES = ("street", "avenue", "road", "boulevard", "lane", "drive")
_MAX_STREET_NAME_WORDS = 3


class _CandidateSpan(NamedTuple):
    """A span matching a PII type's format. It is consumed for that type even if it is invalid."""

    start: int
    end: int
    valid: bool


def _scan_forward(text: str, at: int, allowed: Container[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_backward(text: str, at: int, allowed: Container[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _parse_groups(
    text: str,
    at: int,
    allowed: Container[str],
    separators: Iterable[str],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return the runs of allowed characters delimited by single separators, and the end offset."""
    groups, end = [], at
    while len(groups) != most and (stop := _scan_forward(text, at, allowed)) > at:
        groups.append(text[at:stop])
        end = stop
        at = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )
    return groups, end


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the offset of a keyword's value, or None if the keyword is part of a longer word."""
    if text[start - 1 : start] in _ALPHANUMERIC or text[end : end + 1] in _LETTERS:
        return None
    at = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    while (
        text[at : (stop := _scan_forward(text, at, _ALPHANUMERIC))] in _KEYWORD_FILLERS
    ):
        at = _scan_forward(text, stop, _KEYWORD_SEPARATORS)
    return at


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> _CandidateSpan | None:
    span_start = _scan_backward(text, start, _EMAIL_LOCAL_PART_CHARS, floor)
    labels, stop = _parse_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        _CandidateSpan(span_start, stop, True)
        if span_start < start and len(labels) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, _end: int, floor: int) -> _CandidateSpan | None:
    span_start = _scan_backward(text, start, _DIGITS, floor)
    octets, stop = _parse_groups(text, span_start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    padded = (octet.lstrip("0").zfill(3) for octet in octets)
    return _CandidateSpan(
        span_start, stop, all(len(value) == 3 and value <= "255" for value in padded)
    )


def _parse_card(text: str, start: int, _end: int, _floor: int) -> _CandidateSpan:
    groups, stop = _parse_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return _CandidateSpan(start, stop, 12 <= len(digits) <= 19 and passes_luhn(digits))


def _scan_phone_digits(text: str, at: int) -> tuple[int, int]:
    """Return the end offset and digit count of a phone number."""
    number = text[at : _scan_forward(text, at, _PHONE_CHARS)].rstrip(" ().-")
    return at + len(number), sum(character in _DIGITS for character in number)


def _parse_phone(text: str, start: int, _end: int, _floor: int) -> _CandidateSpan:
    stop, num_digits = _scan_phone_digits(text, start + 1)
    return _CandidateSpan(start, stop, 9 <= num_digits <= 15)


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _CandidateSpan | None:
    local_part_end = _scan_backward(text, start, " ", floor)
    span_start = _scan_backward(text, local_part_end, _EMAIL_LOCAL_PART_CHARS, floor)
    labels, stop = _parse_groups(
        text, _scan_forward(text, end, " "), _DOMAIN_LABEL_CHARS, _OBFUSCATED_DOT_TOKENS
    )
    return (
        _CandidateSpan(span_start, stop, True)
        if span_start < local_part_end and len(labels) > 1
        else None
    )


def _parse_url_credentials(
    text: str, _start: int, end: int, _floor: int
) -> _CandidateSpan:
    stop = _scan_forward(text, end, _USER_INFO_CHARS)
    return _CandidateSpan(end, stop, stop > end and text.startswith("@", stop))


def _parse_ipv6(text: str, start: int, _end: int, floor: int) -> _CandidateSpan:
    span_start = _scan_backward(text, start, _IPV6_CHARS, floor)
    stop = _scan_forward(text, start, _IPV6_CHARS)
    is_standalone = _LETTERS.isdisjoint(
        text[span_start - 1 : span_start] + text[stop : stop + 1]
    )
    if not is_standalone or sum(map(bool, text[span_start:stop].split(":"))) < 3:
        return _CandidateSpan(span_start, stop, False)
    try:
        ipaddress.IPv6Address(text[span_start:stop])
    except ValueError:
        return _CandidateSpan(span_start, stop, False)
    return _CandidateSpan(span_start, stop, True)


def _parse_local_phone(text: str, at: int) -> _CandidateSpan:
    stop, num_digits = _scan_phone_digits(text, at)
    return _CandidateSpan(at, stop, 7 <= num_digits <= 15)


def _parse_iban(text: str, at: int) -> _CandidateSpan | None:
    """Match the longest run of groups that passes the mod-97 check, to exclude trailing words."""
    groups, _ = _parse_groups(text, at, _ALPHANUMERIC, " ", most=9)
    for num_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:num_groups])
        well_formed = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            well_formed
            and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        ):
            return _CandidateSpan(at, at + len(iban) + num_groups - 1, True)
    return None


def _parse_ssn(text: str, at: int) -> _CandidateSpan:
    groups, stop = _parse_groups(text, at, _DIGITS, " -", most=3)
    digits = "".join(groups)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    in_valid_range = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return _CandidateSpan(at, stop, len(digits) == 9 and in_valid_range)


def _parse_account(text: str, at: int) -> _CandidateSpan:
    groups, stop = _parse_groups(text, at, _DIGITS, " -")
    return _CandidateSpan(at, stop, 8 <= sum(map(len, groups)) <= 17)


def _parse_address(
    text: str, start: int, end: int, floor: int
) -> _CandidateSpan | None:
    """Match a house number and a short street name preceding the street type."""
    if text[end : end + 1] in _LETTERS:
        return None
    for num_words in range(_MAX_STREET_NAME_WORDS + 1):
        word_start = _scan_backward(text, start, _ALPHANUMERIC, floor)
        if num_words and text[word_start:start].isdigit():
            return _CandidateSpan(word_start, end, start - word_start <= 5)
        if word_start in (start, floor) or text[word_start - 1] != " ":
            break
        start = word_start - 1
    return None


def _make_keyword_parser(
    parse: Callable[[str, int], _CandidateSpan | None],
) -> Callable:
    def parse_after_keyword(
        text: str, start: int, end: int, _floor: int
    ) -> _CandidateSpan | None:
        at = _find_value_after_keyword(text, start, end)
        return None if at is None else parse(text, at)

    return parse_after_keyword


# PII type -> (anchors, parser). Parsers take the text, anchor bounds and earliest allowed start.
_RULES = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "spelled_email": (_OBFUSCATED_AT_TOKENS, _parse_obfuscated_email),
    "login": (["://"], _parse_url_credentials),
    "ipv6": ([f"{digit}:" for digit in "0123456789abcdef"], _parse_ipv6),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(_parse_local_phone),
    ),
    "iban": (["iban"], _make_keyword_parser(_parse_iban)),
    "ssn": (["ssn", "social security"], _make_keyword_parser(_parse_ssn)),
    "account": (["account", "acct"], _make_keyword_parser(_parse_account)),
    "address": ([f" {street}" for street in _STREET_TYPES], _parse_address),
}


def _build_anchor_automaton() -> ahocorasick.Automaton:
    rules_by_anchor = defaultdict(list)
    for pii_type, (anchors, parse) in _RULES.items():
        for anchor in anchors:
            rules_by_anchor[anchor].append((pii_type, parse))
    automaton = ahocorasick.Automaton()
    for anchor, rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rules))
    automaton.make_automaton()
    return automaton


def _expand_anchors(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    spans, cursors = [], dict.fromkeys(_RULES, 0)
    for last_idx, (length, rules) in automaton.iter(text):
        start = last_idx + 1 - length
        for pii_type, parse in rules:
            if start >= cursors[pii_type] and (
                candidate := parse(text, start, last_idx + 1, cursors[pii_type])
            ):
                cursors[pii_type] = candidate.end
                if candidate.valid:
                    spans.append((pii_type, candidate.start, candidate.end))
    return sorted(
        spans,
        key=lambda span: (
            span[1],
            (BASIC_PII_TYPES + CONTEXTUAL_PII_TYPES).index(span[0]),
        ),
    )


def find_pii_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return the ``(type, start, end)`` PII spans for each text in a batch."""
    automaton = _build_anchor_automaton()
    return [
        _expand_anchors(automaton, text) for text in pc.ascii_lower(texts).to_pylist()
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column locating the PII in each text, which ``spans.replace_spans`` can mask.

    Spans of the same type are matched leftmost first and do not overlap; text that matches a type's
    format but fails validation is not rescanned. Spans are sorted by start offset, then by type in
    the order of ``BASIC_PII_TYPES`` and ``CONTEXTUAL_PII_TYPES``.

    Null and empty texts have no spans, and long texts are scanned in full in linear time. Duplicate
    rows are scanned independently, empty input returns an empty DataFrame, and an existing
    ``spans`` column is overwritten.
    """
    return add_text_features(
        docs, lambda texts: {"spans": find_pii_spans(texts)}, f"spans {LABELLED_SPANS}"
    )
