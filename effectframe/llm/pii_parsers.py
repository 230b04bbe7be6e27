"""Parsers that expand an anchor match into a validated PII span.

Each parser takes the text, the anchor's bounds and ``floor``, the end offset of the last span it consumed. It returns
the consumed span as (start, end, valid), or None if nothing matches at the anchor. Invalid spans are still consumed, so
no part of them is parsed again.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ParseResult = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_HEX_OR_COLON_CHARS = frozenset(string.hexdigits + ":")
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_UNICODE_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.IGNORECASE
)
_IPV4_TAIL = re.compile(r"(?:\.[0-9]+){3}")
_IPV6 = re.compile(r"(?<!\w)[0-9A-Fa-f:]{6,39}(?![\w:])")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_STANDALONE_CARD = re.compile(
    r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.+-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]*){1,3}$"
)
_STREET_SUFFIX = re.compile(r" [A-Z][A-Za-z]+(?!\w)")

_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"

# Optional tokens between a keyword and its value: "no.", "number", "is", quotes and an equals sign or colon.
_KEYWORD_SEPARATOR = (
    r"""(?i: ?(?:no\.?|number|#))?(?i: is)?["']? {0,2}[:=]? {0,2}["']?"""
)


class PiiParser(NamedTuple):
    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult]


def _scan_backward(
    text: str, pos: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while pos > floor and predicate(text[pos - 1]):
        pos -= 1
    return pos


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _is_valid_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10
        == 0
    )


def _is_valid_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _scan_backward(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    domain = _DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if domain and local_start < start else None


def _parse_international_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    local_start = _scan_backward(
        text, start, floor, lambda char: char in _LOCAL_PART_CHARS or char.isalnum()
    )
    domain = _UNICODE_DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), not text[local_start : domain.end()].isascii())
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _scan_backward(text, local_end, floor, _LOCAL_PART_CHARS.__contains__)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), True)
        if domain and local_start < local_end
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_backward(text, start, floor, _DIGITS.__contains__)
    tail = _IPV4_TAIL.match(text, start)
    if not tail or span_start == start:
        return None
    octets = [octet.lstrip("0") for octet in text[span_start : tail.end()].split(".")]
    return (
        span_start,
        tail.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _IPV6.match(
        text,
        _scan_backward(
            text, start, max(floor, start - 5), _HEX_OR_COLON_CHARS.__contains__
        ),
    )
    if not match:
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return *match.span(), False
    return *match.span(), bool(_extract_digits(match[0]))


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, start)
    return match and (*match.span(), _is_valid_card(match[0]))


def _parse_embedded_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _STANDALONE_CARD.match(text, start)
    return match and (*match.span(), _is_valid_card(match[0]))


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _PHONE.match(text, start)
    return match and (*match.span(), 10 <= len(_extract_digits(match[0])) <= 15)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    suffix = _STREET_SUFFIX.match(text, start)
    prefix = (
        suffix
        and suffix.end() == end
        and _STREET_ADDRESS_PREFIX.search(text, max(floor, start - 80), start)
    )
    return (prefix.start(), end, True) if prefix else None


def _make_keyword_parser(
    separator_pattern: str, value_pattern: str, is_valid: Callable[[str], bool] = bool
) -> Callable[..., ParseResult]:
    """Build a parser for a value after a keyword. The keyword must start a word and is excluded from the span."""
    pattern = re.compile(f"{separator_pattern}({value_pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        inside_word = start > 0 and text[start - 1 : start + 1].isalpha()
        match = None if inside_word else pattern.match(text, end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _make_prefix_parser(
    value_pattern: str, is_valid: Callable[[str], bool] = bool, before: int = 0
) -> Callable[..., ParseResult]:
    """Build a parser for a value identified by its format alone, starting ``before`` characters before the anchor."""
    pattern = re.compile(rf"(?<!\w){value_pattern}(?!\w)")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = pattern.match(text, max(start - before, floor))
        return match and (*match.span(), is_valid(match[0]))

    return parse


BASE_PARSERS = (
    PiiParser("email", ("@",), _parse_email),
    PiiParser("ip", tuple(f".{digit}" for digit in string.digits), _parse_ipv4),
    PiiParser("card", tuple(string.digits), _parse_card),
    PiiParser("phone", tuple(f"+{digit}" for digit in string.digits), _parse_phone),
)

EXTENDED_PARSERS = (
    PiiParser("intl_email", ("@",), _parse_international_email),
    PiiParser("spelled_email", ("[at]", "(at)"), _parse_obfuscated_email),
    PiiParser(
        "ipv6", ("::", *(f":{digit}" for digit in "0123456789abcdef")), _parse_ipv6
    ),
    PiiParser(
        "street",
        (" street", " avenue", " road", " boulevard", " lane", " drive"),
        _parse_street_address,
    ),
    PiiParser("inner_card", tuple("23456"), _parse_embedded_card),
    PiiParser(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR,
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    PiiParser(
        "iban",
        ("iban",),
        _make_keyword_parser(_KEYWORD_SEPARATOR, _IBAN, _is_valid_iban),
    ),
    PiiParser(
        "account",
        ("account", "acct"),
        _make_keyword_parser(_KEYWORD_SEPARATOR, r"[0-9](?:-?[0-9]){7,19}\b"),
    ),
    PiiParser(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR,
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}\b",
        ),
    ),
    PiiParser(
        "login",
        ("://",),
        _make_keyword_parser("", r"[^\s/:@]{1,64}:[^\s/@]{1,128}(?=@)"),
    ),
    PiiParser(
        "secret",
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        _make_keyword_parser(
            r"""["']? {0,2}[:=] {0,2}["']?""",
            r"[\w+/=~!@#$%^&*-]{8,}",
            lambda value: bool(_extract_digits(value)),
        ),
    ),
    PiiParser(
        "access_key",
        ("akia", "ghp_"),
        _make_prefix_parser(r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})"),
    ),
    PiiParser(
        "bare_iban",
        tuple(
            letter + digit
            for letter in string.ascii_lowercase
            for digit in string.digits
        ),
        _make_prefix_parser(
            _IBAN,
            lambda value: len(value.replace(" ", "")) >= 15 and _is_valid_iban(value),
            before=1,
        ),
    ),
    PiiParser(
        "area_phone",
        tuple(f"({digit}" for digit in "23456789"),
        _make_prefix_parser(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"),
    ),
)
