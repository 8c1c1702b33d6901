"""Parsers that expand an anchor match to the identifier around or after it, and validate the identifier.

Each parser takes the text, the anchor's span, and ``floor``, the lower bound for backward scans, which is where the
previous match of the same kind ends. It reads each character a bounded number of times and never backtracks.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Container
from typing import NamedTuple


class ParseResult(NamedTuple):
    """The span that a parser consumed, and whether it is a valid identifier."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


class _CharScanner:
    """Scans runs of characters from a given character set."""

    def __init__(self, characters: str):
        self.characters = frozenset(characters)
        self._pattern = re.compile(f"[{re.escape(characters)}]*")

    def at(self, text: str, position: int) -> bool:
        return text[position : position + 1] in self.characters

    def end(self, text: str, position: int, at_most: int | None = None) -> int:
        return self._pattern.match(
            text, position, len(text) if at_most is None else position + at_most
        ).end()

    def start(self, text: str, position: int, floor: int) -> int:
        while position > floor and text[position - 1] in self.characters:
            position -= 1
        return position

    def groups(
        self, text: str, position: int, separators: tuple[str, ...], at_most: int = -1
    ) -> tuple[int, int]:
        """Scan groups delimited by single separators from ``position``; return their count and end offset."""
        count, end = 0, position
        while count != at_most and self.at(text, position):
            count, end = count + 1, self.end(text, position)
            position = end + next(
                (len(sep) for sep in separators if text.startswith(sep, end)), 0
            )
        return count, end


_ALPHANUMERIC = string.ascii_letters + string.digits
_DIGITS = _CharScanner(string.digits)
_LETTERS = _CharScanner(string.ascii_letters)
_WORD = _CharScanner(_ALPHANUMERIC)
_UPPER_ALPHANUMERIC = _CharScanner(string.ascii_uppercase + string.digits)
_HEX = _CharScanner(string.hexdigits)
_IPV6 = _CharScanner(string.hexdigits + ":")
_EMAIL_LOCAL_PART = _CharScanner(_ALPHANUMERIC + "._%+-")
_HOST_LABEL = _CharScanner(_ALPHANUMERIC + "-")
_PHONE_CHARS = _CharScanner(string.digits + " ().-")
_USER_INFO = _CharScanner(_ALPHANUMERIC + "._~%!$&*+;=:-")
_SECRET = _CharScanner(_ALPHANUMERIC + "_+/=.~-")
_KEYWORD_SEPARATORS = _CharScanner(" \t:=#.\"'")

# Spellings of the dot in email addresses that are obfuscated to evade scrapers.
_DOT_VARIANTS = (" [dot] ", "[dot]", " (dot) ", "(dot)", " dot ", ".")
# Maximum lengths of the gap between a keyword and its value, an IPv6 address, and an IBAN including spaces.
_CUE_GAP, _IPV6_LENGTH, _IBAN_LENGTH = 6, 39, 42
# European country codes by IBAN length (ISO 13616).
_COUNTRIES_BY_IBAN_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in _COUNTRIES_BY_IBAN_LENGTH.items()
    for country in countries.split()
}


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    undoubled = digits[-1::-2]
    doubled = digits[-2::-2]
    return (
        sum(map(int, undoubled))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in doubled)
    ) % 10 == 0


def _make_email_parser(dot_variants: tuple[str, ...]) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        span_start = _EMAIL_LOCAL_PART.start(text, start, floor)
        n_labels, span_end = _HOST_LABEL.groups(text, end, dot_variants)
        return (
            ParseResult(span_start, span_end)
            if span_start < start and n_labels > 1
            else None
        )

    return parse


email = _make_email_parser((".",))
spelled_email = _make_email_parser(_DOT_VARIANTS)


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address anchored at its first dot: four octets of at most 255."""
    span_start = _DIGITS.start(text, start, floor)
    n_octets, span_end = _DIGITS.groups(text, span_start, (".",), at_most=4)
    if n_octets < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[span_start:span_end].split(".")]
    return ParseResult(
        span_start,
        span_end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number from its first digit: 14 to 19 Luhn-valid digits, with optional single spaces or hyphens."""
    _, span_end = _DIGITS.groups(text, start, (" ", "-"))
    digits = _extract_digits(text[start:span_end])
    return ParseResult(start, span_end, 14 <= len(digits) <= 19 and passes_luhn(digits))


def _scan_phone_number(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _PHONE_CHARS.end(text, start)].rstrip(" ().-")
    return start + len(number), len(_extract_digits(number))


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number of 10 to 15 digits, anchored at its plus sign."""
    span_end, n_digits = _scan_phone_number(text, start + 1)
    return ParseResult(start, span_end, 10 <= n_digits <= 15)


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address from its first colon. Requires three groups and a digit to avoid matching source code."""
    span_start = _IPV6.start(text, start, floor)
    span_end = _IPV6.end(text, end)
    # A single trailing colon is punctuation, as in log lines.
    if text[span_end - 1] == ":" != text[span_end - 2]:
        span_end -= 1
    groups = (
        text[span_start:span_end].split(":")
        if span_end - span_start <= _IPV6_LENGTH
        else []
    )
    has_word_boundaries = not _WORD.at(text, span_end) and not (
        span_start and _WORD.at(text, span_start - 1)
    )
    if not (
        has_word_boundaries
        and sum(map(bool, groups)) >= 3
        and _extract_digits(text[span_start:span_end])
    ):
        return ParseResult(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end)


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the userinfo (username and password) between a URL's scheme and its host."""
    span_end = _USER_INFO.end(text, end)
    return ParseResult(
        end,
        span_end,
        span_end > end
        and text.startswith("@", span_end)
        and _HOST_LABEL.at(text, span_end + 1),
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse backward from a capitalised street suffix: one to three capitalised words preceded by a house number."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    position = start
    for n_words in range(4):
        word_start = _WORD.start(text, position, floor)
        word = text[word_start:position]
        if n_words and len(word) <= 6 and word[:1].isdigit():
            return ParseResult(word_start, end)
        if not word.istitle() or word_start <= floor or text[word_start - 1] != " ":
            return None
        position = word_start - 1
    return None


def _make_keyword_parser(
    read_value: Callable[[str, int, str], ParseResult | None],
) -> Parser:
    """Build a parser that calls ``read_value`` with the offset of the value after a keyword and the gap before it."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        value_start = _KEYWORD_SEPARATORS.end(text, end, _CUE_GAP)
        is_whole_word = (
            value_start > end and not text[max(start - 1, 0) : start].isalnum()
        )
        return (
            read_value(text, value_start, text[end:value_start])
            if is_whole_word
            else None
        )

    return parse


def _parse_iban_at(
    text: str, start: int, valid_lengths: Container[int]
) -> ParseResult | None:
    """Match the longest sequence of groups that has a valid length, a country prefix and a valid mod-97 checksum."""
    window = text[start : start + _IBAN_LENGTH + 1]
    groups = window[: _UPPER_ALPHANUMERIC.groups(window, 0, (" ",))[1]].split()
    for n_groups in range(len(groups), 0, -1):
        candidate = "".join(groups[:n_groups])
        well_formed = (
            len(candidate) in valid_lengths
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        )
        if (
            well_formed
            and int(
                "".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])
            )
            % 97
            == 1
        ):
            return ParseResult(start, start + len(candidate) + n_groups - 1)
    return None


_parse_iban_after_keyword = _make_keyword_parser(
    lambda text, start, gap: _parse_iban_at(text, start, range(15, 35))
)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse any IBAN after its keyword or, from a country code, a standalone IBAN of that country's length."""
    if not _DIGITS.at(text, end - 1):
        return _parse_iban_after_keyword(text, start, end, floor)
    length = IBAN_LENGTHS.get(text[start : start + 2])
    result = (
        _parse_iban_at(text, start, [length])
        if length and not (start and _WORD.at(text, start - 1))
        else None
    )
    return result if result and not _WORD.at(text, result.end) else None


@_make_keyword_parser
def social_security(text: str, start: int, gap: str) -> ParseResult:
    """Parse a US Social Security number: nine digits, excluding the ranges that are never issued."""
    _, end = _DIGITS.groups(text, start, ("-", " "), at_most=3)
    digits = _extract_digits(text[start:end])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    in_valid_range = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return ParseResult(start, end, len(digits) == 9 and in_valid_range)


@_make_keyword_parser
def account(text: str, start: int, gap: str) -> ParseResult:
    _, end = _DIGITS.groups(text, start, ("-", " "))
    return ParseResult(
        start,
        end,
        6 <= len(_extract_digits(text[start:end])) <= 17 and not _LETTERS.at(text, end),
    )


@_make_keyword_parser
def local_phone(text: str, start: int, gap: str) -> ParseResult:
    end, n_digits = _scan_phone_number(text, start)
    return ParseResult(start, end, 7 <= n_digits <= 15)


@_make_keyword_parser
def hardware_address(text: str, start: int, gap: str) -> ParseResult | None:
    """Parse a MAC address: six pairs of hexadecimal digits with a consistent separator."""
    n_groups, end = _HEX.groups(text, start, (":", "-"))
    well_formed = (
        n_groups == 6
        and end - start == 17
        and text[start + 2 : end : 3] in (":" * 5, "-" * 5)
    )
    return ParseResult(start, end) if well_formed else None


@_make_keyword_parser
def credential(text: str, start: int, gap: str) -> ParseResult | None:
    """Parse an assigned secret of at least eight characters. It must mix letters and digits, to exclude prose."""
    if "=" not in gap and ":" not in gap:
        return None
    value = text[start : _SECRET.end(text, start)].rstrip(".")
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return ParseResult(
        start, start + len(value), len(value) >= 8 and has_letters_and_digits
    )
