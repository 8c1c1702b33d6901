"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at signs, URL schemes, number prefixes, and keywords such as
"IBAN". Parsers run only at those anchors, to find each identifier's boundaries and validate it. Runtime is linear in
the text length, and no shuffle is required.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm import identifiers
from tickloom.llm.tasks import sanitize_text, add_computed_columns

_IBAN_PREFIXES = [
    country.lower() + digit
    for country in identifiers.IBAN_LENGTHS
    for digit in string.digits
]

# Parser and lowercase anchors for each kind of PII. This order breaks ties between spans with the same start offset.
_KINDS: dict[str, tuple[identifiers.Parser, Sequence[str]]] = {
    "email": (identifiers.email, ["@"]),
    "ip": (identifiers.ipv4, [f".{digit}" for digit in string.digits]),
    "card": (identifiers.card, string.digits),
    "phone": (identifiers.phone, [f"+{digit}" for digit in string.digits]),
    "spelled_email": (
        identifiers.spelled_email,
        [" [at] ", "[at]", " (at) ", "(at)", "&#64;", "＠"],
    ),
    "ipv6": (identifiers.ipv6, [f":{char}" for char in "0123456789abcdef:"]),
    "mac": (identifiers.hardware_address, ["mac", "mac address", "hwaddr", "ether"]),
    "street": (
        identifiers.street,
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
    ),
    "local_phone": (
        identifiers.local_phone,
        ["tel", "telephone", "phone", "phone number", "mobile", "fax", "sms"],
    ),
    "login": (identifiers.login, ["://"]),
    "credential": (
        identifiers.credential,
        ["password", "passwd", "token", "secret", "api_key", "api key", "apikey"],
    ),
    "iban": (identifiers.iban, ["iban", *_IBAN_PREFIXES]),
    "account": (
        identifiers.account,
        [
            "account",
            "account number",
            "account no",
            "acct",
            "acct no",
            "routing number",
        ],
    ),
    "ssn": (identifiers.social_security, ["ssn", "social security number"]),
}
KINDS = tuple(_KINDS)
# Language-independent kinds that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass
class PiiDetector:
    """Detects the selected kinds of PII, one text at a time. Each task lazily builds its own automaton."""

    kinds: Sequence[str] = KINDS

    def __post_init__(self) -> None:
        if not self.kinds or not set(self.kinds) <= set(KINDS):
            raise ValueError(f"Choose kinds of personal data among: {', '.join(KINDS)}")

    @cached_property
    def _anchors(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for kind in self.kinds:
            parser, anchors = _KINDS[kind]
            for anchor in anchors:
                automaton.add_word(anchor, (kind, parser, len(anchor)))
        automaton.make_automaton()
        return automaton

    def spans_of(self, texts: pa.Array) -> list[list[Span]]:
        texts = texts.fill_null("")
        return list(
            map(self._spans, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        )

    def _spans(self, text: str, lowercase_text: str) -> list[Span]:
        spans = []
        consumed_until = dict.fromkeys(self.kinds, 0)
        for last_idx, (kind, parser, anchor_length) in self._anchors.iter(
            lowercase_text
        ):
            start = last_idx + 1 - anchor_length
            min_start = consumed_until[kind]
            if start >= min_start and (
                candidate := parser(text, start, last_idx + 1, min_start)
            ):
                if candidate.valid:
                    spans.append(Span(kind, candidate.start, candidate.end))
                if candidate.end > candidate.start:
                    consumed_until[kind] = candidate.end
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add a ``spans`` column with each identifier's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start offset, with ties broken by ``KINDS`` order. Spans of the same kind are matched left to
    right and never overlap; a candidate that fails validation is skipped entirely. Different kinds may overlap.

    Null and empty texts have no spans, and long texts are not truncated. All rows are returned, including duplicates
    and rows with nulls in other columns. Empty input returns no rows, and an existing ``spans`` column is replaced.
    """
    detector = PiiDetector(kinds)
    return add_computed_columns(
        docs, sanitize_text(), lambda texts: [detector.spans_of(texts)], _SPANS_SCHEMA
    )


def redact_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Like ``find_personal_data``, but also replace each span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Span offsets refer to the original text, and
    null texts stay null.
    """
    detector = PiiDetector(kinds)

    def redact(texts: pa.Array) -> list:
        spans = detector.spans_of(texts)
        return [list(map(_redact_text, texts.to_pylist(), spans)), spans]

    return add_computed_columns(
        docs, sanitize_text(), redact, f"text string, {_SPANS_SCHEMA}"
    )


def _redact_text(text: str | None, spans: Sequence[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
