"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    documents,
    preserves_extra_columns,
)
from tests.support import records
from tickloom.llm.jobs import personal_data_spans
from tickloom.llm.personal_data import (
    BASE_KINDS,
    PiiDetector,
    find_personal_data,
    redact_personal_data,
)


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(text)))
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ ()017aZ_%:\né😀٣",
    "1.2",
    ".255",
    ".256",
    "0007",
    "a@b.c",
    "+49",
    "4111111111111111",
    "555-0100",
]
FRAGMENTS += [
    "tel",
    "iban ",
    "token=",
    " Road",
    "://",
    "::",
    "[at]",
    "ssn ",
    "mac ",
    "account ",
    "NL91",
]


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans(text):
    return PiiDetector().spans_of(pa.array([text]))[0]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    spans = find_spans(text)
    assert [span for span in spans if span.kind in BASE_KINDS] == find_spans_with_regex(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("email", "😀 İ mailto:", "Ann.Lee+x@mail.example.org", "."),
        ("ip", "at ", "192.0.2.001", ".7"),
        ("card", "paid by ", "4111-1111 1111-1111", "--5"),
        ("phone", "call ", "+1 (202) 555-0100", " (evenings)"),
        ("spelled_email", "write to ", "ann [at] example [dot] org", " soon"),
        ("spelled_email", "", "ann(AT)example.org", ""),
        ("ipv6", "http://[", "2001:DB8::8a2e:370", "]/"),
        ("ipv6", "connect to ", "2001:db8::1", ": refused"),
        ("mac", "MAC address: ", "00-00-5E-00-53-af", "."),
        ("street", "She lives at ", "221B Old Mill Road", ", Anytown"),
        ("local_phone", "Phone number: ", "(202) 555-0100", "."),
        ("local_phone", '<a href="tel:', "5550100", '">'),
        ("login", "ftp://", "ann:pa55!", "@localhost/"),
        ("credential", 'MY_API_KEY = "', "abc123def456", '"'),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " BIC"),
        ("iban", "IBAN ", "SA03 8000 0000 6080 1016 7519", ""),
        ("iban", "Bitte auf ", "DE89 3704 0044 0532 0130 00", " EUR"),
        ("iban", "", "NL91ABNA0417164300", "."),
        ("account", "Account no. ", "12-345678", " is closed"),
        ("ssn", "SSN# ", "123-45-6789", " 12"),
    ],
)
def test_detects_each_pii_kind_with_exact_offsets(kind, before, value, after):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "@home a@b 1.2.3 1.2.3.256.1 4111111111111112 +1 555 0100",
        "meet [at] noon, at 12:30:45, in std::face::add or abc::def:add",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 666-45-6789, account 2024, hotel 5550100",
        "XNL91ABNA0417164300, NL91ABNA0417164300x, NL92ABNA0417164300, nl91abna0417164300, DE1, NO9 5",
        "the token: something, a secret 12345abcde, password=12345678, https://example.org/@ann",
        "12 long road, the High Street, 3 Roadrunners, 4 Main Streets, mac 00:00:5e-00:53:af",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "9",
        "1.",
        "a",
        "a@",
        "+1 ",
        ":a",
        "token=",
        "token ",
        "tel 1",
        " Road",
        "iban A",
        "tel (",
        "DE1 ",
    ],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000 + ".1.1.1@")
    assert time.process_time() - start_time < 10


def test_redaction_handles_edge_case_rows(spark):
    filler = "word " * 1_000_000
    redactions = {
        1: ("ann@example.org, 192.0.2.1", "<EMAIL>, <IP>"),
        2: ("4111111111111111@example.org!", "<EMAIL>!"),
        3: ("ssh://ann:pa55@example.org/", "ssh://<LOGIN>/"),
        4: (f"{filler}+12025550100", f"{filler}<PHONE>"),
    }
    rows = [(n, text) for n, (text, _) in redactions.items()]
    actual = records(
        redact_personal_data(
            documents(spark, rows + EDGE_CASE_DOCUMENTS, ["spans", "kind"])
        )
    )
    expected = [(n, text) for n, (_, text) in redactions.items()] + EDGE_CASE_DOCUMENTS
    assert to_sorted_tuples(actual, "doc_id", "text") == sorted(
        expected, key=repr
    ) and preserves_extra_columns(actual, "kind")
    assert [
        span["kind"] for row in actual if row["doc_id"] == 2 for span in row["spans"]
    ] == ["email", "card"]
    assert all(row["spans"] == [] for row in actual if row["doc_id"] not in redactions)


def test_handles_empty_input_and_filters_by_kind(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    df = documents(spark, [(1, "ann@example.org 192.0.2.1")])
    assert find_personal_data(df, ["ip"]).first().spans == [("ip", 16, 25)]
    with pytest.raises(ValueError, match="among"):
        find_personal_data(df, ["shoe size"])


def test_job_counts_and_digests_match_regex_scan(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    actual = records(personal_data_spans(spark, str(data_root / "sf0.01")), "doc_id")
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in BASE_KINDS)
    for doc, row in zip(docs, actual, strict=True):
        spans = find_spans_with_regex(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in BASE_KINDS
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )
