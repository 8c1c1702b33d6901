import gzip
import hashlib
import io
import runpy
import zlib
from datetime import UTC, datetime

import pytest

from tests.support import records
from tickloom.llm.arc import ArcReader
from tickloom.llm.archives import convert_arc_files, read_warc_files
from tickloom.llm.warc import WarcRecord, read_records

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Crafted to break a parser that scans for line breaks instead of using the declared content lengths.
ADVERSARIAL_PAYLOAD = (
    b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://fake.test/ 192.0.2.9 19990101000000 text/html 3\nabc\n"
    * 20
)


def make_arc_record(version, url, content, date="19961104142103", kind="text/html"):
    v2_fields = " 200 0a1b - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_filedesc_record(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Made Up\nlegend\n" % version,
        kind="text/plain",
    )


def test_parses_headers_using_declared_arc_version():
    raw_records = [
        make_filedesc_record(1),
        make_arc_record(
            1,
            "http://a.test/with space",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            kind="text/html; charset=x",
        ),
        make_filedesc_record(2),
        make_arc_record(2, "dns:a.test", b"", date="199611041421", kind="text/dns"),
    ]
    reader = ArcReader(io.BytesIO(b"".join(raw_records)))
    parsed = list(reader)
    assert [(record.version, record.offset) for record in parsed] == [
        (version, len(b"".join(raw_records[:i])))
        for i, version in enumerate([1, 1, 2, 2])
    ]
    assert (parsed[1].fields["url"], parsed[1].content) == (
        "http://a.test/with space",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    )
    assert (parsed[3].fields["checksum"], parsed[3].captured_at) == (
        "0a1b",
        datetime(1996, 11, 4, 14, 21, tzinfo=UTC),
    )
    assert reader.skipped_bytes == 0


def test_converted_record_matches_expected_bytes():
    (arc_record,) = ArcReader(
        io.BytesIO(make_arc_record(2, "ftp://a.test/x y", b"abc", kind="text/plain"))
    )
    record = WarcRecord.from_arc(arc_record, "old.arc")
    record_id = record.headers["WARC-Record-ID"]
    assert record.to_bytes().decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: {record_id}",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "Content-Type: text/plain",
        "WARC-Target-URI: ftp://a.test/x%20y",
        "WARC-IP-Address: 192.0.2.1",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "ARC-Result-Code: 200",
        "ARC-Checksum: 0a1b",
        "WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Length: 3",
        *["", "abc", "", ""],
    ]
    assert (
        record_id.startswith("<urn:uuid:")
        and WarcRecord.from_arc(arc_record, "old.arc") == record
    )
    assert (
        WarcRecord.from_arc(arc_record, "other.arc").headers["WARC-Record-ID"]
        != record_id
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(record.to_bytes().replace(b"\nabc", b"\nabd"))))


def test_directory_conversion_deduplicates_and_round_trips(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    target_dir = tmp_path / "new crawl"
    large_payload = b"long " * 4_000_000
    (source_dir / "sub").mkdir(parents=True)
    pages = {
        "late": ADVERSARIAL_PAYLOAD,
        "small": b"s" * 999,
        "limit": b"l" * 1000,
        "empty": b"",
        "huge": large_payload,
    }
    v1_records = [
        make_filedesc_record(1),
        *(
            make_arc_record(1, f"http://a.test/{name}", HTTP_HEADER + body)
            for name, body in pages.items()
        ),
    ]
    (source_dir / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, v1_records)))
    earliest_record = make_arc_record(
        2,
        "http://b.test/early",
        b"HTTP/1.0 200 OK\n\n" + ADVERSARIAL_PAYLOAD,
        date="19950101000000",
    )
    duplicates = [
        make_arc_record(2, f"http://b.test/{name}", HTTP_HEADER + pages[name])
        for name in ("small", "limit", "limit")
    ]
    # Deliberately corrupt input: a malformed line, a truncated record and a truncated gzip member.
    truncated_record = make_arc_record(
        2, "http://b.test/cut", HTTP_HEADER + b"l" * 1005
    )[:-6]
    (source_dir / "sub" / "é 100%.arc").write_bytes(
        b"".join(
            [
                make_filedesc_record(2),
                earliest_record,
                b"stray line\n",
                *duplicates,
                truncated_record,
            ]
        )
    )
    (source_dir / "broken.arc.gz").write_bytes(
        gzip.compress(make_filedesc_record(1)) + gzip.compress(v1_records[1])[:12]
    )

    manifest = {
        row["warc_name"]: row
        for row in records(convert_arc_files(spark, str(source_dir), str(target_dir)))
    }
    metrics = ("records", "revisits", "truncated", "skipped_bytes", "ended_early")
    assert {
        name: [row[metric] for metric in metrics] for name, row in manifest.items()
    } == {
        "a.warc.gz": [6, 1, 0, 0, False],
        "sub/é 100%.arc.warc.gz": [6, 2, 1, 11, False],
        "broken.warc.gz": [1, 0, 0, 0, True],
    }
    warc_rows = records(read_warc_files(spark, str(target_dir)))
    rows_by_id = {row["record_id"]: row for row in warc_rows}
    assert len(rows_by_id) == len(warc_rows) == 13
    revisits = [row for row in warc_rows if row["record_type"] == "revisit"]
    assert sorted(
        (row["target_uri"], rows_by_id[row["refers_to"]]["target_uri"], row["payload"])
        for row in revisits
    ) == [
        ("http://a.test/late", "http://b.test/early", b""),
        *[("http://b.test/limit", "http://a.test/limit", b"")] * 2,
    ]
    expected_payloads = pages | {"early": ADVERSARIAL_PAYLOAD, "cut": pages["limit"]}
    for row in warc_rows:
        if row["record_type"] != "warcinfo":
            payload = expected_payloads[row["target_uri"].rpartition("/")[2]]
            assert (
                rows_by_id[row["refers_to"] or row["record_id"]]["payload"] == payload
            )
            assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()

    first_member = zlib.decompressobj(wbits=31).decompress(
        (target_dir / "a.warc.gz").read_bytes()
    )
    assert [
        record.headers["WARC-Type"] for record in read_records(io.BytesIO(first_member))
    ] == ["warcinfo"]
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, str(source_dir), str(target_dir))


def test_handles_empty_directory(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc_files(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).isEmpty()
    assert read_warc_files(spark, str(tmp_path / "new")).isEmpty()


def test_cli_converts_directory(spark, tmp_path, monkeypatch):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.arc").write_bytes(
        make_filedesc_record(1)
        + 2 * make_arc_record(1, "http://a.test/", HTTP_HEADER + b"abc")
    )
    options = ["--output-dir", str(tmp_path), "--set", "conversion.min_revisit_bytes=3"]
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "run", "converted_archives", str(tmp_path / "old"), *options],
    )
    monkeypatch.setattr("tickloom.cli.build_session", lambda: spark)
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("tickloom.llm", run_name="__main__")
    with gzip.open(tmp_path / "warc" / "a.arc.warc.gz") as stream:
        assert [record.headers["WARC-Type"] for record in read_records(stream)] == [
            "warcinfo",
            "response",
            "revisit",
        ]
