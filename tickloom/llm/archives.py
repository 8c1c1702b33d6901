"""Convert directories of ARC files to deduplicated WARC files, and read WARC files into a DataFrame.

Tasks stream the files record by record. Only digests and identifiers are shuffled, never payloads.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arc import ArcReader
from tickloom.llm.archive_files import ended_early, open_archive, write_archive
from tickloom.llm.frames import with_group_aggregates
from tickloom.llm.warc import WarcRecord, hex_digest, read_records
from tickloom.sources.tables import arrow_schema
from tickloom.workspace import Folder, stage

CAPTURES_SCHEMA = """file string, offset bigint, record_id string, target_uri string, date string, http_head string,
    payload_bytes bigint, payload_digest string"""
MANIFEST_SCHEMA = """file string, warc_name string, records bigint, revisits bigint, truncated bigint, skipped_bytes bigint,
    ended_early boolean"""
RECORDS_SCHEMA = """file string, record_id string, record_type string, target_uri string, captured_at timestamp,
    refers_to string, payload_digest string, headers map<string, string>, http_head string, payload binary"""

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2048


@dataclass(frozen=True)
class ConversionSettings:
    """Settings for ARC-to-WARC conversion.

    Payloads under ``min_revisit_bytes`` are not deduplicated, since a revisit record would save little space.
    """

    min_revisit_bytes: int = 1000
    compression_level: int = 3


def convert_arc_files(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    settings: ConversionSettings = ConversionSettings(),
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file under ``arc_dir`` to a WARC file in ``warc_dir``, which must not already exist.

    Complete responses are deduplicated by payload across all files: the one with the lowest ``precedence`` keeps the
    payload and the rest become revisit records referring to it. ``precedence`` is an expression over the
    ``CAPTURES_SCHEMA`` columns and defaults to the date. Nulls sort last, and ties are broken by file and offset.

    Empty payloads and repeated records get no special handling, and each record must fit in a task's memory.
    Corrupt input does not fail the job: readable data is converted, and the returned manifest (``MANIFEST_SCHEMA``)
    reports truncated records, skipped bytes and decompression errors. Empty files are skipped, and an empty directory
    produces no rows.
    """
    target = Folder(spark, warc_dir)
    if target.exists() or target.is_file():
        raise FileExistsError(warc_dir)
    files_df = _list_files(spark, arc_dir)
    captures_df = stage(
        _map_files(files_df, _read_captures, CAPTURES_SCHEMA).filter(
            F.col("payload_bytes") >= settings.min_revisit_bytes
        )
    )
    revisits_df = stage(
        _find_revisits_by_file(
            captures_df, F.col("date") if precedence is None else precedence
        )
    )
    target.create()
    output_dir = target.qualified()

    def convert(file: str, name: str, revisits: list[dict] | None) -> Iterator[dict]:
        yield _convert_file(file, name, revisits or [], output_dir, settings)

    return stage(
        _map_files(files_df.join(revisits_df, "file", "left"), convert, MANIFEST_SCHEMA)
    )


def read_warc_files(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``warc_dir``, returning one ``RECORDS_SCHEMA`` row per record.

    ``payload_digest`` is the declared SHA-1 in hexadecimal, and revisit records have an empty payload. Lengths and
    block digests are verified, and a corrupt file fails the job.
    """
    return _map_files(
        _list_files(spark, warc_dir).select("file"), _read_warc_rows, RECORDS_SCHEMA
    )


def _list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each file's qualified path (``file``) and path relative to ``input_dir`` (``name``) without reading it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    prefix = Folder(spark, input_dir).qualified().rstrip("/") + "/"
    return files_df.selectExpr(
        "path AS file", f"substr(path, {len(prefix) + 1}) AS name"
    )


def _map_files(
    files_df: DataFrame, process_file: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Call ``process_file`` with each row's columns as keyword arguments; emit its rows in size-bounded batches."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for row_idx in range(batch.num_rows):
                for row in process_file(**batch.slice(row_idx, 1).to_pylist()[0]):
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, output_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, output_schema)

    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartitionByRange(num_partitions, "file").mapInArrow(
        process_partition, schema
    )


def _read_captures(file: str, name: str) -> Iterator[dict]:
    with open_archive(file) as stream:
        for arc_record in ArcReader(stream):
            record = WarcRecord.from_arc(arc_record, name)
            if record.headers["WARC-Type"] == "response" and not arc_record.truncated:
                yield {
                    "file": file,
                    "offset": arc_record.offset,
                    "record_id": record.headers["WARC-Record-ID"],
                    "target_uri": record.headers.get("WARC-Target-URI"),
                    "date": record.headers["WARC-Date"],
                    "http_head": record.http_head.decode("latin-1"),
                    "payload_bytes": len(record.payload),
                    "payload_digest": record.headers["WARC-Payload-Digest"],
                }


def _find_revisits_by_file(captures_df: DataFrame, precedence: Column) -> DataFrame:
    """Collect the offsets of each file's duplicate records, with a reference to the original record for each."""
    rank = F.struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("precedence"),
        "file",
        "offset",
    )
    candidates_df = captures_df.select(
        "payload_digest",
        "payload_bytes",
        F.struct(
            rank.alias("rank"),
            F.struct("record_id", "target_uri", "date").alias("reference"),
        ).alias("claim"),
    )
    return (
        with_group_aggregates(
            candidates_df,
            ["payload_digest", "payload_bytes"],
            "claim",
            original=(F.min, "claim"),
        )
        .filter("claim > original")
        .groupBy("claim.rank.file")
        .agg(
            F.collect_list(F.struct("claim.rank.offset", "original.reference")).alias(
                "revisits"
            )
        )
    )


def _convert_file(
    file: str,
    name: str,
    revisits: list[dict],
    output_dir: str,
    settings: ConversionSettings,
) -> dict:
    references = {revisit["offset"]: revisit["reference"] for revisit in revisits}
    counts = Counter(records=0, revisits=len(references), truncated=0)
    # Strip only the .arc.gz suffix, so that a.arc and a.arc.gz do not map to the same output file.
    warc_name = re.sub(r"\.arc\.gz$", "", name) + ".warc.gz"

    def convert_records(reader: ArcReader) -> Iterator[bytes]:
        for arc_record in reader:
            counts.update(records=1, truncated=int(arc_record.truncated))
            record = WarcRecord.from_arc(arc_record, name)
            reference = references.get(arc_record.offset)
            yield (record.revisiting(**reference) if reference else record).to_bytes()

    with open_archive(file) as stream:
        reader = ArcReader(stream)
        write_archive(
            output_dir, warc_name, convert_records(reader), settings.compression_level
        )
        corruption_stats = {
            "skipped_bytes": reader.skipped_bytes,
            "ended_early": ended_early(stream),
        }
    return {"file": file, "warc_name": warc_name, **counts, **corruption_stats}


def _read_warc_rows(file: str) -> Iterator[dict]:
    with open_archive(file) as stream:
        for record in read_records(stream):
            headers = record.headers
            yield {
                "file": file,
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "target_uri": headers.get("WARC-Target-URI"),
                "captured_at": datetime.fromisoformat(headers["WARC-Date"]),
                "refers_to": headers.get("WARC-Refers-To"),
                "payload_digest": hex_digest(headers.get("WARC-Payload-Digest")),
                "headers": headers,
                "http_head": record.http_head.decode("latin-1"),
                "payload": record.payload,
            }
        if ended_early(stream):
            raise ValueError(f"the compression of {file} is damaged")
