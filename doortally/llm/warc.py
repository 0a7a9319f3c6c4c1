"""Read and write web archives (WARC 1.1, ISO 28500), with an index for fetching records by byte range.

An archive folder contains ``records/*.warc.gz``, where each record is a separate gzip member, and the Parquet table
``index``. Only the files listed in the index are part of the archive.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from doortally.llm.arrays import split_batches_by_bytes
from doortally.llm.runtime import Batches, map_batches, working_tables
from doortally.llm.task_files import TaskFile, prepare_output_folder, open_file
from doortally.operators.joins import salted_join
from doortally.operators.ordered import detect_hot_groups
from doortally.sources import files
from doortally.workspace import get_shuffle_partitions

RESPONSE, REVISIT = "response", "revisit"

# Weight of one page, in narrow rows, when detecting payloads with too many duplicates for one task (skew).
_ROWS_PER_PAGE = 100

_METADATA_FIELDS = {
    "page_id": "int64",
    "url": "string",
    "record_type": "string",
    "payload_digest": "string",
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"payload_bytes": "int64", "refers_to": "int64", "payload": "binary"}
)

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits that refer to it. Null HTML is an empty payload. Rows tied for the smallest
    id are all responses. A page with a null id is a revisit if a duplicate with an id exists. Spaces, control
    characters and non-ASCII characters in URLs are percent-encoded in the record; the index keeps the original URL.
    """
    spark = pages.sparkSession
    uri = prepare_output_folder(spark, folder)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(col("page_id").cast("long").alias("page_id"), "url", payload)
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals_df = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    with working_tables(spark) as materialize:
        originals_df = materialize(originals_df)
        hot_keys = detect_hot_groups(
            originals_df, ["content"], col("pages") * _ROWS_PER_PAGE
        )
        records_df = salted_join(
            pages, originals_df, ["content"], hot_keys, ["page_id", "url"], "left"
        )
        records_df = records_df.select(
            "page_id",
            "url",
            "payload",
            nullif("original", "page_id").alias("refers_to"),
        )
        options = {
            "folder": f"{uri}/records",
            "date": f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "max_file_bytes": max_file_bytes,
            "level": compression_level,
        }
        map_batches(
            records_df, _write_records, from_arrow_schema(_INDEX_SCHEMA), **options
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``file``, ``offset``, ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read the records listed in ``index_df``. All returned values are parsed from the records themselves.

    Records at most ``max_gap`` bytes apart are coalesced into one read of up to ``max_read`` bytes. A revisit has a
    null ``payload``, but includes ``refers_to`` and the full payload's size and digest. A corrupt record raises an error.
    """
    spark = index_df.sparkSession
    # Repartition explicitly: index rows are tiny, so Spark would otherwise assign all reads to a few tasks.
    locations_df = index_df.select(*RecordLocation._fields).repartitionByRange(
        get_shuffle_partitions(spark), "file", "offset"
    )
    options = {
        "folder": f"{files.get_qualified_uri(spark, folder)}/records",
        "max_gap": max_gap,
        "max_read": max_read,
    }
    return map_batches(
        locations_df.sortWithinPartitions("file", "offset"),
        _read,
        from_arrow_schema(_RECORD_SCHEMA),
        **options,
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``index_df``, reading each distinct payload once."""
    responses_df = read_index(index_df.sparkSession, folder).where(
        col("record_type") == RESPONSE
    )
    matched_df = responses_df.join(
        index_df.select("payload_digest").distinct(), "payload_digest"
    )
    records_df = read_records(matched_df.dropDuplicates(["payload_digest"]), folder)
    payloads_df = records_df.select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    page_cols = ["page_id", "url"]
    join_keys = ["payload_digest"]
    hot_keys = detect_hot_groups(index_df, join_keys, lit(_ROWS_PER_PAGE))
    return salted_join(
        index_df.select(*page_cols, *join_keys),
        payloads_df,
        join_keys,
        hot_keys,
        page_cols,
    ).drop(*join_keys)


def coalesce_ranges(
    locations: Iterable[RecordLocation], max_gap: int, max_read: int
) -> Iterator[list[RecordLocation]]:
    """Group sorted locations so that each group can be fetched with one read."""
    group: list[RecordLocation] = []
    for location in locations:
        if group and (
            location.file != group[0].file
            or location.offset - group[-1].end > max_gap
            or location.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    digest: str,
    date: str,
) -> bytes:
    """Serialize a WARC record whose content block is an HTTP response, or only the HTTP headers for a revisit."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL if url is None else quote(url, safe=_VISIBLE_ASCII)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a record produced by ``format_record``, validating its length and digest."""
    version, fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    _, http_headers, payload = _split_header(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    if (
        version != "WARC/1.1"
        or body[len(block) :] != _HEADER_TERMINATOR
        or is_response
        and payload_digest(payload) != digest
    ):
        raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(http_headers["Content-Length"]),
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _record_id(page_key: int | str | None, digest: str) -> str:
    """Build a deterministic id, so that a revisit can reference its response and reruns write identical bytes."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key}/{digest}')}>"


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body


def _write_records(
    batches: Batches, folder: str, date: str, max_file_bytes: int, level: int
) -> Batches:
    pages = (
        page
        for batch in split_batches_by_bytes(batches, "payload", 4 << 20)
        for page in batch.to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        entries = []
        with TaskFile(
            folder,
            f"part-{TaskContext.get().partitionId():05}-{file_index:03}",
            ".warc.gz",
        ) as file:
            for page in chain([first_page], pages):
                digest, record_type = payload_digest(page["payload"]), (
                    RESPONSE if page["refers_to"] is None else REVISIT
                )
                gzip_member = zlib.compress(
                    format_record(**page, digest=digest, date=date), level, _GZIP_WBITS
                )
                entries.append(
                    (
                        page["page_id"],
                        page["url"],
                        record_type,
                        digest,
                        file.append(gzip_member),
                        len(gzip_member),
                    )
                )
                if file.size >= max_file_bytes:
                    break
        *metadata_columns, offsets, lengths = map(list, zip(*entries, strict=True))
        yield pa.record_batch(
            [*metadata_columns, [file.name] * len(entries), offsets, lengths],
            schema=_INDEX_SCHEMA,
        )


def _read(batches: Batches, folder: str, max_gap: int, max_read: int) -> Batches:
    locations = (
        RecordLocation(**row) for batch in batches for row in batch.to_pylist()
    )
    records, buffered_bytes = [], 0
    for group in coalesce_ranges(locations, max_gap, max_read):
        start = group[0].offset
        with open_file(folder, group[0].file) as file:
            data = memoryview(file.read_at(group[-1].end - start, start))
        for location in group:
            record = zlib.decompress(
                data[location.offset - start : location.end - start], _GZIP_WBITS
            )
            records.append(parse_record(record))
            if (buffered_bytes := buffered_bytes + len(record)) >= max_read:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
