"""Tests for WARC archives: round trips, file format and range reads. All pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doortally.llm import queries, warc
from doortally.llm.task_files import TaskFile
from doortally.llm.warc import RecordLocation
from doortally.operators.ordered import HOT_GROUP_SETTING
from tests.llm import corpus
from tests.rows import values

PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def create_pages_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row, strict=True)) for row in rows], PAGES_SCHEMA
    )
    return corpus.with_clashing_columns(spark.createDataFrame(table).repartition(2))


def test_pages_round_trip_with_revisit_records_across_files(fragmented, tmp_path):
    warc_like_payload = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [
        *corpus.EDGE_CASE_TEXTS,
        warc_like_payload,
        "x" * 3_000_000,
        *(f"<p>{n % 20}</p>" for n in range(60)),
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    folder = str(tmp_path / "web pages")
    index = warc.write_archive(
        create_pages_df(fragmented, rows), folder, max_file_bytes=3000
    )
    assert len(set(values(index, "file"))) > 5
    assert values(warc.read_pages(index, folder), *PAGES_SCHEMA.names) == [
        (n, url, html or "") for n, url, html in rows
    ]
    assert values(
        warc.read_pages(index.filter("page_id = 70"), folder), *PAGES_SCHEMA.names
    ) == [rows[70]]


def test_duplicates_of_skewed_payload_are_written_by_multiple_tasks(
    hot_spark, tmp_path
):
    session = hot_spark.newSession()
    for conf_key in (
        HOT_GROUP_SETTING,
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(conf_key, hot_spark.conf.get(conf_key))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(n, f"https://example.org/{n}", "Not found") for n in range(200)]
    index = warc.write_archive(create_pages_df(session, rows), str(tmp_path))
    assert len(set(values(index, "file"))) > 2
    assert values(index.filter("record_type = 'response'"), "page_id") == [0]
    assert values(warc.read_pages(index, str(tmp_path)), *PAGES_SCHEMA.names) == rows


def test_duplicates_refer_to_lowest_page_id_unless_below_min_revisit_bytes(
    spark, tmp_path
):
    rows = [
        (5, "u", "éé"),
        (3, "u", "éé"),
        (3, "u", "éé"),
        (None, "u", "éé"),
        (7, None, "abc"),
        (8, "a\r\nb é", "abc"),
    ]
    index = warc.write_archive(
        create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=4
    )
    records = warc.read_records(index, str(tmp_path))
    assert values(
        records, "page_id", "url", "payload_bytes", "refers_to", "payload"
    ) == [
        *[(3, "u", 4, None, "éé".encode())] * 2,
        (5, "u", 4, 3, None),
        (7, None, 3, None, b"abc"),
        (8, "a%0D%0Ab%20%C3%A9", 3, None, b"abc"),
        (None, "u", 4, 3, None),
    ]


def test_index_points_to_gzip_members_in_standard_warc_format(spark, tmp_path):
    rows = [(1, "http://a.test/", "hi"), (2, "http://b.test/", "hi")]
    index = warc.write_archive(create_pages_df(spark, rows), str(tmp_path), NOON)
    response, revisit = (
        gzip.decompress(
            (tmp_path / "records" / file).read_bytes()[offset : offset + length]
        )
        .decode()
        .split("\r\n")
        for _, file, offset, length in values(index, "page_id", *RecordLocation._fields)
    )
    assert response[:2] == ["WARC/1.1", "WARC-Type: response"] and response[-4:] == [
        "",
        "hi",
        "",
        "",
    ]
    assert "WARC-Date: 2024-03-04T12:00:00Z" in response
    assert "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC" in revisit
    assert (
        response[2].replace("Record-ID", "Refers-To") in revisit and "hi" not in revisit
    )


def test_coalesces_nearby_ranges_within_file_up_to_max_read():
    ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 20),
        ("a", 61, 99),
        ("b", 160, 1),
    ]
    groups = warc.coalesce_ranges(
        [RecordLocation(*byte_range) for byte_range in ranges], max_gap=5, max_read=30
    )
    assert [[location.offset for location in group] for group in groups] == [
        [0, 15],
        [31, 41],
        [61],
        [160],
    ]


def test_detects_corrupted_payload():
    record = warc.format_record(
        1, "u", b"paid", None, warc.payload_digest(b"paid"), "2024-03-04T12:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"paid", b"owed"))


def test_failed_task_leaves_no_file_and_retries_are_idempotent(tmp_path):
    with pytest.raises(RuntimeError), TaskFile(
        tmp_path.as_uri(), "part", ".bin"
    ) as file:
        file.append(b"half")
        raise RuntimeError
    for _ in range(2):
        with TaskFile(tmp_path.as_uri(), "part", ".bin") as file:
            file.append(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (file.name, b"whole")
    ]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        warc.read_records(
            warc.write_archive(create_pages_df(spark, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(create_pages_df(spark, []), str(tmp_path))


def test_query_returns_expected_digests_on_sample_data(spark, sample):
    pages = (
        pq.read_table(f"{sample('sf0.01')}/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    payloads = [(page["page_id"], page["html"].encode()) for page in pages]
    expected = [
        (n, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        for n, payload in payloads
    ]
    result = queries.archived_pages(spark, sample("sf0.01"))
    assert values(result, "page_id", "payload_bytes", "payload_digest") == expected
