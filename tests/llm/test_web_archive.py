"""Tests for the content-addressed archive and WARC files. All pages and records are synthetic."""

import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cohortloom.definitions import build_sql_definition
from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.warc_files import read_warc_files, split_records, write_warc_files
from cohortloom.llm.web_archive import (
    archive_pages,
    archive_records,
    header_field,
    restore_records,
)
from cohortloom.operators.frames import create_small_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    max_partition_fraction,
    generate_text,
    with_conflicting_columns,
)

HUNDRED, NINETY_NINE = "é" * 50, "x" * 99
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To-Page-ID: 1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (7, "http://example.com/7", HUNDRED),
    (3, "http://example.com/3", HUNDRED),
    (3, "http://example.com/3", HUNDRED),
    (None, "http://example.com/", HUNDRED),
    (4, None, NINETY_NINE),
    (5, "http://example.com/a b\r\nWARC-Type: revisit", NINETY_NINE),
    (8, "", None),
    (9, "http://example.com/é", ""),
    (10, "http://example.com/10", EMBEDDED_WARC_RECORD),
    (11, "http://example.com/11", generate_text("long", 300_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, page_id="long", url="string", html="string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    archive_pages(make_pages_df(spark, PAGES), str(path))
    return path


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(html or "").encode() for _, _, html in PAGES}
    stored_rows = pq.read_table(archive / "payloads").to_pylist()
    expected = [(hashlib.sha256(payload).hexdigest(), payload) for payload in payloads]
    assert_rows_equal([tuple(row.values()) for row in stored_rows], expected)


def test_revisits_reference_record_with_lowest_page_id(spark, archive):
    field_names = (
        "WARC-Page-ID",
        "WARC-Type",
        "WARC-Refers-To-Page-ID",
        "WARC-Record-ID",
        "WARC-Refers-To",
    )
    headers_df = restore_records(spark, str(archive)).select(
        *(header_field(col("record"), name) for name in field_names)
    )
    rows = headers_df.collect()
    responses = [
        (str(page_id), "response", None) for page_id in (3, 4, 5, 8, 9, 10, 11)
    ]
    assert_rows_equal(
        [row[:3] for row in rows],
        responses + [(page_id, "revisit", "3") for page_id in ("3", "7", None)],
    )
    assert len({row[3] for row in rows}) == len(PAGES)
    assert {row[4] for row in rows if row[4]} == {
        row[3] for row in rows if row[:2] == ("3", "response")
    }


def test_records_round_trip_losslessly_through_warc_files_and_archive(
    spark, archive, tmp_path
):
    restored_df = restore_records(spark, str(archive))
    write_warc_files(restored_df, str(tmp_path / "files"), file_bytes=900)
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "files").glob("*.warc.gz")
    )
    parsed_records = [
        (header + payload + b"\r\n\r\n",)
        for header, payload in split_records(io.BytesIO(content))
    ]
    assert_rows_equal(parsed_records, restored_df.select("record"))
    archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    assert_rows_equal(restore_records(spark, str(tmp_path / "again")), restored_df)


def test_preserves_exact_headers_of_external_records(spark, tmp_path):
    dangling_revisit_headers = (
        f"WARC-Type: revisit\r\nWARC-Payload-Digest: sha256:{'0' * 64}"
    )
    records = [
        b"WARC/1.0\r\nwarc-type:   resource\r\nX-Odd: \xff\r\ncontent-length: 3\r\n\r\n\x00\xfe\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\n\x00\xfe\n\r\n\r\n",
        f"WARC/1.1\r\n{dangling_revisit_headers}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode(),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a crawl.warc").write_bytes(b"".join(records))
    archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    restored_df = restore_records(spark, str(tmp_path / "archive"))
    assert_rows_equal(
        collect_sorted_rows(restored_df, "record", "payload"),
        zip(records, [b"\x00\xfe\n", b"\x00\xfe\n", None]),
    )
    with pytest.raises(InputError, match="does not end"):
        list(split_records(io.BytesIO(records[1][:-3])))


@pytest.mark.parametrize("fault", ["damaged", "lost"])
def test_restore_fails_on_corrupt_or_missing_payload(spark, archive, tmp_path, fault):
    # Write a deliberately corrupted copy of the archive.
    payloads = pq.read_table(archive / "payloads")
    corrupted = (
        payloads.set_column(1, "payload", pa.array([b"?"] * len(payloads)))
        if fault == "damaged"
        else payloads[1:]
    )
    pq.write_table(corrupted, tmp_path / "payloads")
    pq.write_table(pq.read_table(archive / "heads"), tmp_path / "heads")
    with pytest.raises(PySparkException, match=f"has {fault} the payload"):
        restore_records(spark, str(tmp_path)).collect()


def test_revisits_of_hot_payload_do_not_skew_partitions(spark, lopsided, tmp_path):
    pages_df = lopsided.selectExpr(
        "doc_id AS page_id", "text AS url", "repeat(nvl(text, 'Not found'), 20) AS html"
    )
    archive_pages(pages_df, str(tmp_path))
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "heads").glob("*.parquet")
    ]
    assert sum(rows_per_file) == pages_df.count() and max(rows_per_file) < 0.2 * sum(
        rows_per_file
    )
    assert (
        max_partition_fraction(
            restore_records(spark, str(tmp_path)).filter("payload IS NOT NULL")
        )
        < 0.2
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, archive, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path))
    assert restore_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        archive_pages(make_pages_df(spark, []), str(archive))


def test_query_matches_sql_definition(spark, sample_dir, sample_db, tmp_path):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sample_db,
        build_sql_definition("archived_pages"),
    )
    make_pages_df(spark, PAGES).select("page_id", "url", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    edge_case_dir = str(tmp_path)
    assert_matches_sql(
        queries.archived_pages(spark, edge_case_dir),
        connect(edge_case_dir),
        build_sql_definition("archived_pages"),
    )


def test_query_matches_python_reference(spark, sample_dir, sample_db):
    first_id_by_payload, expected = {}, []
    for page_id, html in sample_db.sql(
        "SELECT page_id, coalesce(html, '') FROM pages ORDER BY page_id"
    ).fetchall():
        payload = html.encode()
        canonical_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        warc_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *warc_fields)
        )
    assert_rows_equal(queries.archived_pages(spark, sample_dir), expected)


def test_write_skips_null_records(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    write_warc_files(
        create_small_table(spark, [(record,), (None,), (record,)], record="binary"),
        f"{tmp_path}/files",
    )
    assert read_warc_files(spark, f"{tmp_path}/files").count() == 2
