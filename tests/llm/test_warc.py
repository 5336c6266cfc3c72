"""Tests for WARC archives, using round trips and the gzip module as an independent reader."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from hustings.llm.jobs import page_archive
from hustings.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from hustings.llm.warc_records import MalformedRecord
from tests.comparison import assert_rows
from tests.llm.corpora import stored, table

PAGE_SCHEMA = "page_id long, url string, html string"


def build_expected_records(pages, min_dedup_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_dedup_bytes
            and first_id_by_payload.setdefault(payload, page_id) < page_id
        )
        fields = (
            ("revisit", first_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        records.append((page_id, len(payload), digest, *fields))
    return records


def build_external_record(record_type, block):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_sample_pages(spark, sample_data):
    expected = build_expected_records(
        stored(sample_data, "pages", "page_id", "url", "html")
    )
    assert_rows(page_archive(spark, sample_data), [record[:-1] for record in expected])


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path, least_bytes):
    # The third payload deliberately mimics the start of another WARC record.
    htmls = [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "é😀\x00",
        "abc",
    ] * 3
    urls = [None, "", "http://x/a b\r\nWARC-Type: forged", "http://é/"]
    pages = [
        (20 - n, urls[n % 4], html) for n, html in enumerate([*htmls, "long " * 10**6])
    ]
    pages += pages[:3]
    raw_dir = str(tmp_path / "whole one")
    seekable_dir = str(tmp_path / "seekable one")

    pages_df = table(spark, [*pages, (None, None, "abc")], PAGE_SCHEMA)
    assert (
        write_archives(pages_df, raw_dir, least_bytes, archive_bytes=1000).count() > 3
    )
    normalise_archives(spark, raw_dir, seekable_dir)
    records_df = read_records(read_index(spark, seekable_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    null_id_record = (None, *build_expected_records([(0, None, "abc")])[0][1:])
    assert_rows(
        records_df, [*build_expected_records(pages, least_bytes), null_id_record]
    )


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    binary_payload = bytes(range(256)) * 9000
    records = [
        build_external_record("warcinfo", b""),
        build_external_record("resource", binary_payload),
    ]
    for subdir in ("a", "b"):
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "x.warc.gz").write_bytes(
            gzip.compress(b"".join(records))
        )
    normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    members = []
    for entry in sorted(read_index(spark, str(tmp_path / "out")).collect()):
        content = Path(entry.archive.removeprefix("file:")).read_bytes()
        assert gzip.decompress(content) == b"".join(records)
        members.append(
            gzip.decompress(content[entry.offset : entry.offset + entry.length])
        )
    assert members == records * 2
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_corrupt_archives_are_rejected_or_reported(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = build_external_record("resource", b"fine")
    corrupt_archives = {
        "cut": gzip.compress(valid_record + valid_record[:-6]),
        "junk": gzip.compress(valid_record + b"junk"),
        "unfinished": gzip.compress(valid_record)[:-4],
    }
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    for name, content in corrupt_archives.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)
    with pytest.raises(MalformedRecord):
        normalise_archives(spark, str(source_dir), str(tmp_path / "strict"))
    report_df = normalise_archives(
        spark, str(source_dir), str(tmp_path / "out"), keep_damaged=True
    )
    assert [(row.n_records, bool(row.fault)) for row in report_df.collect()] == [
        (1, True)
    ] * 3
    payloads_df = read_records(read_index(spark, str(tmp_path / "out"))).select(
        "payload"
    )
    assert_rows(payloads_df, [(b"fine",)] * 3)
    archives = (tmp_path / "out").glob("*.warc.gz")
    assert [gzip.decompress(archive.read_bytes()) for archive in archives] == [
        valid_record
    ] * 3
    assert len(list((tmp_path / "out").iterdir())) == 6


def test_empty_input(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_archive(spark, str(tmp_path)).count() == 0
