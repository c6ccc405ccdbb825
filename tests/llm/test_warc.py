from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from stagewright.llm import warc
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic payload that mimics a boundary between two WARC records.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def build_external_warc_record(record_id: int) -> bytes:
    block = random_text(record_id, 50 * record_id).encode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\thttp://a.example/{record_id}\r\n"
        f"Content-Type: text/plain\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("monolithic", [True, False])
def test_write_read_round_trip(frame, tmp_path, no_broadcast, monolithic):
    responses = [
        (1, "http://a.example/é", "same"),
        (-2, "http://a.example/\r\nWARC-Type: forged", EMBEDDED_WARC_HEADER),
        (3, None, None),
        (6, "http://a.example/long", random_text(1, 400_000)),
        *[(7, "http://a.example/twice", "😀\x00")] * 2,
        (None, None, "unnamed"),
    ]
    revisits = {(4, "", ""): 3, (None, "u", "same"): 1}
    revisits |= {(n, "http://b.example", "same"): 1 for n in range(10, 60)}
    pages_df = frame([*revisits, *responses], PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS sha1"
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "raw 100%"), monolithic=monolithic
    )
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    records = warc.read_records(warc.read_index(normalised_df)).collect()

    expected = [
        (
            page_id,
            "response",
            None,
            len(payload := (html or "").encode()),
            digest(html),
            True,
            payload,
        )
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, "revisit", original_id, len(html), digest(html), None, None)
        for (page_id, _, html), original_id in revisits.items()
    ]
    fields = "page_id record_type refers_to payload_bytes payload_digest digest_ok payload".split()
    assert_rows_equal(
        [[record[name] for name in fields] for record in records], expected
    )
    assert {record.url for record in records if record.page_id == 1} == {
        "http://a.example/é"
    }

    largest = archives_df.orderBy("n_records").collect()[-1]
    decompressor = zlib.decompressobj(31)
    decompressor.decompress(local(largest.archive).read_bytes())
    assert (decompressor.unused_data == b"") == monolithic


def test_records_are_copied_verbatim_into_indexed_gzip_members(spark, tmp_path):
    records = [build_external_warc_record(record_id) for record_id in range(20)]
    stream = b"".join(records)
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(stream))
    (tmp_path / "in" / "a b.warc").write_bytes(stream)
    misaligned_members = gzip.compress(stream[:999]) + gzip.compress(stream[999:])
    (tmp_path / "in" / "more" / "a.warc.gz").write_bytes(misaligned_members)

    archives_df = warc.find_archives(spark, str(tmp_path / "in"))
    for _ in range(2):
        normalised_df = warc.normalise_archives(
            archives_df.union(archives_df), str(tmp_path / "out")
        )
    assert len(list((tmp_path / "out").iterdir())) == 6
    for report in normalised_df.collect():
        data = local(report.archive).read_bytes()
        index_lines = local(report.archive + warc.INDEX_SUFFIX).read_text().splitlines()
        members = [
            data[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_lines)
        ]
        assert (
            list(map(gzip.decompress, members)) == records and b"".join(members) == data
        )
        assert (report.n_records, report.n_bytes, report.damage) == (
            20,
            len(data),
            None,
        )

    output_archives_df = warc.find_archives(spark, str(tmp_path / "out"))
    filtered_index_df = warc.read_index(output_archives_df).filter(
        "url = 'http://a.example/7'"
    )
    assert_rows_equal(
        warc.read_records(filtered_index_df).select("payload"),
        [(random_text(7, 350).encode(),)] * 3,
    )


def test_recovers_records_preceding_corruption(frame, tmp_path):
    valid_records = build_external_warc_record(1) + build_external_warc_record(2)
    # Archives corrupted on purpose for the test.
    corrupt_archives = [
        gzip.compress(valid_records + build_external_warc_record(90))[:-500],
        gzip.compress(valid_records + build_external_warc_record(3)[:-50]),
        gzip.compress(valid_records + b"not a record"),
        gzip.compress(valid_records) + b"not gzip",
        valid_records + b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
        valid_records + b"WARC/1.1\r\nContent-Le",
    ]
    for i, data in enumerate([b"", *corrupt_archives]):
        (tmp_path / f"{i}.warc.gz").write_bytes(data)
    archives_df = frame(
        [(None,), *((str(path),) for path in tmp_path.iterdir())], "archive string"
    )
    empty_report, *reports = sorted(
        warc.normalise_archives(archives_df, str(tmp_path / "out")).collect()
    )
    assert (empty_report.n_records, empty_report.damage, len(reports)) == (
        0,
        None,
        len(corrupt_archives),
    )
    for report in reports:
        assert (
            report.damage
            and gzip.decompress(local(report.archive).read_bytes()) == valid_records
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(frame, tmp_path):
    pages_df = frame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGE_SCHEMA
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "raw"), min_revisit_bytes=3
    )
    index_df = warc.read_index(
        warc.normalise_archives(archives_df, str(tmp_path / "out"))
    )
    revisits_df = warc.read_records(index_df.filter("record_type = 'revisit'"))
    assert_rows_equal(revisits_df.select("page_id", "refers_to"), [(4, 3)])


def test_handles_empty_input(frame, tmp_path):
    archives_df = warc.write_archives(frame([], PAGE_SCHEMA), str(tmp_path / "raw"))
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path / "out"))
    assert warc.read_records(warc.read_index(normalised_df)).isEmpty()
