"""Write WARC archives, make monolithic ones seekable, and read records by index.

An archive gzipped as a single stream can only be read sequentially, by one task.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member, and
stores the member offsets in a sidecar file. Any task can then read any record, so read parallelism
follows the index's partitioning, and filtering the index avoids reading unneeded records.

Tasks stream archives through `pyarrow.fs`, which supports `file`, `hdfs`, `s3` and `gs` URIs,
because Spark's own file reader loads a whole file into one row. A file gets its final name only
when it is complete, and a retried task overwrites its own output.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewright.files import qualify_path
from stagewright.functions.literals import column as named
from stagewright.llm.frames import (
    BATCH_BYTES,
    IntermediateStore,
    bounded_batches,
    materialize_parquet,
)
from stagewright.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    base32_digest,
    serialize_record,
    payload_digest,
    read_block,
    read_header,
    split_http,
)

INDEX_SUFFIX = ".idx.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS

# Compressed bytes per file read, and per `read_records` task.
_RUN_BYTES = 1 << 18
_TASK_BYTES = 1 << 25

_NORMALISED_SCHEMA = (
    "source string, archive string, n_records long, n_bytes long, damage string"
)
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORDS_SCHEMA = (
    "record_type string, record_id string, url string, date string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, digest_ok boolean, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    monolithic: bool = False,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to `output_dir` and return each file's `archive` and `n_records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is a response record, and the others are revisit records that refer to it. Rows tied for the
    smallest id are all responses, and null ids sort last. Null HTML becomes an empty payload, and a
    null URL is omitted. With `monolithic`, each file is one gzip stream: smaller but not seekable.
    """
    output_dir, run_id = (
        qualify_path(pages.sparkSession, output_dir),
        uuid.uuid4().hex[:12],
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in bounded_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        archive = (
            f"{output_dir}/pages-{run_id}-{TaskContext.get().partitionId():05}.warc.gz"
        )
        compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        with _open_atomic_writer(archive) as file:
            for n_records, row in enumerate(chain([first_row], rows), 1):
                record = _build_page_record(row, date, f"{archive} {n_records}")
                file.write(
                    compressor.compress(record)
                    if monolithic
                    else _compress_gzip_member([record], level)
                )
            if monolithic:
                file.write(compressor.flush())
        yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    hashed_pages = pages.select(
        named(id_column).cast("long").alias("page_id"),
        named(url_column).cast("string").alias("url"),
        coalesce(named(html_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("sha1", unhex(sha1("payload")))
    with IntermediateStore() as store:
        first_page = F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url"))
        originals = store(
            hashed_pages.where(length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(first_page.alias("original"), count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        with_originals = hashed_pages.join(originals, "sha1", "left")
        return materialize_parquet(
            with_originals.mapInArrow(write_partition, "archive string, n_records long")
        )


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the `archive` URI and `n_bytes` of every `.warc` and `.warc.gz` file under `input_dir`."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("path").alias("archive"), col("length").alias("n_bytes"))


def normalise_archives(
    archives: DataFrame, output_dir: str, *, level: int = 6
) -> DataFrame:
    """Rewrite each `archive` to `output_dir` with one gzip member per record, and index it.

    An input may be one gzip stream, several, or uncompressed; each is read once, and its records
    are copied byte for byte. Each new archive gets a sidecar, `<archive>.idx.jsonl`, with one line
    per record giving its `offset`, `length`, `record_type` and `url`.

    Returns one row per distinct non-null URI: `source`, the new `archive`, `n_records`, `n_bytes`
    and `damage`. If a file is truncated or corrupt, the complete records before that point are
    kept and `damage` holds the error message; otherwise it is null.
    """
    spark = archives.sparkSession
    output_dir, schema = qualify_path(spark, output_dir), StructType.fromDDL(
        _NORMALISED_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, output_dir, level)
                for source in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    # Each row is a short URI for a large file, so the task count must not be based on row size.
    sources = archives.select("archive").dropna().distinct()
    return materialize_parquet(
        _repartition_by_archive(sources).mapInArrow(normalise_partition, schema)
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecars of normalised archives, one row per record, co-locating nearby records."""
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            with io.BufferedReader(_open(archive + INDEX_SUFFIX)) as sidecar:
                while lines := sidecar.readlines(BATCH_BYTES):
                    entries = [
                        {"archive": archive, **json.loads(line)} for line in lines
                    ]
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    n_bytes = archives.agg(F.sum("n_bytes")).first()[0] or 0
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    entries = _repartition_by_archive(archives.select("archive")).mapInArrow(
        read_partition, schema
    )
    offset_bucket = floor(col("offset") / _RUN_BYTES)
    return entries.repartition(
        max(parallelism, n_bytes // _TASK_BYTES), "archive", offset_bucket
    )


def read_records(index: DataFrame) -> DataFrame:
    """Seek to each entry of `index`, which may have been filtered, and read its record.

    Returns `record_type`, `record_id`, `url`, `date`, `payload`, `payload_bytes` and
    `payload_digest` (base32 SHA-1). The last two are computed, and `digest_ok` indicates whether the
    digest matches the header. A revisit has a null payload and reports its declared size and digest.
    `page_id` and `refers_to` are null unless `write_archives` wrote the record.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with io.BufferedReader(_open(archive), _RUN_BYTES) as file:
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), _GZIP_FRAMING)
                    records.append(_describe(record))
                    if (buffered_bytes := buffered_bytes + len(record)) > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    byte_ranges = index.select("archive", "offset", "length").dropna()
    return byte_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, schema
    )


def _repartition_by_archive(archives: DataFrame) -> DataFrame:
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop URIs are not percent-encoded and use `s3a` for S3."""
    scheme, rest = re.fullmatch(r"(?:([\w+.-]+):)?(.*)", address, re.DOTALL).groups()
    scheme = {None: "file", "s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _open(address: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def _open_atomic_writer(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    file_system, path = _resolve_filesystem(address)
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_RUN_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _compress_gzip_member(chunks: Iterable[bytes], level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    return b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(page: dict, date: str, record_location: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    digest = base32_digest(page["sha1"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None or original["page_id"] == page["page_id"]:
        return serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Record-ID": _record_id(record_location),
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields, http_header)


def _normalise_archive(source: str, output_dir: str, level: int) -> dict:
    stem = re.sub(r"(\.warc)?(\.gz)?$", "", source.rpartition("/")[2], count=1)
    archive = (
        f"{output_dir}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    )
    n_records, offset, error_message = 0, 0, None
    # The sidecar is renamed last, so that it never references a missing archive.
    with (
        _open_atomic_writer(archive + INDEX_SUFFIX) as sidecar,
        _open_atomic_writer(archive) as file,
        io.BufferedReader(_open(source), _RUN_BYTES) as raw,
    ):
        stream: BinaryIO = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == _GZIP_MAGIC else raw
        )
        try:
            while header := read_header(stream):
                member = _compress_gzip_member(
                    chain([header.raw], read_block(stream, header), [RECORD_END]), level
                )
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": header.fields.get("warc-type"),
                    "url": header.fields.get("warc-target-uri"),
                }
                file.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {
        "source": source,
        "archive": archive,
        "n_records": n_records,
        "n_bytes": offset,
        "damage": error_message,
    }


def _describe(record: bytes) -> dict:
    header = read_header(io.BytesIO(record))
    fields = header.fields
    http_fields, payload = split_http(
        header, record[len(header.raw) : len(header.raw) + header.block_bytes]
    )
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = declared_digest if algorithm == "SHA1" else None
    metadata = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
    }
    if metadata["record_type"] == "revisit":
        size = _parse_long(http_fields.get("content-length"))
        return metadata | {"payload_bytes": size, "payload_digest": declared_digest}
    digest = payload_digest(payload)
    return metadata | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "digest_ok": digest == declared_digest if declared_digest else None,
    }


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_long else None
