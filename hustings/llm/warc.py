"""Write WARC archives, make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalising decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of member offsets. Any number of tasks can then read records by random access.

Tasks stream files through PyArrow file systems. Each task writes to a unique temporary file and
renames it on completion, so failed or retried tasks never expose partial output.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.llm.tasks import map_rows, to_utf8_bytes
from hustings.llm.warc_records import (
    MalformedRecord,
    copy_as_member,
    build_page_record,
    read_member,
)
from hustings.workspace import StagingSlot, stage

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
_BUFFER_BYTES = 1 << 20
_CORRUPTION_ERRORS = (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error)


def _get_fs_and_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = _get_fs_and_path(path)
    return fs.open_input_file(fs_path)


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file, then rename the file to `path` on success."""
    fs, fs_path = _get_fs_and_path(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except _CORRUPTION_ERRORS:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def _create_output_folder(spark: SparkSession, path: str) -> str:
    filesystem.make_folder(spark, path)
    return filesystem.qualify_path(spark, path)


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and, for duplicates, the first page ID as `refers_to`."""
    rows = pages.select(
        F.col("page_id").cast("long"), to_utf8_bytes("url"), to_utf8_bytes("html")
    )
    rows = rows.toDF("page_id", "url", "payload")
    eligible = rows.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    with StagingSlot(pages.sparkSession) as slot:
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        digests = slot.stage(eligible.select("page_id", digest))
        id_bounds = F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
        duplicates = (
            digests.groupBy("digest").agg(*id_bounds).filter("refers_to < last")
        )
        revisits = digests.join(stage(duplicates), "digest").filter(
            "page_id > refers_to"
        )
        revisits = stage(
            revisits.groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
        )
    return rows.join(revisits, "page_id", "left")


def _write_partition(
    rows: Iterator[tuple], folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[tuple]:
    records = (build_page_record(*row, date) for row in rows)
    for file_idx, first_record in enumerate(records):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06}-{file_idx:03}{ARCHIVE_SUFFIX}"
        with (
            _atomic_write(path) as file,
            gzip.GzipFile("", "wb", level, file, mtime=0) as archive,
        ):
            n_records = n_bytes = 0
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield path, n_records


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Each archive is a single gzip stream that rolls over after `archive_bytes` of uncompressed
    records. Returns each `archive` with its `n_records`. Payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the smallest ID is a response record and the rest are revisits.

    Null HTML becomes an empty payload, and long HTML is not truncated. A missing URL is written as
    `about:blank`, and whitespace in URLs is percent-encoded. A page with a null ID is written as a
    response that no revisit refers to. Duplicate rows are each written, other columns are ignored,
    and empty input produces no archives.
    """
    folder = _create_output_folder(pages.sparkSession, folder)
    write = partial(
        _write_partition,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    rows = _with_revisits(pages, min_revisit_bytes)
    return stage(map_rows(rows, write, "archive string, n_records long"))


def _copy_records(source: BinaryIO, archive: BinaryIO, level: int) -> Iterator[dict]:
    """Copy each record as a separate gzip member and yield its index entry."""
    offset = 0
    while (fields := copy_as_member(source, archive, level)) is not None:
        length = archive.tell() - offset
        record_type = fields.get("warc-type")
        url = fields.get("warc-target-uri")
        yield {
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "url": url,
        }
        offset += length


def _rewrite_archive(
    path: str, target: str, level: int, max_records: int | None = None
) -> Iterator[dict]:
    """Rewrite and index an archive, up to `max_records` if set, yielding each index entry."""
    with (
        _open_input_file(path) as file,
        gzip.GzipFile(fileobj=file, mode="rb") as source,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        for entry in islice(_copy_records(source, archive, level), max_records):
            index.write(
                f"{json.dumps({'file': posixpath.basename(target)} | entry)}\n".encode()
            )
            yield entry


def _normalise_files(rows: Iterator[tuple], folder: str, level: int) -> Iterator[tuple]:
    for (path,) in rows:
        # Append a hash of the path, since files in different folders may share a name.
        stem = posixpath.basename(path).removesuffix(ARCHIVE_SUFFIX)
        target = f"{folder}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:12]}{ARCHIVE_SUFFIX}"
        n_records, error_message = 0, None
        try:
            for _ in _rewrite_archive(path, target, level):
                n_records += 1
        except _CORRUPTION_ERRORS as error:
            # The first attempt may end in a partial gzip member, so rewrite only the valid records.
            n_records, error_message = sum(
                1 for _ in _rewrite_archive(path, target, level, n_records)
            ), str(error)
        yield path, target, n_records, error_message


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = 3,
    keep_damaged: bool = False,
) -> DataFrame:
    """Rewrite every `*.warc.gz` under `source` to a new folder as a seekable, indexed archive.

    Returns one row per `source` file with the new `archive`, `n_records` and `fault`. A corrupt
    file raises an error unless `keep_damaged` is set, which keeps its records up to the corruption.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    files = reader.format("binaryFile").load(source).select("path")
    normalise = partial(
        _normalise_files, folder=_create_output_folder(spark, folder), level=level
    )
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "path")
    schema = "source string, archive string, n_records long, fault string"
    report = stage(map_rows(partitioned_files, normalise, schema))
    if not keep_damaged and (failure := report.dropna(subset="fault").first()):
        raise MalformedRecord(f"{failure.source}: {failure.fault}")
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes as `archive`, `offset`, `length`, `record_type`, `url`."""
    schema = "file string, offset long, length long, record_type string, url string"
    entries = spark.read.json(
        folder, schema, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive = F.concat(F.lit(f"{filesystem.qualify_path(spark, folder)}/"), "file")
    return entries.withColumn("file", archive).withColumnRenamed("file", "archive")


def _read_members(rows: Iterator[tuple]) -> Iterator[tuple]:
    for path, entries in groupby(rows, itemgetter(0)):
        with (
            _open_input_file(path) as file,
            io.BufferedReader(file, _BUFFER_BYTES) as archive,
        ):
            for _, offset, length in entries:
                archive.seek(offset)
                yield read_member(archive.read(length))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the given index rows.

    Returns `page_id`, `record_type`, `url`, `payload`, `payload_bytes`, `payload_digest` and
    `refers_to`. A revisit record has a null payload but reports the original's size and digest.
    """
    return map_rows(
        index.select("archive", "offset", "length").sortWithinPartitions(
            "archive", "offset"
        ),
        _read_members,
        "page_id long, record_type string, url string, payload binary, payload_bytes long, "
        "payload_digest string, refers_to long",
    )
