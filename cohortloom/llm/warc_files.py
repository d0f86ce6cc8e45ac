"""Read and write standard ``.warc`` and ``.warc.gz`` files to import and export a content-addressed archive."""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from cohortloom.errors import InputError
from cohortloom.llm.arrays import SLICE_BYTES
from cohortloom.llm.task_files import (
    MANIFEST,
    TaskFolder,
    repartition_manifest,
    part_name,
    read_manifest,
    write_files,
)
from cohortloom.llm.tasks import map_batches
from cohortloom.llm.web_archive import RECORD_END
from cohortloom.storage import Location, escape_glob

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(records: DataFrame, path: str, file_bytes: int = 1 << 30) -> None:
    """Write the binary ``record`` column to the new directory ``path``, one gzip member per record.

    Null records are dropped and duplicates are kept. Other columns are ignored.
    """

    def write_partition(
        folder: TaskFolder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for file_index, first_member in enumerate(members):
            file_name = part_name(file_index, ".warc.gz")
            bytes_written = 0
            with folder.create(file_name) as stream:
                for member in chain([first_member], members):
                    bytes_written += stream.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield [file_name], [bytes_written]

    write_files(
        records.select("record").dropna(),
        path,
        write_partition,
        "file string, n_bytes long",
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from a directory of WARC files, using its manifest if present.

    Files are streamed, so there is no size limit. A truncated or malformed file fails the job.
    """
    if Location(spark, f"{path}/{MANIFEST}").exists():
        files_df = read_manifest(spark, path).select("file")
    else:
        listing_df = spark.read.load(
            escape_glob(path), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        )
        files_df = listing_df.select(substring_index("path", "/", -1).alias("file"))
    return map_batches(
        repartition_manifest(files_df),
        partial(_read_record_batches, TaskFolder.at(spark, path)),
        "head binary, payload binary",
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record. The head includes the HTTP header, if present."""
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise InputError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise InputError(
                f"a WARC record does not end where its header says: {header[:200]!r}"
            )
        http_header, separator, payload = (
            block.partition(b"\r\n\r\n")
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + separator, payload


def _read_record_batches(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    heads, payloads, buffered_bytes = [], [], 0
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with io.BufferedReader(folder.open(file_name), SLICE_BYTES) as source:
            for head, payload in split_records(
                gzip.open(source) if file_name.endswith(".gz") else source
            ):
                heads.append(head)
                payloads.append(payload)
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield heads, payloads
                    heads, payloads, buffered_bytes = [], [], 0
    yield heads, payloads
