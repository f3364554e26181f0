"""Read and write web archives as ``*.warc.zst`` files on any file system that Spark supports.

Output files keep the names assigned by Spark's commit protocol, ``warc-zst-*.txt``, to avoid per-file
work after the commit. Use ``rename_archives`` to give them the standard suffix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm import warc_format
from reelrank.llm.texts import (
    CHUNK_BYTES,
    column,
    split_batches_by_size,
    take_bytes,
    null_to_empty,
)
from reelrank.llm.warc_format import ArchiveError, Record
from reelrank.operators.skew import lookup_join
from reelrank.runtime import materialize_narrow

SUFFIX = ".warc.zst"
# WARC extension fields for the page id and, in a revisit record, the id of the page that stores the payload.
PAGE_FIELD = "WARC-Page-ID"
REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLE_BYTES = 1 << 20
_WRITTEN_PREFIX = "warc-zst"
_WRITTEN_SUFFIX = ".txt"
# Each write creates a start marker (an empty archive) first and a completion marker last.
_BEGUN = f"{_WRITTEN_PREFIX}-begun{SUFFIX}"
_COMPLETE = "_COMPLETE"
# Reader options that stop Hadoop from decompressing files based on their suffix. Its shaded client renames one key.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
_PASSTHROUGH_EXTENSION_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_to_row(result: Record | ArchiveError) -> dict:
    if isinstance(result, ArchiveError):
        return {"error": str(result)}
    return vars(result) | {
        "record_type": result.headers["warc-type"],
        "url": result.headers.get("warc-target-uri"),
    }


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _check_writes_complete(spark: SparkSession, path: str) -> None:
    start_markers = spark.read.format("binaryFile").load(
        path, pathGlobFilter=_BEGUN, recursiveFileLookup=True
    )
    for (file,) in start_markers.select("path").toLocalIterator():
        if not _exists(spark, file.removesuffix(_BEGUN) + _COMPLETE):
            raise ArchiveError(
                f"The writing of {file.removesuffix(_BEGUN)} has not finished."
            )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the compressed bytes, split on line feeds, as ``file, size, line`` rows, file by file and in order.

    The text reader preserves raw bytes and, unlike the binary reader, never loads a whole file into memory.
    """

    def read_matching_files(prefix: str, suffix: str) -> DataFrame:
        reader = spark.read.options(
            **_PASSTHROUGH_CODEC_OPTIONS,
            **dict.fromkeys(_PASSTHROUGH_EXTENSION_KEYS, suffix),
        )
        lines = reader.text(
            path,
            lineSep="\n",
            pathGlobFilter=f"{prefix}*{suffix}",
            recursiveFileLookup=True,
        )
        return lines.select(
            "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
        )

    return (
        read_matching_files("", SUFFIX)
        .union(read_matching_files(_WRITTEN_PREFIX, _WRITTEN_SUFFIX))
        .toDF("file", "size", "line")
    )


def _reassemble_file_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Rejoin each file's lines, one batch at a time. The file size determines whether it ends with a line feed."""
    current_file, remaining_bytes = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        starts = [0, *runs.run_ends.to_pylist()]
        parts = pc.binary_join(
            pa.ListArray.from_arrays(starts, batch["line"].cast(pa.binary())), b"\n"
        )
        for file, start, part in zip(runs.values.to_pylist(), starts, parts):
            if file != current_file:
                current_file = file
                remaining_bytes = batch["size"][start].as_py()
            content = (part.as_py() + b"\n")[:remaining_bytes]
            remaining_bytes -= len(content)
            yield unquote(file), content


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read all records from the archives under ``path``.

    Columns: ``file, offset, frame_bytes, record_type, url, headers, http_headers, payload, error``,
    with header names lowercased. Headers, lengths, checksums and digests are validated. A corrupt
    record, or one larger than ``max_record_bytes``, fails the job if ``strict`` is set; otherwise it
    produces a row with only its location and ``error``. Empty files and folders produce no rows,
    and a folder left by an interrupted write raises ``ArchiveError``.

    Each file is read by a single task and can be any size: the task streams it, buffering only a
    few megabytes in addition to the record being decoded.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, parts in groupby(_reassemble_file_parts(batches), itemgetter(0)):
            for offset, length, result in warc_format.read_frames(
                map(itemgetter(1), parts), max_record_bytes
            ):
                if strict and isinstance(result, ArchiveError):
                    raise ArchiveError(f"{file}, byte {offset}: {result}")
                rows.append(
                    {"file": file, "offset": offset, "frame_bytes": length}
                    | _record_to_row(result)
                )
                if (
                    buffered_bytes := buffered_bytes
                    + length
                    + len(rows[-1].get("payload", b""))
                ) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    _check_writes_complete(spark, path)
    return _read_raw_lines(spark, path).mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _encode_header_value(value: object) -> str | None:
    """Percent-encode characters that are unsafe in a header line."""
    return None if value is None else quote(str(value), safe=punctuation)


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_format.compute_digest(payload)

    def build_identifiers(capture: dict) -> tuple[str, str, str | None]:
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{capture['url']} {capture['id']} {date} {digest}"
        )
        return (
            f"<{record_id.urn}>",
            _encode_header_value(capture["url"] or "about:blank"),
            _encode_header_value(capture["id"]),
        )

    headers = {"WARC-Type": "revisit" if original else "response", "WARC-Date": date}
    headers |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", PAGE_FIELD), build_identifiers(page)
    )
    if original:
        headers |= zip(
            ("WARC-Refers-To", "WARC-Refers-To-Target-URI", REFERRED_PAGE_FIELD),
            build_identifiers(original),
        )
        headers |= {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE}
    headers |= {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        headers, http_head.encode() + (b"" if original else payload)
    )


def _compress_archives(records: Iterator[bytes], file_bytes: int) -> Iterator[bytes]:
    """Compress records into complete archives, using a dictionary trained on the first records if there are enough."""
    sample = take_bytes(records, _DICTIONARY_SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=200, d=8)
        dictionary_frame = warc_format.skippable_frame(
            warc_format.DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(sample, records),
    )
    while file_frames := take_bytes(frames, file_bytes):
        yield b"".join([dictionary_frame, *file_frames])


def _write_binary_files(contents: DataFrame, folder: str) -> None:
    """Write each row's bytes as a file using Spark's commit protocol, so that task retries leave no extra files.

    The text writer preserves raw bytes but appends a line feed. Each file ends with a skippable
    frame whose content is that byte, so the file remains valid Zstandard.
    """
    spark = contents.sparkSession
    padding_frame = warc_format.skippable_frame(warc_format.SKIPPABLE_MAGIC, b"\n")
    if _exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    _write_file(spark, f"{folder}/{_BEGUN}", padding_frame)
    lines = contents.select(
        F.concat("content", F.lit(padding_frame.removesuffix(b"\n"))).cast("string")
    )
    options = {"maxRecordsPerFile": 1, "mapreduce.output.basename": _WRITTEN_PREFIX}
    lines.write.options(**options).mode("append").text(
        folder, compression="none", lineSep="\n"
    )
    _write_file(spark, f"{folder}/{_COMPLETE}", b"")


def rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the output files of ``write_archives`` to ``*.warc.zst``, one at a time. They stay readable throughout."""
    _check_writes_complete(spark, folder)
    fs, pattern = _resolve_hadoop_path(
        spark, f"{folder}/{_WRITTEN_PREFIX}*{_WRITTEN_SUFFIX}"
    )
    for source in (status.getPath() for status in fs.globStatus(pattern)):
        if not fs.rename(
            source,
            _resolve_hadoop_path(
                spark, source.toString().removesuffix(_WRITTEN_SUFFIX) + SUFFIX
            )[1],
        ):
            raise OSError(f"Could not rename {source.toString()}.")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 16 << 20,
) -> None:
    """Write one record per page to files of about ``file_bytes`` in ``folder``, which must not already exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id becomes a response record and the others become revisit records that refer to it. Pages tied
    for that id are all responses, and null ids sort last. Null HTML is written as an empty payload,
    and a missing URL as ``about:blank``. Each payload is stored in a single record, up to Spark's 2 GB
    limit per value; increase ``max_record_bytes`` to read one larger than 1 GiB. Other columns are
    ignored. Empty input produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty(html_col).cast("binary")
    rows = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("hash", F.unhex(F.sha2("payload", 256)))

    min_id_page = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "url")).alias(
        "original"
    )
    groups = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(min_id_page, F.count("*").alias("n"))
    )
    originals = materialize_narrow(groups.where(F.col("n") > 1).drop("n"))
    refers_to = F.when(~F.col("original.id").eqNullSafe(F.col("id")), F.col("original"))
    rows = lookup_join(rows, originals, "hash", "left").select(
        "id", "url", "payload", refers_to.alias("original")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for chunk in split_batches_by_size(batches, "payload")
            for page in chunk.to_pylist()
        )
        for content in _compress_archives(records, file_bytes):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    _write_binary_files(rows.mapInArrow(build_archives, "content binary"), folder)
