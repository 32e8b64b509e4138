"""Write pages to WARC archives, normalise monolithic gzip files, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. ``normalise`` decompresses it once and rewrites each record as a separate gzip member, with a
sidecar offset index. The result is still a standard ``.warc.gz`` file, but supports random access
to its records from any number of tasks.

Tasks stream the files directly, so folders must be on storage that Arrow supports (local or
mounted, HDFS, S3, GCS) and that all executors share.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.llm.frames import (
    materialize_compacted,
    id_column,
    materialize_frame,
    text_column,
)
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.warc_records import (
    GZIP_WBITS,
    CorruptArchiveError,
    Header,
    resolve_file_system,
    escape_header_url,
    serialize_record,
)
from featureloom.operators.lookup import look_up
from featureloom.sources.datasets import repartition_small_scan
from featureloom.sources.files import Location

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"
_ROWS_PER_BATCH = 256

_REPORT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = (
    "file string, offset long, length long, type string, id string, refers_to string"
)
_PAGES_SCHEMA = pa.schema(
    dict.fromkeys(["record_id", "record_type", "url", "refers_to"], pa.string())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    fetched_at: datetime | None = None,
    *,
    archive_bytes: int = 256 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to single-stream gzip archives (level 1) and return each ``path``.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest id becomes
    a response record and the rest become revisits of it. Rows with a null id or that repeat the
    lowest id are also responses. Null HTML becomes an empty payload and a null URL is omitted.
    Files roll over at about ``archive_bytes`` uncompressed. Only the returned paths are valid, as
    failed tasks can leave orphan files.
    """
    prepare_executors()
    payload = F.coalesce(text_column(html_col), F.lit("")).cast("binary")
    df = pages.select(id_column(id_col), text_column(url_col), payload).toDF(
        "id", "url", "payload"
    )
    df = repartition_small_scan(df).withColumn("digest", F.sha2("payload", 256))
    id_ranges = df.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
    id_ranges = id_ranges.agg(F.min("id").alias("first"), F.max("id").alias("last"))
    df = look_up(
        df,
        materialize_frame(id_ranges.where("first < last").drop("last")),
        ["digest"],
        "left",
    )

    warc_date = (fetched_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder.make_folder()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_serialize_page(warc_date, **page) for page in _iter_rows(batches))
        for first_record in records:
            path = f"{uri}/part-{uuid4().hex}{ARCHIVE_SUFFIX}"
            with (
                _open_output_stream(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += stream.write(record)
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize_compacted(df.mapInArrow(write_partition, "path string"))


def find_archives(folder: Location) -> DataFrame:
    """List the ``path`` of every non-empty gzipped archive in ``folder``."""
    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{ARCHIVE_SUFFIX}"
    )
    return reader.load(folder.path).select("path")


def normalise(archives: DataFrame, folder: Location, level: int = 4) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record.

    Each archive is processed by one task, which holds one record in memory at a time. Record bytes
    are preserved and multi-member archives are accepted. Returns one row per archive with its
    ``origin``, new ``path``, number of ``records`` and ``error``. For a corrupt archive, complete
    records before the corruption are kept and the error is reported. Null and duplicate paths are
    ignored.

    Files are staged and renamed once complete, with the index committed last. Output names derive
    from the source path, size and modification time, so task retries and job reruns are idempotent.
    """
    prepare_executors()
    paths = materialize_frame(archives.select("path").dropna().distinct())
    folder.make_folder()
    uri = folder.uri

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(archive["path"], uri, level)], _REPORT_SCHEMA
            )

    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return materialize_compacted(
        partitioned_paths.mapInArrow(
            normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def read_index(folder: Location) -> DataFrame:
    """Return one row per normalised record in ``folder``, reading only the sidecar indexes."""
    return folder.spark.read.schema(_INDEX_SCHEMA).json(
        folder.path, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_pages(folder: Location, read_bytes: int = 4 << 20) -> DataFrame:
    """Read response and revisit records from normalised archives, each with its full ``payload``.

    The other columns are ``page_id``, ``url``, ``record_type`` and ``refers_to`` (the page id of a
    revisit's original response). Ids are null for records written by other tools. A revisit's
    payload is null if its response is not in the folder. Archives are divided into splits of
    ``read_bytes`` that can be read in parallel.
    """
    prepare_executors()
    index = materialize_frame(
        read_index(folder).where(F.col("type").isin("response", "revisit"))
    )
    referenced_ids = index.select(F.col("refers_to").alias("id")).distinct()
    originals = index.where("type = 'response'").join(referenced_ids, "id", "left_semi")
    location = F.struct("file", "offset", "length")
    originals = (
        originals.groupBy("id").agg(F.min(location)).toDF("refers_to", "original")
    )
    revisits = look_up(
        index.where("type = 'revisit'"),
        materialize_frame(originals),
        ["refers_to"],
        "left",
    )
    entries = index.where("type = 'response'").unionByName(
        revisits, allowMissingColumns=True
    )
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with (
            closing(_RecordReader(uri)) as reader,
            closing(_RecordReader(uri)) as originals_reader,
        ):
            read_original = lru_cache(maxsize=16)(originals_reader.record)
            for chunk in _parts(batches):
                pages = [
                    _record_to_page(
                        reader.record(**entry["place"]),
                        entry["original"],
                        read_original,
                    )
                    for entry in chunk
                ]
                yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)

    n_partitions = max((index.agg(F.sum("length")).first()[0] or 0) // read_bytes, 1)
    entries = entries.repartition(
        n_partitions, "file", F.floor(F.col("offset") / read_bytes)
    )
    entries = entries.select(location.alias("place"), "original").sortWithinPartitions(
        "place"
    )
    return entries.mapInArrow(read_partition, from_arrow_schema(_PAGES_SCHEMA)).select(
        _extract_page_id("record_id").alias("page_id"),
        "url",
        "record_type",
        _extract_page_id("refers_to").alias("refers_to"),
        "payload",
    )


class _RecordReader:
    """Random-access reader for a folder's archives that keeps the most recent file open."""

    def __init__(self, folder: str):
        self._folder = folder
        self._name = None
        self._file = None

    def record(
        self, file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        """Read a record's WARC header fields and payload, stripping any HTTP headers."""
        if file != self._name:
            self.close()
            fs, path = resolve_file_system(f"{self._folder}/{file}")
            self._name, self._file = file, fs.open_input_file(path)
        stream = io.BytesIO(
            zlib.decompress(self._file.read_at(length, offset), GZIP_WBITS)
        )
        header = Header.read(stream)
        block = b"".join(header.block(stream))
        is_http = header.fields.get("content-type", "").startswith("application/http")
        return header.fields, block.partition(b"\r\n\r\n")[2] if is_http else block

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _record_to_page(
    record: tuple[dict[str, str], bytes], original_location: dict | None, read_original
) -> dict:
    fields, payload = record
    if fields["warc-type"] == "revisit":
        payload = original_location and read_original(**original_location)[1]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, _PAGE_ID_PATTERN, 1).try_cast("long")


def _serialize_page(
    warc_date: str,
    id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first: int | None,
) -> bytes:
    is_revisit = None not in (id, first) and id != first
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>" if id is None else f"<urn:page:{id}:{digest[:16]}>"
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_header_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{first}:{digest[:16]}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return serialize_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _normalise_archive(source_uri: str, folder: str, level: int) -> dict:
    """Normalise one archive, write its sidecar index and return its report row."""
    fs, path = resolve_file_system(source_uri)
    info = fs.get_file_info(path)
    fingerprint = hashlib.sha256(
        repr((source_uri, info.size, info.mtime_ns, level)).encode()
    ).hexdigest()
    stem = info.base_name.removesuffix(ARCHIVE_SUFFIX).lstrip("._")
    file_name = f"{stem}-{fingerprint[:12]}{ARCHIVE_SUFFIX}"
    staged_uri = f"{folder}/_staged-{uuid4().hex}"
    report = {
        "origin": source_uri,
        "path": f"{folder}/{file_name}",
        "records": 0,
        "error": None,
    }
    with (
        fs.open_input_stream(path, compression=None) as source,
        gzip.GzipFile(mode="rb", fileobj=source) as stream,
        _open_output_stream(staged_uri) as archive,
        _open_output_stream(staged_uri + INDEX_SUFFIX) as sidecar,
    ):
        offset = 0
        try:
            while header := Header.read(stream):
                length = archive.write(header.as_member(stream, level))
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                    "type": header.fields.get("warc-type"),
                    "id": header.fields.get("warc-record-id"),
                    "refers_to": header.fields.get("warc-refers-to"),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                offset += length
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    for suffix in ("", INDEX_SUFFIX):
        _commit_file(staged_uri + suffix, report["path"] + suffix)
    return report


def _commit_file(staged_uri: str, final_uri: str) -> None:
    """Move a staged file to its final path, or delete it if the destination already exists."""
    (fs, staged_path), (_, final_path) = resolve_file_system(
        staged_uri
    ), resolve_file_system(final_uri)
    if fs.get_file_info(final_path).is_file:
        fs.delete_file(staged_path)
    else:
        fs.move(staged_path, final_path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = resolve_file_system(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(_parts(batches))
