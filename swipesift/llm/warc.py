"""Distributed WARC reader and writer. The same pages always produce byte-identical files.

    archive/00003-00000.warc.gz   range 3, file 0; each record is its own gzip member
    archive/manifest/             a table of all files with their sizes and checksums
    archive/manifest.json         commit marker, written last; required for a valid archive

Each task writes to a unique temporary file and renames it on completion. Retries are idempotent,
so it does not matter which task attempt renames last.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Any, BinaryIO, NamedTuple

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.llm import warc_records
from swipesift.llm.batches import SLICE_BYTES, Batches, Columns, map_batches
from swipesift.llm.ranges import RANGE, sort_into_ranges
from swipesift.llm.tables import to_utf8_bytes
from swipesift.operators import arrays
from swipesift.operators.lookup import lookup_join, semi_join
from swipesift.sources import files
from swipesift.sources.workspace import materialize, write_table

_MANIFEST_SCHEMA = "file_name string, n_records long, n_bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary, "
    "file_name string"
)
_HEADER_BYTES = 512
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Sort on a URL prefix of this length to limit the size of the range boundaries.
_URL_SORT_KEY_CHARS = 128


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer settings. `max_file_bytes` is compressed size; `range_bytes` is input per task.

    Pages have no capture timestamp, so all records use `date`.
    """

    max_file_bytes: int = 1_000_000_000
    range_bytes: int = 16 * 1024 * 1024
    min_revisit_bytes: int = 1000
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


class _GzipMember(NamedTuple):
    file_name: str
    content: bytes


def write_archive(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a record for each (page_id, url, html), sorted by URL, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id
    becomes a response and the others become revisits of it. Null ids sort lowest. Rows tied for
    the largest id are all responses, and duplicate rows each get their own record. Null html is
    written as an empty payload. Other columns are ignored, and empty input produces an archive
    with no WARC files.

    A completed archive is never overwritten; an interrupted write can be retried.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(spark, archive_dir)
    if files.exists(spark, f"{archive_dir}/manifest.json"):
        raise InputError(f"{archive_dir} already holds an archive.")
    records = _deduplicate_payloads(pages, settings.min_revisit_bytes).withColumns(
        {
            "url_start": F.left("url", F.lit(_URL_SORT_KEY_CHARS)),
            "url_hash": F.xxhash64("url"),
        }
    )
    sort_keys = ["url_start", "page_id", "url_hash", "digest"]
    row_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)) + _HEADER_BYTES
    sorted_df = sort_into_ranges(records, sort_keys, row_bytes, settings.range_bytes)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        members = _compress_pages(_rows(batches), settings)
        for name, file_members in groupby(members, lambda member: member.file_name):
            yield _write_file(
                archive_dir, name, (member.content for member in file_members)
            )

    manifest_path = f"manifest/{uuid.uuid4().hex}"
    manifest = write_table(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA),
        f"{archive_dir}/{manifest_path}",
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_records", "n_bytes")
    )
    totals = manifest.agg(F.count("*").alias("n_files"), *sums).first().asDict()
    summary = {"files": manifest_path, **totals, "settings": asdict(settings)}
    files.write_json(spark, f"{archive_dir}/manifest.json", summary)
    return manifest


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per response or revisit in the files listed in the archive's manifest.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, but `payload` is
    only populated for responses. A file or record checksum mismatch fails the job.
    """
    archive_dir = files.qualify_path(spark, archive_dir)
    if not files.exists(spark, f"{archive_dir}/manifest.json"):
        raise InputError(f"There is no finished archive in {archive_dir}.")
    summary = files.read_json(spark, f"{archive_dir}/manifest.json")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{archive_dir}/{summary['files']}"
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file(archive_dir, entry["file_name"], entry["sha256"])

    return map_batches(
        manifest.repartition(max(1, summary["n_files"])), read_partition, _RECORD_SCHEMA
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return (page_id, url, html) for every record, resolving revisits to their response's html.

    Null html is restored as an empty string, and URLs stay percent-encoded. Only responses with
    revisits are joined, and revisits of a hot key are spread across tasks to avoid skew.
    """
    html = F.col("payload").cast("string").alias("html")
    columns = ("page_id", "url", html, "record_id", "refers_to_record")
    records = materialize(read_archive(spark, archive_dir).select(*columns), "records")
    is_revisit = F.isnotnull("refers_to_record")
    responses = records.where(~is_revisit).drop("refers_to_record")
    revisits = records.where(is_revisit).selectExpr(
        "page_id", "url", "refers_to_record record_id"
    )
    originals = semi_join(
        responses.drop("page_id", "url"), revisits.select("record_id"), "record_id"
    )
    salt = F.xxhash64("page_id", "url")
    resolved = lookup_join(
        revisits, materialize(originals, "revisited"), ["record_id"], salt
    )
    return responses.unionByName(resolved).drop("record_id")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each revisit to its original record and null out its payload before the sort."""
    payload = to_utf8_bytes("html")
    n_bytes = F.octet_length(payload).cast("long")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        n_bytes.alias("payload_bytes"),
        F.sha1(payload).alias("digest"),
        # Use SHA-256 as the deduplication key, since SHA-1 collisions can be forged.
        F.when(n_bytes >= min_revisit_bytes, F.sha2(payload, 256)).alias("content"),
    )
    groups = (
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("n_pages"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
    )
    originals = groups.where("n_pages > 1").selectExpr(
        "content", "original.page_id AS original_id", "original.url AS original_url"
    )
    salt = F.xxhash64("page_id", "url")
    records = lookup_join(
        records, materialize(originals, "originals"), ["content"], salt
    )
    is_response = F.isnull("original_id") | F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    return records.withColumn("payload", F.when(is_response, F.col("payload"))).drop(
        "content"
    )


def _rows(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for row_slice in arrays.batch_slices(
            batch["payload_bytes"].to_numpy(), SLICE_BYTES
        ):
            yield from batch[row_slice].to_pylist()


def _compress_pages(
    pages: Iterable[dict[str, Any]], settings: ArchiveSettings
) -> Iterator[_GzipMember]:
    """Compress sorted pages, rolling over to a new file when the next record would not fit."""

    def compress(record: bytes) -> bytes:
        return zlib.compress(record, settings.compression_level, _GZIP_WBITS)

    for range_id, range_pages in groupby(pages, lambda page: page[RANGE]):
        n_files, remaining_bytes = 0, 0
        for _, duplicates in groupby(
            range_pages, lambda row: (row["page_id"], row["url"], row["digest"])
        ):
            for duplicate_idx, page in enumerate(duplicates):
                member = compress(
                    warc_records.build_page_record(page, settings.date, duplicate_idx)
                )
                if len(member) > remaining_bytes:
                    name = f"{range_id:05d}-{n_files:05d}.warc.gz"
                    warcinfo = compress(
                        warc_records.build_info_record(name, settings.date)
                    )
                    n_files = n_files + 1
                    remaining_bytes = settings.max_file_bytes - len(warcinfo)
                    yield _GzipMember(name, warcinfo)
                remaining_bytes -= len(member)
                yield _GzipMember(name, member)


def _write_file(archive_dir: str, name: str, members: Iterable[bytes]) -> Columns:
    file_system, root = _resolve_filesystem(archive_dir)
    file_system.create_dir(root)
    temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    n_members = 0
    n_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            checksum.update(member)
            n_members, n_bytes = n_members + 1, n_bytes + len(member)
    file_system.move(temp_path, f"{root}/{name}")
    return {
        "file_name": [name],
        "n_records": [n_members - 1],
        "n_bytes": [n_bytes],
        "sha256": [checksum.hexdigest()],
    }


class _ChecksumReader:
    """A stream wrapper that computes the SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, n_bytes: int) -> bytes:
        content = self._stream.read(n_bytes)
        self.checksum.update(content)
        return content


def _read_file(archive_dir: str, name: str, expected_sha256: str) -> Iterator[Columns]:
    file_system, root = _resolve_filesystem(archive_dir)
    with file_system.open_input_stream(f"{root}/{name}", compression=None) as stream:
        reader, pages, n_bytes = _ChecksumReader(stream), [], 0
        for page in warc_records.read_pages(gzip.GzipFile(fileobj=reader, mode="rb")):
            if n_bytes >= SLICE_BYTES:
                yield _rows_to_columns(pages)
                pages, n_bytes = [], 0
            pages.append(page | {"file_name": name})
            n_bytes += page["payload_bytes"] + _HEADER_BYTES
    if reader.checksum.hexdigest() != expected_sha256:
        raise InputError(f"{name} is not the file that the manifest lists.")
    yield _rows_to_columns(pages)


def _rows_to_columns(rows: list[dict[str, Any]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, whose local paths are unescaped."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)
