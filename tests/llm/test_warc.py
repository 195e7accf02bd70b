"""Test WARC archive round trips and the byte-level contents of the output files."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from swipesift.errors import InputError
from swipesift.llm.warc import ArchiveSettings, read_archive, write_archive
from swipesift.sources import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_SETTINGS = ArchiveSettings(max_file_bytes=8_000, range_bytes=80_000)


def make_crawl_pages():
    """Build synthetic pages, including one URL and one payload that mimic WARC record headers."""
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(0, 100_000),
    ]
    payloads += ["x" * 999, "é" * 500] * 3 + [generate_text(1, 400)] * 60
    payloads += [generate_text(seed, 150) for seed in range(2, 120)]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: x é",
        *[f"http://{n}.example/" for n in range(9)],
    ]
    return [
        (page_id, urls[page_id % len(urls)], html)
        for page_id, html in enumerate(payloads)
    ]


def contents(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_with_revisits(spark, tmp_path, as_if_large):
    pages = make_crawl_pages()
    archive_dir = str(tmp_path / "with space%20")
    write_archive(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)),
        archive_dir,
        SMALL_SETTINGS,
    )
    records = read_archive(spark, archive_dir).orderBy("page_id").collect()
    last_id_by_html = {html: page_id for page_id, _, html in pages}
    for (page_id, _, html), record in zip(pages, records, strict=True):
        payload = (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        if len(payload) >= 1000 and last_id_by_html[html] != page_id:
            assert (record.record_type, record.refers_to) == (
                "revisit",
                last_id_by_html[html],
            )
            assert record.refers_to_record == records[record.refers_to].record_id
        else:
            assert (record.record_type, record.refers_to, record.payload) == (
                "response",
                None,
                payload,
            )


def test_files_are_sorted_rolled_and_reproducible(spark, tmp_path):
    pages = table(spark, make_crawl_pages(), PAGES_SCHEMA)
    manifest = write_archive(pages, str(tmp_path / "one"), SMALL_SETTINGS).collect()
    write_archive(pages.repartition(7), str(tmp_path / "two"), SMALL_SETTINGS)
    output_files = contents(tmp_path / "one")
    assert output_files == contents(tmp_path / "two")
    assert {row.file_name: row.n_bytes for row in manifest} == {
        name: len(data) for name, data in output_files.items()
    }
    assert all(row.n_bytes <= 8_000 or row.n_records == 1 for row in manifest)
    assert len(output_files) > len({name[:5] for name in output_files}) > 1
    urls = re.findall(
        rb"\nWARC-Target-URI: (http\S+)",
        gzip.decompress(b"".join(output_files.values())),
    )
    assert urls == sorted(urls)
    assert not list(tmp_path.rglob("*.open"))


def test_archive_is_committed_only_when_manifest_is_written(
    spark, tmp_path, monkeypatch
):
    pages = table(spark, make_crawl_pages()[:9], PAGES_SCHEMA)
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_json", lambda *_: None)
        write_archive(
            table(spark, make_crawl_pages(), PAGES_SCHEMA), archive_dir, SMALL_SETTINGS
        )
    with pytest.raises(InputError, match="no finished archive"):
        read_archive(spark, archive_dir)
    write_archive(pages, archive_dir)
    assert read_archive(spark, archive_dir).count() == 9
    with pytest.raises(InputError, match="already holds"):
        write_archive(pages, archive_dir)


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    write_archive(table(spark, [(1, "x://a", "original")], PAGES_SCHEMA), str(tmp_path))
    [path] = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload for this test.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(PythonException, match="block digest"):
        read_archive(spark, str(tmp_path)).collect()


def test_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(page_id, "x://a", "y" * 1000) for page_id in (None, 3, 3)]
    write_archive(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records = read_archive(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(record.page_id, record.refers_to) for record in records] == [
        (None, 3),
        (3, None),
        (3, None),
    ]
    assert len({record.record_id for record in records}) == 3


def test_empty_input(spark, tmp_path):
    assert write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
