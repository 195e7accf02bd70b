"""Test restoring pages from a WARC archive, including revisit records. All pages are synthetic."""

from collections import Counter

import pytest

from swipesift.llm.warc import restore_pages, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import LARGE_INPUT_CONF, session_settings

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_restores_html_for_every_page(spark, tmp_path, settings):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(0, 400)] * 60,
        *(generate_text(n % 25, 300) for n in range(40)),
    ]
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(texts)]
    pages += [pages[30], pages[-1], (None, None, texts[30])]
    write_archive(table(spark, pages, PAGES_SCHEMA), str(tmp_path))
    with session_settings(spark, settings):
        restored = restore_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, restored)) == Counter(
        (*page[:2], page[2] or "") for page in pages
    )


def test_empty_archive_restores_no_pages(spark, tmp_path):
    write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert restore_pages(spark, str(tmp_path)).collect() == []
