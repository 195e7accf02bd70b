"""Test suffix sorting against sorted(), and removed bytes against a sliding-window reference."""

import random

import numpy as np
import pytest

from swipesift.errors import SwipesiftError
from swipesift.llm import substring_dedup
from swipesift.llm.substring_dedup import DedupSettings, remove_repeats
from swipesift.llm.suffix_sort import HASH_BASES, Suffixes
from tests.llm.brute_force import duplicate_byte_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import session_settings


def random_suffixes(seed):
    rng = np.random.default_rng(seed)
    content = rng.choice([0, 1, 200], 900, p=[0.8, 0.1, 0.1]).astype(np.uint8)
    suffixes = Suffixes(content, rng.permutation(860), rng.choice([4, 9, 40], 860))
    groups = rng.integers(0, 2, 860)
    keys = [(g, content[s : s + d].tobytes()) for g, s, d in zip(groups, *suffixes[1:])]
    return suffixes, groups, keys


@pytest.mark.parametrize("seed", range(5))
def test_suffix_sort_is_lexicographic_and_stable(seed):
    suffixes, groups, keys = random_suffixes(seed)
    order, is_new_key = suffixes.sort(groups)
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert [keys[i] for i in order[is_new_key]] == sorted(set(keys))


def test_hash_collision_is_detected_and_retried_with_next_base():
    # With base 1, strings that are permutations of the same bytes all collide.
    suffixes, groups, keys = random_suffixes(0)
    with pytest.raises(SwipesiftError):
        suffixes.sort(groups, bases=[1])
    order, _ = suffixes.sort(groups, bases=[1, HASH_BASES[0]])
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


def assert_matches_brute_force(spark, texts, settings):
    actual = (
        remove_repeats(with_conflicting_columns(documents(spark, texts)), settings)
        .orderBy("doc_id")
        .collect()
    )
    for row, is_removed in zip(
        actual, duplicate_byte_masks(texts, settings.min_bytes), strict=True
    ):
        content = np.frombuffer((row.text or "").encode(), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        assert [offset for span in row.removed_spans for offset in span] == boundaries
        assert row.kept_bytes == content[~is_removed].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(content), is_removed.sum())
        assert (row.n_spans, row.found) == (len(boundaries) // 2, "x")


def make_overlapping_texts():
    rng = random.Random(0)
    texts = [generate_text(seed, 120) for seed in range(40)]
    for seed in range(100, 260):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        length = rng.choice([80, 90, 99, 100, 101, 150, 900])
        texts.append(
            generate_text(seed, rng.randint(0, 30))
            + source[start : start + length]
            + generate_text(-seed, 9)
        )
    shared = generate_text(999, 60)
    long_text = generate_text(7, 30_000)
    texts += [
        f"{generate_text(seed, 8)} {shared} {generate_text(-seed, 5)}"
        for seed in range(300, 400)
    ]
    texts += [
        long_text,
        long_text[60_000:140_000],
        "x" * 100,
        "y" * 101,
        "z" * 150_000,
        "abc" * 35,
    ]
    texts += [*EDGE_CASE_TEXTS, *[texts[0]] * 60]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("max_windows", [1 << 15, 300, 0])
def test_deduplicates_documents_passages_and_periodic_text(spark, max_windows):
    assert_matches_brute_force(
        spark,
        make_overlapping_texts(),
        DedupSettings(max_windows_per_anchor=max_windows),
    )


def test_skewed_anchors_in_sample(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SAMPLE_SHARE", 0.5)
    assert_matches_brute_force(
        spark, make_overlapping_texts(), DedupSettings(max_windows_per_anchor=300)
    )


def test_incremental_bucket_sort(spark):
    settings = DedupSettings(max_windows_per_anchor=300, max_unsorted_bytes=1_000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_matches_brute_force(spark, make_overlapping_texts(), settings)


@pytest.mark.parametrize("min_bytes", [4, 13, 20])
def test_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90))) for _ in range(200)
    ]
    assert_matches_brute_force(
        spark, texts, DedupSettings(min_bytes, max_windows_per_anchor=500)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(1, 121)))
    actual = remove_repeats(documents(spark, [text[:60], text[60:], text])).collect()
    assert [row.n_removed for row in actual] == [0, 0, 0]


def test_partial_utf8_character_is_dropped_from_text(spark):
    shared = generate_text(1, 40)
    actual = (
        remove_repeats(documents(spark, [f"{shared}é", f"{shared}è!"]))
        .where("doc_id = 1")
        .first()
    )
    assert (actual.kept_bytes, actual.kept_text) == (b"\xa8!", "!")


def test_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, f"{other_text}a"),
        (7, f"{other_text}b"),
    ]
    actual = remove_repeats(table(spark, rows)).orderBy("doc_id", "n_removed").collect()
    assert [row.n_removed for row in actual] == [
        len(text.encode()),
        0,
        0,
        0,
        len(other_text.encode()),
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
