"""Test the base quality rules against a Python reference, and the log ratio on synthetic junk."""

import re
from collections import Counter

import pytest

from swipesift.errors import InputError
from swipesift.llm.quality import QualityModel, QualitySettings
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicates,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_base_rules_match_reference_on_edge_cases(spark):
    numeric_texts = [" ".join(map(str, range(n))) for n in (29, 30, 49, 50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *numeric_texts,
        *(text + " a" * 30 for text in numeric_texts),
        generate_text(1, 150_000),
    ]
    texts += ["ab c d a bc d", "a b c A b c", "x " * 50_000]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(table(spark, rows))
    actual = QualityModel.fit(docs, documents(spark, [])).judge(docs).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_quality_metrics(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert (row.log_ratio, row.kept, row.measures) == (0, not row.base_failed, "x")


def test_rejects_text_unlike_trusted_corpus_at_any_length(spark):
    clean = [generate_text(seed, 60 + 10 * seed) for seed in range(60)]
    junk = [
        generate_text(-n_words, n_words).replace(" ", "$$$ ")
        for n_words in (60, 200, 2_000)
    ]
    docs = documents(spark, clean + junk)
    scored_df = QualityModel.fit(docs, documents(spark, clean[::3])).judge(docs)
    assert [row.kept for row in scored_df.orderBy("doc_id").collect()] == [
        True
    ] * 60 + [False] * 3


def test_exact_duplicates_do_not_affect_log_ratios(spark):
    texts = [generate_text(seed, 200) for seed in range(30)]
    baseline_model = QualityModel.fit(
        documents(spark, texts), documents(spark, texts[:10])
    )
    raw = texts + [texts[20]] * 50
    trusted = texts[:10] + [texts[0]] * 50
    model_with_duplicates = QualityModel.fit(
        documents(spark, raw), documents(spark, trusted)
    )
    assert (
        sum(
            a != b
            for a, b in zip(model_with_duplicates.log_ratios, baseline_model.log_ratios)
        )
        == 0
    )


def test_large_near_duplicate_cluster_passes_filter(spark):
    clean = [generate_text(seed, 100) for seed in range(1_000)]
    docs = documents(spark, clean + make_near_duplicates(clean[0], 500))
    scored_df = QualityModel.fit(docs, documents(spark, clean[::2])).judge(docs)
    assert scored_df.where("kept").count() == 1_500


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    QualityModel.fit(docs, docs).judge(docs).where("kept").explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_save_and_load_preserve_model_and_settings(spark, tmp_path):
    docs = documents(spark, [generate_text(seed, 80) for seed in range(10)])
    model = QualityModel.fit(
        docs, docs.where("doc_id < 3"), QualitySettings(bucket_bits=8)
    )
    with pytest.raises(InputError, match="Nothing finished"):
        QualityModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert QualityModel.load(spark, str(tmp_path)) == model and any(model.log_ratios)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert QualityModel.fit(empty_df, empty_df).judge(empty_df).collect() == []
