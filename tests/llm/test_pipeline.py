"""Test the pipeline from raw documents to packed sequences on injected defects and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from swipesift.errors import InputError
from swipesift.llm.tables import read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import SimulatedCrash, stop

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    """Return long English texts labelled high-quality and non-toxic, with no repeated passages."""
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").where(
        "quality = 1 AND toxic = 0"
    )
    docs = read_documents(spark, sample_dir).where("lang = 'en' AND n_chars > 5000")
    selected_texts, seen = [], set()
    for row in docs.join(labels, "doc_id").orderBy("doc_id").collect():
        shingles = [row.text[start : start + 60] for start in range(len(row.text) - 59)]
        if seen.isdisjoint(shingles) and len(set(shingles)) == len(shingles):
            selected_texts.append(row.text)
            seen.update(shingles)
    return selected_texts


def test_each_stage_drops_expected_documents(spark, sample_dir, clean, tmp_path):
    # The low-quality text, obfuscated insults and duplicates are synthetic test data.
    texts = {
        1: clean[0],
        2: clean[1],
        10: clean[2].replace(" ", "### "),
        20: f"{clean[3]} You 1d10t, s t u p i d l0ser, sc.u.m.",
        30: clean[0],
        31: clean[0].replace(" ", "  "),
        40: f"{clean[4]}\t{clean[1][:600]}",
    } | dict(enumerate(EDGE_CASE_TEXTS, start=50))
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*rows, rows[0], (None, clean[1], None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )
    expected_drops = [
        [10, *range(50, 50 + len(EDGE_CASE_TEXTS))],
        [20],
        [1, 30, 31, None],
        [],
    ]

    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        input_counts = Counter(row.doc_id for row in docs.collect())
        input_dtypes = docs.dtypes
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert input_counts - Counter(row.doc_id for row in docs.collect()) == Counter(
            dropped_ids
        )
        assert docs.dtypes == input_dtypes
    expected_texts = {1: clean[0], 2: clean[1], 40: f"{clean[4]}\t"}
    assert {
        row.doc_id: (row.text, row.n_chars, row.kept) for row in docs.collect()
    } == {doc_id: (text, len(text), "x") for doc_id, text in expected_texts.items()}
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, sample_dir).collect()
    } == set(expected_texts)


def test_keeps_one_copy_of_heavily_duplicated_clean_text(
    spark, sample_dir, clean, tmp_path
):
    docs = read_documents(spark, sample_dir)
    n_copies = docs.count() // 2
    duplicates = [
        (doc_id, clean[0], "en", None, len(clean[0])) for doc_id in range(-n_copies, 0)
    ]
    docs.unionByName(table(spark, duplicates, DOCUMENTS_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.read.parquet(f"{sample_dir}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    segments = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    filtered = spark.read.parquet(f"{tmp_path}/stages/quality_rules")
    duplicate_ids = filtered.where(filtered.text == clean[0]).select("doc_id")
    assert duplicate_ids.count() == n_copies + docs.where(docs.text == clean[0]).count()
    assert [
        row.doc_id
        for row in segments.where("start = 0").join(duplicate_ids, "doc_id").collect()
    ] == [-n_copies]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, small_dir, name, stage):
    edge_case_docs = with_conflicting_columns(
        table(
            spark,
            [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2],
            DOCUMENTS_SCHEMA,
        )
    )
    assert bool(stage(spark, edge_case_docs, small_dir).collect()) == (
        name != "quality_rules"
    )
    assert stage(spark, edge_case_docs.limit(0), small_dir).collect() == []


def test_run_writes_output_of_every_stage(spark, small_dir, tmp_path):
    segments = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = [
        {row.doc_id for row in df.collect()}
        for df in (read_documents(spark, small_dir), *stage_outputs)
    ]
    assert (
        ids[0]
        > ids[1]
        > ids[2]
        > ids[3]
        >= ids[4]
        == {row.doc_id for row in segments.collect()}
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, sample_dir, tmp_path, monkeypatch
):
    near_dedup_stage, _, packing_stage = corpus_pipeline.STAGES[2:]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [near_dedup_stage, (packing_stage[0], stop)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        near_dedup_stage[0]
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(near_dedup_stage[0], stop), packing_stage]
    )
    segments = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    deduplicated = spark.read.parquet(f"{tmp_path}/{near_dedup_stage[0]}")
    assert segments.where("start = 0").count() == deduplicated.count() > 0
    with pytest.raises(InputError, match="other inputs"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    with pytest.raises(InputError, match="something else"):
        corpus_pipeline.run(spark, small_dir, f"{tmp_path}/{packing_stage[0]}")
