"""Test the corpus queries on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipesift.llm import duckdb_sql, queries
from tests.llm import brute_force
from tests.llm.corpus import tokenizer_path


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def ids(texts, library):
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (queries.url_verdicts, "pages", duckdb_sql.URL_VERDICTS),
        (queries.quality_verdicts, "documents", duckdb_sql.QUALITY_BASE_RULES),
    ],
    ids=["urls", "quality"],
)
def test_query_matches_duckdb(spark, sample_dir, query, table, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        actual = query(spark, sample_dir).select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_packing_preserves_all_tokens_with_low_padding(spark, sample_dir, ids):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        expected_ids = np.array([*ids[chunk.doc_id], 1], "<u4")[chunk.start :][
            : chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    n_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert n_tokens > 0.98 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_encoding_digests_match_reference_tokenizer(spark, sample_dir, ids, library):
    def compute_digests(token_ids):
        packed = np.array(token_ids, "<u4")
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        return (
            len(token_ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    actual = queries.encoded_documents(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, *compute_digests(token_ids)) for doc_id, token_ids in ids.items()
    ]


def test_deduplicated_passages_match_brute_force(spark, sample_dir, texts):
    actual = (
        queries.deduplicated_passages(spark, sample_dir).orderBy("doc_id").collect()
    )
    for row, is_removed in zip(
        actual, brute_force.duplicate_byte_masks(texts.values()), strict=True
    ):
        kept_bytes = np.frombuffer(texts[row.doc_id].encode(), np.uint8)[~is_removed]
        assert (row.n_removed, row.kept_sha256) == (
            is_removed.sum(),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    fingerprints = list(map(brute_force.simhash, texts.values()))
    doc_ids = list(texts)
    component_ids = [
        doc_ids[root] for root in brute_force.find_component_roots(fingerprints)
    ]
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == list(
        zip(doc_ids, map("{:016x}".format, fingerprints), component_ids)
    )


def test_archived_page_digests_match_source_html(spark, sample_dir):
    pages = read_column_by_id(sample_dir, "pages", "html")
    actual = (
        queries.archived_pages(spark, sample_dir)
        .select("page_id", "payload_digest")
        .collect()
    )
    assert sorted(actual) == [
        (page_id, hashlib.sha1(html.encode()).hexdigest())
        for page_id, html in pages.items()
    ]


def test_nearest_neighbour_recall(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    expected = {
        (q, v)
        for q in vectors
        if q % 100 == 0
        for _, v in brute_force.nearest(vectors, q)
    }
    actual = (
        queries.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    labelled_df = scored_df.join(labels, "doc_id", "left")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1 and pass_rates[None] > 0.85


def test_toxicity_f1_on_held_out_labels(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, larger_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    predicted, toxic = np.array(held_out_df.select("predicted", "toxic").collect()).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.85
