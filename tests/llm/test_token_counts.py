"""Test incremental token counts against re-encoding the edited text from scratch."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipesift.llm.token_counts import (
    EDITS_SCHEMA,
    TokenTree,
    apply_edits,
    index_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

EDITED_DOCUMENTS_SCHEMA = f"doc_id long, text string, edits {EDITS_SCHEMA}"
INSERTED_TEXTS = [
    "",
    "",
    " ",
    "  \n",
    "x",
    "'s",
    "\u0301",
    "<|endof",
    "text|>",
    "12 ",
    generate_text(9, 150),
]


def edit(start, length, replacement):
    return {"start": start, "length": length, "replacement": replacement}


def random_edits(text, rng):
    edits = []
    for _ in range(rng.randint(0, 25)):
        start = rng.choice(
            [0, len(text), *(rng.randint(0, len(text)) for _ in range(8))]
        )
        length = rng.choice([0, 1, 1, 2, 9, 400])
        replacement = rng.choice(INSERTED_TEXTS)
        edits.append(edit(start, length, replacement))
        text = text[:start] + replacement + text[start + length :]
    return edits, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_persisted_trees_stay_consistent_across_two_edit_batches(spark, tmp_path, name):
    rng = random.Random(0)
    path = tokenizer_path(name)
    rows = []
    versions = []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS * 3, *(generate_text(seed, 5 * seed) for seed in range(120))]
    ):
        first_edits, intermediate_text = random_edits(text or "", rng)
        second_edits, final_text = random_edits(intermediate_text, rng)
        rows.append((doc_id, text, first_edits, second_edits))
        versions.append((intermediate_text, final_text))
    docs = with_conflicting_columns(
        table(spark, rows, f"{EDITED_DOCUMENTS_SCHEMA}, later {EDITS_SCHEMA}")
    )
    apply_edits(index_documents(docs, path), tokenizer_path=path).write.parquet(
        f"{tmp_path}/stored"
    )
    actual = apply_edits(
        spark.read.parquet(f"{tmp_path}/stored"), "later", path
    ).collect()

    reference_tokenizer = Tokenizer.from_file(path)
    assert len(actual) == len(rows)
    for row in actual:
        expected_counts = [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in versions[row.doc_id]
        ]
        assert [row.n_tokens_before, row.n_tokens] == expected_counts
        assert row.text == versions[row.doc_id][1]
        nodes = TokenTree.from_bytes(row.token_tree).nodes
        assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_editing_long_text_reencodes_only_a_small_span(spark):
    docs = table(
        spark,
        [(1, generate_text(1, 200_000), [edit(500_000, 3, "changed")])],
        EDITED_DOCUMENTS_SCHEMA,
    )
    assert 0 < apply_edits(index_documents(docs)).first().n_recounted_chars < 200


def test_edge_case_edits_and_null_trees(spark):
    cases = [
        ("a b", None, "a b"),
        ("a b", [None, edit(None, 1, "x")], "a b"),
        ("a b", [edit(-4, None, "x "), edit(99, 99, " y")], "x a b y"),
        ("a b", [edit(0, 99, None)], ""),
        (None, [edit(5, -1, "a")], "a"),
    ]
    rows = [(None, text, edits, expected) for text, edits, expected in cases * 2]
    docs = table(spark, rows, f"{EDITED_DOCUMENTS_SCHEMA}, expected string").withColumn(
        "token_tree", F.lit(None)
    )
    actual = apply_edits(docs).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.text, row.n_tokens) == (row.expected, len(row.expected.split()))
        for row in actual
    )


def test_rejects_tree_built_from_different_text(spark):
    indexed_df = index_documents(
        table(spark, [(1, "some words", [])], EDITED_DOCUMENTS_SCHEMA)
    )
    with pytest.raises(PythonException, match="does not belong"):
        apply_edits(indexed_df.withColumn("text", F.lit("other"))).collect()


def test_empty_input(spark):
    assert (
        apply_edits(
            index_documents(table(spark, [], EDITED_DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
