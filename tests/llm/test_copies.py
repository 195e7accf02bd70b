"""Test duplicate weighting and deduplicated sampling. All texts are synthetic."""

import pytest

from swipesift.llm.copies import with_duplicate_weights
from swipesift.llm.tables import labelled_sample
from tests.llm.corpus import documents, make_near_duplicates, generate_text, table
from tests.support import LARGE_INPUT_CONF, session_settings


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_downweights_duplicates_but_not_texts_sharing_a_line(spark, settings):
    unique_texts = [
        "one",
        "one two",
        *(f"{generate_text(n, 300)}\n{generate_text(99, 15)}" for n in range(18)),
    ]
    texts = [
        *unique_texts,
        None,
        "",
        *[generate_text(50, 200)] * 40,
        *make_near_duplicates(generate_text(51, 200), 100),
    ]
    with session_settings(spark, settings):
        result = sorted(with_duplicate_weights(documents(spark, texts)).collect())
    assert [row.text for row in result] == texts
    assert [row.weight for row in result[:62]] == [1] * 20 + [1 / 2] * 2 + [1 / 40] * 40
    assert sum(row.weight for row in result[62:]) == pytest.approx(1, abs=0.1)


def test_labelled_sample_deduplicates_texts(spark):
    rows = [*enumerate(["tie", "tie", "lone", *["copied"] * 200]), (2, "lone")]
    labels = table(
        spark, [(n, int(n in (1, 3))) for n in range(203)], "doc_id long, toxic int"
    )
    result = labelled_sample(table(spark, rows), labels, "toxic", 3).collect()
    assert sorted(result) == [(0, "tie", 1), (2, "lone", 0), (3, "copied", 0)]
