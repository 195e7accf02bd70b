"""Test cut points against a quadratic search, and packed segments against the token stream."""

import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from swipesift.llm.packing import (
    PackingSettings,
    find_optimal_cuts,
    pack_sequences,
    padded_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

SMALL_SETTINGS = PackingSettings(max_tokens=128, block_tokens=9_000, range_bytes=60_000)


def in_order(segments):
    return segments.orderBy("sequence_id", "offset").collect()


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_optimal(seed):
    rng = random.Random(seed)
    positions = [0, *accumulate(rng.randint(1, 20) for _ in range(80))]
    penalties = {position: rng.choice([0, 3, 11]) for position in positions}

    def compute_cost(start, end):
        return 20 - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + compute_cost(start, end)
            for start in min_cost
            if end - start <= 20
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 20)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 20
    assert (
        sum(compute_cost(*span) for span in pairwise(cuts)) == min_cost[positions[-1]]
    )


def test_sequences_contain_every_token_once_in_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(150)),
        generate_text(0, 30_000),
        "la " * 999,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    segments = in_order(pack_sequences(docs, SMALL_SETTINGS))
    reference = Tokenizer.from_file(tokenizer_path())
    expected_ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]

    token_stream = b"".join(segment.token_ids for segment in segments)
    assert token_stream == np.concatenate(expected_ids).astype("<u4").tobytes()
    for segment in segments:
        doc_token_ids = expected_ids[segment.doc_id]
        assert (
            np.frombuffer(segment.token_ids, "<u4").tolist()
            == doc_token_ids[segment.start :][: segment.length]
        )
        assert segment.doc_tokens == len(doc_token_ids)
    for _, sequence_segments in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(
            *((segment.offset, segment.length) for segment in sequence_segments)
        )
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 128
    assert len({segment.sequence_id >> 32 for segment in segments}) > 1
    assert in_order(pack_sequences(docs.repartition(5), SMALL_SETTINGS)) == segments


def test_prefers_small_padding_to_splitting_documents(spark):
    docs = documents(
        spark, ["a a a . a a a", "b b b . b b b", "c c c c c c c . d d d d d d"]
    )
    segments = in_order(pack_sequences(docs, PackingSettings(max_tokens=10)))
    assert [
        (segment.doc_id, segment.length, segment.offset) for segment in segments
    ] == [
        (0, 8, 0),
        (1, 8, 0),
        (2, 8, 0),
        (2, 7, 0),
    ]


def test_packs_documents_with_duplicate_and_null_ids(spark):
    segments = in_order(
        pack_sequences(table(spark, [(None, "a"), (2, "b"), (2, "b"), (-1, None)]))
    )
    lengths = [(segment.doc_id, segment.length) for segment in segments]
    assert lengths == [(-1, 1), (2, 2), (2, 2), (None, 2)]


def test_padded_sequences_have_fixed_length_and_preserve_all_tokens(spark):
    segments = pack_sequences(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 900)]), SMALL_SETTINGS
    )
    rows = (
        padded_sequences(segments, 128, pad_id=49_407).orderBy("sequence_id").collect()
    )
    unpacked = []
    for row in rows:
        *segment_tokens, padding = np.split(
            np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [49_407] * (128 - row.n_tokens)
        unpacked += zip(
            row.doc_ids, (ids.tobytes() for ids in segment_tokens), strict=True
        )
    assert unpacked == [
        (segment.doc_id, segment.token_ids) for segment in in_order(segments)
    ]
    with pytest.raises(SparkRuntimeException, match="more than 64 tokens"):
        padded_sequences(segments, 64).collect()


def test_handles_empty_input(spark):
    assert padded_sequences(pack_sequences(documents(spark, []))).collect() == []
    assert pack_sequences(documents(spark, [])).collect() == []
