"""Pack documents in order into training sequences, choosing cuts by dynamic programming.

The corpus is range-sorted once. Each task streams through its range, tokenizes it, and finds
the optimal cuts for one block of a few million tokens at a time. Sequences do not span blocks,
which wastes less than one sequence in a thousand.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.llm.batches import Batches, Columns, slice_by_bytes, map_batches
from swipesift.llm.bpe import SharedTokenizer
from swipesift.llm.codec import TOKEN_ID_DTYPE, Codec
from swipesift.llm.ranges import RANGE, sort_into_ranges
from swipesift.llm.tables import document_order, sanitize_text
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_SENTENCE_END = re.compile(r"[.!?…。！？\n][\"'”’)\]]*\Z")

# Spacing, in tokens, of candidate cuts within a sentence.
_TRUNCATION_STEP = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing parameters. Cut penalties are measured in padding tokens."""

    max_tokens: int = 2048
    separator_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 48
    block_tokens: int = 4_000_000
    range_bytes: int = 8 * 1024 * 1024


class _Document(NamedTuple):
    range_no: int
    doc_id: int | None
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece in each sequence.

    A document is its token ids plus the separator, `doc_tokens` in total. A piece holds `length`
    ids from `start` as `token_ids`, and begins at `offset` in sequence `sequence_id`.
    Sequence ids increase with doc_id but are not consecutive. The result is deterministic.

    Null or empty text yields only the separator. Every row is packed, including duplicates; null
    ids sort last, and ties on id are broken by a hash of the text. Other columns are ignored.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    sort_key, version = document_order()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sort_key.alias("place"),
        version.alias("version"),
        sanitize_text().alias("text"),
    )
    row_bytes = F.octet_length("text") + 32
    sorted_docs = sort_into_ranges(
        texts, ["place", "version"], row_bytes, settings.range_bytes
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        is_sentence_end = _sentence_end_mask(tokenizer.codec)
        documents = _tokenize_documents(batches, tokenizer.codec, settings.separator_id)
        for range_no, range_docs in groupby(
            documents, lambda document: document.range_no
        ):
            next_sequence_id = range_no << 32
            for block in _group_into_blocks(range_docs, settings.block_tokens):
                pieces = _pack_block(block, is_sentence_end, settings, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1] + 1
                yield pieces

    return map_batches(
        sorted_docs.select(RANGE, "doc_id", "text"), pack_partition, _PIECE_SCHEMA
    )


def padded_sequences(
    pieces: DataFrame, max_tokens: int = PackingSettings.max_tokens, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of `pack_sequences` into one fixed-length training row per sequence.

    `token_ids` holds `n_tokens` ids, right-padded to `max_tokens` with `pad_id`. `doc_ids` and
    `lengths` list the pieces in order, for masking attention between documents. A sequence
    longer than `max_tokens` fails the job rather than being truncated.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    padded = F.rpad(token_ids, len(pad_bytes) * max_tokens, F.lit(pad_bytes))
    length_error = F.raise_error(
        f"The pieces were packed into more than {max_tokens} tokens."
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.when(F.col("n_tokens") <= max_tokens, padded)
        .otherwise(length_error)
        .alias("token_ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the cuts spanning the ascending `positions` that minimise padding plus penalties.

    A window from j to i costs `max_tokens - (positions[i] - positions[j]) + penalties[i]`.
    Window lengths sum to the same total on every path, so it suffices to minimise a constant
    plus a penalty per window. The best start for a window is then a sliding-window minimum,
    which a monotonic queue gives in amortised constant time.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for end in range(1, len(positions)):
        min_start = positions[end] - max_tokens
        while positions[queue[0]] < min_start:
            queue.popleft()
        predecessors[end] = queue[0]
        cost = costs[end] = costs[queue[0]] + max_tokens + penalties[end]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(end)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[idx] for idx in reversed(path)]


def _sentence_end_mask(codec: Codec) -> np.ndarray:
    texts = (
        (text or b"").decode(errors="replace") for text in codec.token_texts.to_pylist()
    )
    return np.array([_SENTENCE_END.search(text) is not None for text in texts])


def _tokenize_documents(
    batches: Batches, codec: Codec, separator_id: int
) -> Iterator[_Document]:
    for batch in slice_by_bytes(batches, "text"):
        ids = codec.encode(batch["text"])
        terminated_ids = np.insert(ids.values, ids.offsets[1:], separator_id)
        ids_per_doc = np.split(terminated_ids, np.cumsum(ids.lengths + 1)[:-1])
        yield from map(
            _Document,
            batch[RANGE].to_pylist(),
            batch["doc_id"].to_pylist(),
            ids_per_doc,
        )


def _group_into_blocks(
    documents: Iterator[_Document], block_tokens: int
) -> Iterator[list[_Document]]:
    block, n_tokens = [], 0
    for document in documents:
        block.append(document)
        n_tokens += len(document.ids)
        if max(n_tokens, _TRUNCATION_STEP * len(block)) >= block_tokens:
            yield block
            block, n_tokens = [], 0
    if block:
        yield block


def _pack_block(
    block: list[_Document],
    is_sentence_end: np.ndarray,
    settings: PackingSettings,
    first_sequence_id: int,
) -> Columns:
    token_ids = np.concatenate([document.ids for document in block])
    doc_offsets = arrays.lengths_to_offsets([len(document.ids) for document in block])
    sentence_ends = np.flatnonzero(is_sentence_end.take(token_ids, mode="clip")) + 1
    positions, penalties = _candidate_cuts(doc_offsets, sentence_ends, settings)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), settings.max_tokens)
    )

    pieces = Ragged(token_ids, np.union1d(cuts, doc_offsets))
    starts = pieces.offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    return {
        "doc_id": pa.array([document.doc_id for document in block], pa.int64()).take(
            doc_idx
        ),
        "start": starts - doc_offsets[doc_idx],
        "length": pieces.lengths,
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": starts - cuts[sequence_idx],
        "token_ids": pieces.to_binary(),
    }


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions, at most `max_tokens` apart, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = settings.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(_TRUNCATION_STEP, settings.max_tokens)
    n_inner_cuts = (np.diff(boundaries) - 1) // step
    steps = arrays.concat_ranges(np.ones_like(n_inner_cuts), n_inner_cuts)
    penalties[np.repeat(boundaries[:-1], n_inner_cuts) + step * steps] = (
        settings.truncation_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
