"""Reverse leetspeak, letter spacing and repetition by Viterbi decoding of a noisy channel model.

Each input character is kept, replaced by a letter it resembles, or deleted if it is a repeat or a
separator. The best path through this lattice minimises channel cost plus surprisal under the
character model. Decoding is vectorised across all lattices in a slice, and each distinct word is
decoded once.
"""

from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swipesift.llm.batches import Columns, with_computed_columns
from swipesift.llm.character_model import (
    BOUNDARY_SYMBOL,
    CharacterModel,
    code_points,
    extended,
    to_symbols,
)
from swipesift.llm.tables import sanitize_text
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

# Characters substituted for letters: digits, symbols, and Cyrillic look-alikes.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}

# Map Unicode full-width and mathematical letters to their plain equivalents.
_STYLED_CHARS = map(chr, [*range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D6A4)])
STYLED_LETTERS = {
    char: normalize("NFKC", char).lower() for char in _STYLED_CHARS if char.isalpha()
}

# Characters inserted between letters to break up a word; the last three are invisible.
SEPARATORS = " *-./_~\u00ad\u200b\u200d"

# Channel costs, in nats.
_SUBSTITUTION_COST = 3.0
_PUNCTUATION_COST = 4.0
_TRAILING_PUNCTUATION_COST = 1.0
_SEPARATOR_COST = 1.0
_ELONGATION_COST = 0.5
_DOUBLING_COST = 9.0

# Longer runs without whitespace are decoded in consecutive chunks of this length.
_LATTICE_CHARS = 128
_NO_OUTPUT = -1
_SINGLE_CHARACTER_PATTERN = r"""^["'(]?.[.,;:!?"')]*$"""


def _build_code_point_table(entries: dict[str, str]) -> np.ndarray:
    """Build a lookup table indexed by code point. Unmapped rows, including the last, are zero."""
    table = np.zeros(
        (max(map(ord, entries)) + 2, max(map(len, entries.values()))), np.int32
    )
    for char, values in entries.items():
        table[ord(char), : len(values)] = list(map(ord, values))
    return table


_SUBSTITUTION_TABLE = _build_code_point_table(HOMOGLYPHS | STYLED_LETTERS)


class RestoredTexts(NamedTuple):
    """Dictionary-encoded restored texts: each text is a list of indices into `words`."""

    words: pa.Array
    texts: Ragged

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        offsets = self.texts.offsets.astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            offsets, self.words.take(self.texts.values)
        )
        return pc.ascii_trim_whitespace(pc.binary_join(word_lists, " "))


def restore_texts(texts: pa.Array, model: CharacterModel) -> RestoredTexts:
    """Return the most likely original of each text, in lowercase."""
    spans, offsets = _split_word_spans(pc.utf8_lower(texts))
    spans = spans.dictionary_encode()
    decoded = _decode(code_points(spans.dictionary), model)
    utf8_bytes = decoded.values.astype("<u4").tobytes().decode("utf-32-le").encode()
    n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], decoded.values, "right")
    words = Ragged(
        np.frombuffer(utf8_bytes, np.uint8),
        arrays.lengths_to_offsets(n_bytes)[decoded.offsets],
    )
    return RestoredTexts(
        words.to_binary().cast(pa.string()), Ragged(spans.indices.to_numpy(), offsets)
    )


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace `restored_text`: lowercase, single-spaced, and empty for null input."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore_batch(texts: pa.Array) -> Columns:
        return {"restored_text": restore_texts(texts, broadcast_model.value).joined()}

    return with_computed_columns(
        docs, [sanitize_text()], restore_batch, "restored_text string"
    )


def _split_word_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, merging runs of three or more single characters into one span."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_first = np.zeros(len(words), bool)
    is_first[offsets[:-1]] = True
    is_single_char = pc.utf8_length(words).to_numpy() <= 4
    short_words = words.filter(is_single_char).dictionary_encode()
    is_single_char[is_single_char] = pc.match_substring_regex(
        short_words.dictionary, _SINGLE_CHARACTER_PATTERN
    ).take(short_words.indices)
    is_run_start = arrays.mark_run_starts(is_single_char) | is_first
    _, lengths = arrays.find_runs(is_run_start)
    is_span_start = is_run_start | ~is_single_char | np.repeat(lengths < 3, lengths)
    span_offsets = np.append(np.flatnonzero(is_span_start), len(words)).astype(np.int32)
    spans = pc.binary_join(pa.ListArray.from_arrays(span_offsets, words), " ")
    return spans, arrays.lengths_to_offsets(is_span_start)[offsets]


def _decode(spans: Ragged, model: CharacterModel) -> Ragged:
    codes = spans.values.astype(np.int32)
    span_idx = spans.owners
    is_letter = to_symbols(codes) != BOUNDARY_SYMBOL
    n_letters = arrays.lengths_to_offsets(is_letter)
    has_letter = (np.diff(n_letters[spans.offsets]) > 0)[span_idx]
    is_trailing = n_letters[:-1] == n_letters[spans.offsets[1:]][span_idx]
    substitutes = _SUBSTITUTION_TABLE.take(codes, axis=0, mode="clip")

    is_span_start = arrays.mark_run_starts(span_idx)
    is_interior = ~is_span_start & ~np.roll(is_span_start, -1)
    is_separator = is_interior & np.isin(codes, list(map(ord, SEPARATORS)))
    is_run_start = arrays.mark_run_starts(span_idx[~is_separator], codes[~is_separator])
    _, lengths = arrays.find_runs(is_run_start)
    repetition_costs = np.repeat(
        np.where(lengths > 2, _ELONGATION_COST, _DOUBLING_COST), lengths
    )
    deletion_costs = np.full(len(codes), _SEPARATOR_COST)
    deletion_costs[~is_separator] = np.where(is_run_start, np.inf, repetition_costs)
    # Symbols after the last letter are punctuation, unless they are spaced out like the letters.
    deletion_costs[is_trailing & (codes != ord(" "))] = np.inf

    n_chunks = -(-spans.lengths // _LATTICE_CHARS)
    chunk_offsets = _LATTICE_CHARS * arrays.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    starts = np.repeat(spans.offsets[:-1], n_chunks) + chunk_offsets
    lengths = np.diff(starts, append=len(codes))
    is_ambiguous = has_letter & ((substitutes[:, 0] > 0) | np.isfinite(deletion_costs))
    needs_decoding = np.logical_or.reduceat(is_ambiguous, starts)
    idx = arrays.concat_ranges(starts[needs_decoding], lengths[needs_decoding])

    punctuation_costs = np.where(
        is_trailing[idx], _TRAILING_PUNCTUATION_COST, _PUNCTUATION_COST
    )
    copy_costs = np.where(
        is_letter[idx] | (codes[idx] == ord(" ")), 0, punctuation_costs
    )
    outputs = np.column_stack(
        [codes[idx], np.full(len(idx), _NO_OUTPUT, np.int32), substitutes[idx]]
    )
    substitution_costs = np.where(substitutes[idx] > 0, _SUBSTITUTION_COST, np.inf)
    costs = np.column_stack([copy_costs, deletion_costs[idx], substitution_costs])
    codes[idx] = viterbi_decode(
        outputs, costs, arrays.lengths_to_offsets(lengths[needs_decoding]), model
    )
    is_emitted = codes != _NO_OUTPUT
    return Ragged(
        codes[is_emitted], arrays.lengths_to_offsets(is_emitted)[spans.offsets]
    )


def viterbi_decode(
    outputs: np.ndarray, costs: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the output at each position along the minimum-cost path of each lattice.

    Each row of `outputs` and `costs` lists the arcs at one position; an output is a code point, or
    -1 for a deletion. A state is a (lattice, model context) pair and keeps only its best path.
    """
    symbols = to_symbols(np.maximum(outputs, 0))
    lattice = np.arange(len(offsets) - 1)
    context, cost, node = (
        np.full(len(lattice), BOUNDARY_SYMBOL),
        np.zeros(len(lattice)),
        lattice,
    )
    trellis = []
    while len(lattice):
        positions = offsets[lattice] + len(trellis)
        state, arc = np.nonzero(np.isfinite(costs[positions]))
        position, lattice, parent = positions[state], lattice[state], node[state]
        is_emitted = outputs[position, arc] != _NO_OUTPUT
        ngrams, next_context = extended(context[state], symbols[position, arc])
        context = np.where(is_emitted, next_context, context[state])
        cost = cost[state] + costs[position, arc] + is_emitted * model.surprise(ngrams)

        # Append a word boundary at the end of a lattice, collapsing it to a single final state.
        is_last = position + 1 == offsets[lattice + 1]
        ngrams, context[is_last] = extended(context[is_last], np.int64(BOUNDARY_SYMBOL))
        cost[is_last] += model.surprise(ngrams)

        state_ids, _ = pd.factorize(lattice * len(context) + pd.factorize(context)[0])
        min_costs = np.full(state_ids.max() + 1, np.inf)
        np.minimum.at(min_costs, state_ids, cost)
        best = np.flatnonzero(cost == min_costs[state_ids])
        best = best[np.unique(state_ids[best], return_index=True)[1]]
        trellis.append((position[best], arc[best], parent[best], is_last[best]))
        node = np.flatnonzero(~is_last[best])
        lattice, context, cost = (
            values[best[node]] for values in (lattice, context, cost)
        )

    decoded = np.empty(len(outputs), outputs.dtype)
    path_nodes = np.empty(0, np.int64)
    for position, arc, parent, is_last in reversed(trellis):
        path_nodes = np.append(path_nodes, np.flatnonzero(is_last))
        decoded[position[path_nodes]] = outputs[position[path_nodes], arc[path_nodes]]
        path_nodes = parent[path_nodes]
    return decoded
