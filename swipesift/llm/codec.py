"""Vectorized byte-pair encoding of text batches using forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a
token boundary between them. The fragments between these boundaries are encoded independently as
one batch, and their ids are concatenated.
"""

import heapq
import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from swipesift.errors import InputError
from swipesift.llm.pretokens import BYTE_OF_CHARACTER, PreTokenizer, token_to_bytes
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

TOKEN_ID_DTYPE = np.dtype("<u4")

# The vectorized loop applies one merge per fragment per iteration. Longer fragments would stall
# the batch, so they are merged separately.
_MAX_SHORT_FRAGMENT_LENGTH = 40
_GAP = -1


class Codec:
    """A byte-level BPE tokenizer built from a `tokenizers` library JSON definition."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        vocabulary = model["vocab"]
        self._pretokenizer = PreTokenizer(definition)
        special_ids = np.array([token["id"] for token in added_tokens], TOKEN_ID_DTYPE)
        self._specials = Ragged(special_ids, np.arange(len(added_tokens) + 1))

        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code) for code in sorted(BYTE_OF_CHARACTER, key=BYTE_OF_CHARACTER.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )

        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # Every adjacent byte pair in a token spans the left/right boundary of some merge rule.
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[tuple(token_to_bytes(left[-1] + right[0]))] = True

        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_bytes = {
            token_id: token_to_bytes(token.removesuffix(word_suffix))
            for token_id, token in id_to_token.items()
        }
        for token in added_tokens:
            id_to_token[token["id"]], id_to_bytes[token["id"]] = (
                token["content"],
                token["content"].encode(),
            )
        ids = range(max(id_to_token) + 1)
        self.token_texts = pa.array(map(id_to_bytes.get, ids), pa.binary())
        self._token_names = (
            None if definition["decoder"] else pa.array(map(id_to_token.get, ids))
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts as token ids, processing each distinct word and pre-token only once."""
        chunks, chunk_offsets = self._pretokenizer.chunks(texts)
        chunks = chunks.dictionary_encode()
        pretokens, pretoken_offsets = self._pretokenizer.split(chunks.dictionary)
        special_pretokens = self._pretokenizer.special_pretokens
        pretokens = pa.concat_arrays([special_pretokens, pretokens]).dictionary_encode()
        regular_pretokens = Ragged.from_binary(
            pretokens.dictionary[len(special_pretokens) :]
        )
        ids = self._specials.followed_by(self._encode_pretokens(regular_pretokens))
        ids = ids.take(pretokens.indices.to_numpy()[len(special_pretokens) :]).joined(
            pretoken_offsets
        )
        return ids.take(chunks.indices.to_numpy()).joined(chunk_offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each sequence of token ids to text, skipping unknown ids.

        If the definition has no decoder, return the raw token strings joined by spaces.
        """
        is_token = np.append(
            self.token_texts.is_valid().to_numpy(zero_copy_only=False), False
        )
        is_known = is_token.take(ids.values, mode="clip")
        known_ids = ids.values[is_known]
        offsets = arrays.lengths_to_offsets(is_known)[ids.offsets]
        offsets = offsets.astype(np.int32)
        if self._token_names is not None:
            tokens = pa.ListArray.from_arrays(
                offsets, self._token_names.take(known_ids)
            )
            return pc.binary_join(tokens, " ")
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.token_texts.take(known_ids)
        )
        byte_strings = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    def _encode_pretokens(self, pretokens: Ragged) -> Ragged:
        byte_values = pretokens.values
        last_positions = pretokens.offsets[1:] - 1
        symbols = self._inner_ids[byte_values]
        symbols[last_positions] = self._final_ids[byte_values[last_positions]]
        is_boundary = np.ones(len(byte_values), bool)
        is_boundary[1:] = ~self.joinable[byte_values[:-1], byte_values[1:]]
        is_boundary[pretokens.offsets[:-1]] = True

        # Pad both sides of each fragment with `_GAP` to prevent merges across fragments.
        positions = np.arange(len(byte_values)) + np.cumsum(is_boundary)
        starts, lengths = arrays.find_runs(is_boundary)
        padded = np.full(len(byte_values) + len(starts) + 1, _GAP)
        padded[positions] = symbols
        self._merge_fragments(padded, positions[starts], lengths)
        symbols = padded[positions]
        is_token = symbols != _GAP
        offsets = arrays.lengths_to_offsets(is_token)[pretokens.offsets]
        return Ragged(symbols[is_token].astype(TOKEN_ID_DTYPE), offsets)

    def _merge_fragments(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place.

        Each iteration merges the lowest-rank pair in every fragment, taking the leftmost on ties.
        """
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        no_merge = len(self._merged) << 32

        def get_candidates(left: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols[left] << 32 | symbols[next_pos[left]]
            )
            return np.where(ranks < 0, no_merge, ranks << 32 | left)

        candidates = get_candidates(positions[:-1])
        is_long = lengths > _MAX_SHORT_FRAGMENT_LENGTH
        for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
            symbols[start:stop] = self._merge_long(symbols[start:stop].tolist())
            candidates[start:stop] = no_merge
        while len(starts):
            # A fully merged fragment has no candidates, so it can be scanned with the previous one.
            best = np.minimum.reduceat(candidates, starts)
            starts = starts[best < no_merge]
            best = best[best < no_merge]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = (
                self._merged[best >> 32],
                _GAP,
                no_merge,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left]])
            candidates[changed] = get_candidates(changed)

    def _merge_long(self, fragment: list[int]) -> list[int]:
        """Apply BPE merges to a single fragment in O(n log n) using a heap of candidate pairs."""
        symbols = [_GAP, *fragment, _GAP]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for left, right in pairwise(range(len(symbols))):
            push_candidate(left, right)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self._merged[rank]), _GAP
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols[1:-1]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
        or (definition["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise InputError("Only plain byte-level BPE tokenizers are supported.")
