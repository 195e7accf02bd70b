"""Text normalization and pre-tokenization. BPE merges never cross pre-token boundaries."""

import json
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from swipesift.operators import arrays

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_OF_CHARACTER = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=256)
)

# This byte never occurs in UTF-8, so it distinguishes a special token from identical regular text.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Configuration of a tokenizer that lowercases text and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PRETOKEN_OR_LINE_END = regex.compile(_WORD_PATTERN + r"|\n")

# Up to U+024F, all Unicode versions agree on character classes and case, and text is always NFC.
_NON_LATIN_PATTERN = r"[^\x{0000}-\x{024F}]"


def token_to_bytes(token: str) -> bytes:
    """Decode a token from the byte-level alphabet to raw bytes."""
    return token.translate(BYTE_OF_CHARACTER).encode("latin-1")


class PreTokenizer:
    """Applies the steps of a tokenizer definition that run before the BPE merges."""

    def __init__(self, definition: dict[str, Any]) -> None:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        normalizers = (definition["normalizer"] or {}).get("normalizers")
        splitters = definition["pre_tokenizer"].get("pretokenizers")
        self._by_words = (normalizers, splitters) == (
            _WORD_NORMALIZERS,
            _WORD_SPLITTERS,
        )
        self._specials = [token["content"] for token in definition["added_tokens"]]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @property
    def special_pretokens(self) -> pa.Array:
        """The marker-prefixed pre-token for each special token."""
        return pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in self._specials],
            pa.binary(),
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return chunks that can be encoded independently, and each text's offset into them."""
        if not self._by_words:
            return texts, np.arange(len(texts) + 1)
        words = pc.ascii_split_whitespace(texts)
        return words.values, words.offsets.to_numpy()

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all chunks as bytes, and each chunk's offset into them."""
        is_plain = self._is_plain(chunks)
        plain_pretokens, plain_counts = self._split_plain(chunks.filter(is_plain))
        fallback_splits = [
            self._split_any(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        if not fallback_splits:
            return plain_pretokens, arrays.lengths_to_offsets(plain_counts)
        counts = np.concatenate(
            [plain_counts, [len(pieces) for pieces in fallback_splits]]
        )
        pretokens = pa.concat_arrays(
            [plain_pretokens, pa.array(fallback_splits, pa.list_(pa.binary())).values]
        )
        positions = np.argsort(np.argsort(~is_plain, kind="stable"))
        order = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[positions], counts[positions]
        )
        return pretokens.take(order), arrays.lengths_to_offsets(counts[positions])

    def _is_plain(self, chunks: pa.Array) -> np.ndarray:
        if not self._by_words:
            return np.zeros(len(chunks), bool)
        needs_fallback = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        return ~needs_fallback.to_numpy(zero_copy_only=False)

    @staticmethod
    def _split_plain(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split Latin-script words in a single regex pass and count the pre-tokens per word."""
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            _PRETOKEN_OR_LINE_END.findall(lines, concurrent=False), pa.string()
        )
        is_line_end = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        counts = np.diff(np.flatnonzero(is_line_end), prepend=-1) - 1
        return matches.filter(~is_line_end).cast(pa.binary()), counts

    def _split_any(self, chunk: str) -> list[bytes]:
        pretokens = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                pretokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces = self._splitter.pre_tokenize_str(normalized)
                pretokens += [token_to_bytes(piece) for piece, _ in pieces if piece]
        return pretokens
