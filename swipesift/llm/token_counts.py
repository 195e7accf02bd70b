"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of whole pre-tokens, and whose nodes
store character and token counts. An edit locates its leaves by descending the character counts.
Only those leaves are re-encoded, and only their ancestors are updated.
"""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.llm.batches import Columns, with_computed_columns
from swipesift.llm.bpe import SharedTokenizer
from swipesift.llm.codec import Codec
from swipesift.llm.tables import sanitize_text

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# A leaf ends at the first whitespace after a word once it has at least 48 characters. No pre-token
# crosses such a boundary, so a leaf has the same tokens in isolation as in its document.
_LEAF_PATTERN = re.compile(r".{1,48}.*?(?:(?<=\S)(?=[ \t\r\n])|\Z)", re.DOTALL)

# An edited leaf is split once its text would form more than this many leaves.
_MAX_GROWTH_FACTOR = 4

_CHARS, _TOKENS = 0, 1
_SUM_DTYPE = np.dtype("<i4")


class TokenTree:
    """Segment tree of (characters, tokens) in heap order: root at 1, leaves in the second half."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from per-leaf (characters, tokens) counts."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _SUM_DTYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialise a value of the `token_tree` column."""
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 2).copy())

    @property
    def n_chars(self) -> int:
        """The character count of the document."""
        return self.nodes.item(1, _CHARS)

    @property
    def n_tokens(self) -> int:
        """The token count of the document."""
        return self.nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> int:
        """Return the node index of the leaf containing `position`, clamped to the document."""
        position = max(0, min(position, self.n_chars - 1))
        node = 1
        while 2 * node < len(self.nodes):
            node *= 2
            if position >= (left_chars := self.nodes.item(node, _CHARS)):
                position, node = position - left_chars, node + 1
        return node

    def span_of(self, leaf: int) -> slice:
        """Return the character range covered by a leaf."""
        start = sum(
            self.nodes.item(node - 1, _CHARS) for node in _path(leaf)[:-1] if node % 2
        )
        return slice(start, start + self.nodes.item(leaf, _CHARS))

    def assign(self, leaf: int, counts: Sequence[int]) -> None:
        """Set a leaf's (characters, tokens) counts and update its ancestors."""
        self.nodes[_path(leaf)] += np.subtract(
            counts, self.nodes[leaf], dtype=_SUM_DTYPE
        )

    def with_split_leaves(self, splits: dict[int, np.ndarray]) -> "TokenTree":
        """Return a rebalanced tree with each leaf in `splits` replaced by its new leaves."""
        leaves, start = [], len(self.nodes) // 2
        for leaf in sorted(splits):
            leaves += [self.nodes[start:leaf], splits[leaf]]
            start = leaf + 1
        all_leaves = np.concatenate([*leaves, self.nodes[start:]])
        return TokenTree.of_leaves(all_leaves[all_leaves[:, _CHARS] > 0])


class _EditBuffer:
    """A document being edited. `stale` tracks the leaves whose tokens need recounting."""

    def __init__(self, text: str, tree: TokenTree) -> None:
        if tree.n_chars != len(text):
            raise InputError(
                "A token tree does not belong to its text; index the documents again."
            )
        self.text = text
        self.tree = tree
        self.stale = set()

    def edit(self, start: int, length: int, replacement: str) -> None:
        start = max(0, min(start, len(self.text)))
        end = min(start + max(0, length), len(self.text))
        # Include one unedited character on each side so the region's boundaries stay valid.
        first = self.tree.leaf_at(start - 1)
        last = self.tree.leaf_at(end)
        n_chars = int(self.tree.nodes[first : last + 1, _CHARS].sum())
        for leaf in range(first + 1, last + 1):
            self.tree.assign(leaf, (0, 0))
        self.tree.assign(first, (n_chars + len(replacement) - (end - start), 0))
        self.stale.add(first)
        self.text = self.text[:start] + replacement + self.text[end:]

    def stale_regions(self) -> list[str]:
        return [self.text[self.tree.span_of(leaf)] for leaf in sorted(self.stale)]

    def settle(self, new_counts: Sequence[np.ndarray]) -> None:
        oversized = {}
        for leaf, counts in zip(sorted(self.stale), new_counts, strict=True):
            self.tree.assign(leaf, counts.sum(axis=0))
            if len(counts) > _MAX_GROWTH_FACTOR:
                oversized[leaf] = counts
        if oversized:
            self.tree = self.tree.with_split_leaves(oversized)
        self.stale = set()


def index_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `n_tokens` and `token_tree`, the index to store for later edits.

    Null or empty text has 0 tokens. All rows are preserved, including duplicates, and only `text`
    is read.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def build_trees(texts: pa.Array) -> Columns:
        leaf_counts = _count_leaf_tokens(texts.to_pylist(), tokenizer.codec)
        return _serialize_trees([TokenTree.of_leaves(counts) for counts in leaf_counts])

    return with_computed_columns(
        docs, [sanitize_text()], build_trees, "n_tokens long, token_tree binary"
    )


def apply_edits(
    indexed: DataFrame, edits: Column | str = "edits", tokenizer_path: str | None = None
) -> DataFrame:
    """Edit each row's `text` and update its `n_tokens` and `token_tree`, without a shuffle.

    `edits` is a column of type `EDITS_SCHEMA`. Edits apply in order: each replaces `length` code
    points at the zero-based offset `start` in the result of the previous edits. Out-of-bounds
    ranges are clamped. A null list, edit or start is a no-op; a null length is 0, and a null
    replacement or text is empty. A row whose tree is null is indexed first.

    Also adds or replaces `n_tokens_before` and `n_recounted_chars` (characters re-encoded).
    """
    tokenizer = SharedTokenizer.load(indexed.sparkSession, tokenizer_path)

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> Columns:
        codec = tokenizer.codec
        new_trees = map(
            TokenTree.of_leaves,
            _count_leaf_tokens(texts.filter(trees.is_null()).tolist(), codec),
        )
        buffers = [
            _EditBuffer(
                text, next(new_trees) if tree is None else TokenTree.from_bytes(tree)
            )
            for text, tree in zip(texts.to_pylist(), trees.to_pylist())
        ]
        n_tokens_before = [buffer.tree.n_tokens for buffer in buffers]
        for buffer, edit_list in zip(buffers, edit_lists.to_pylist()):
            for edit in edit_list or ():
                if edit and edit["start"] is not None:
                    buffer.edit(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
        stale_regions = [buffer.stale_regions() for buffer in buffers]
        new_counts = iter(
            _count_leaf_tokens(list(chain.from_iterable(stale_regions)), codec)
        )
        for buffer, regions in zip(buffers, stale_regions):
            buffer.settle([next(new_counts) for _ in regions])
        return {
            "text": [buffer.text for buffer in buffers],
            "n_tokens_before": n_tokens_before,
            "n_recounted_chars": [sum(map(len, regions)) for regions in stale_regions],
            **_serialize_trees([buffer.tree for buffer in buffers]),
        }

    edits = F.col(edits) if isinstance(edits, str) else edits
    inputs = [
        sanitize_text(),
        F.col("token_tree").cast("binary"),
        edits.cast(EDITS_SCHEMA),
    ]
    schema = (
        "text string, n_tokens long, token_tree binary, n_tokens_before long, "
        "n_recounted_chars long"
    )
    return with_computed_columns(indexed, inputs, edit_batch, schema)


def _count_leaf_tokens(texts: list[str], codec: Codec) -> list[np.ndarray]:
    """Split each text into leaves and return their (characters, tokens) counts."""
    if not texts:
        return []
    leaves = pa.array(
        [_LEAF_PATTERN.findall(text) for text in texts], pa.list_(pa.string())
    )
    counts = np.column_stack(
        [pc.utf8_length(leaves.values), codec.encode(leaves.values).lengths]
    )
    return np.split(counts, leaves.offsets.to_numpy()[1:-1])


def _serialize_trees(trees: list[TokenTree]) -> Columns:
    return {
        "n_tokens": [tree.n_tokens for tree in trees],
        "token_tree": [tree.nodes.tobytes() for tree in trees],
    }


def _path(node: int) -> list[int]:
    """Return the indices of a node and all its ancestors, ending at the root."""
    return [node >> step for step in range(node.bit_length())]
