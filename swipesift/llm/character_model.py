"""A character 5-gram language model trained on the words of a corpus.

Letters are encoded as 12-bit symbols, and all other characters map to `BOUNDARY_SYMBOL`. Each
n-gram is packed into one integer with its last symbol in the lowest bits. Its context never
extends into the previous word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.llm.batches import Batches, Columns, slice_by_bytes, map_batches
from swipesift.llm.tables import sanitize_text
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

ORDER = 5
BOUNDARY_SYMBOL = 1

_BITS_PER_SYMBOL = 12
_NGRAM_MASKS = [(1 << _BITS_PER_SYMBOL * length) - 1 for length in range(1, ORDER + 1)]
_BACKOFF_WEIGHT = 5.0


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32_bytes = (
        Ragged.from_binary(texts).values.tobytes().decode().encode("utf-32-le")
    )
    return Ragged(
        np.frombuffer(utf32_bytes, "<u4"),
        arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def to_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to symbols. Letters at or above code point 2048 may share a symbol."""
    is_letter = np.strings.isalpha(codes.astype("<u4").view("<U1"))
    symbols = np.where(codes < 2048, codes, 2048 + codes % 2048)
    return np.where(is_letter, symbols, BOUNDARY_SYMBOL).astype(np.int64)


def extended(
    contexts: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append each symbol to its context and return the resulting n-grams and next contexts."""
    ngrams = contexts << _BITS_PER_SYMBOL | symbols
    return ngrams, np.where(
        symbols == BOUNDARY_SYMBOL, BOUNDARY_SYMBOL, ngrams & _NGRAM_MASKS[-2]
    )


@dataclass(frozen=True)
class CharacterModel:
    """N-gram counts for every order up to `ORDER`. `counts` ends with a 0 for unseen n-grams."""

    ngrams: pd.Index
    counts: np.ndarray
    n_symbols: float

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "CharacterModel":
        """Count n-grams over each full lowercased `text`, keeping those seen more than once."""
        partial_counts_df = map_batches(
            docs_df.select(sanitize_text().alias("text")),
            _count_ngrams,
            "ngram long, n long",
        )
        suffixes = F.array_distinct(
            F.array(*(F.col("ngram").bitwiseAND(mask) for mask in _NGRAM_MASKS))
        )
        total = F.sum("n").alias("n")
        suffixes_df = (
            partial_counts_df.groupBy("ngram")
            .agg(total)
            .select(F.explode(suffixes).alias("ngram"), "n")
        )
        repeated_df = suffixes_df.groupBy("ngram").agg(total).where("n > 1")
        table = repeated_df.toArrow().sort_by("ngram")
        # The texts to restore are part of the training corpus. Leave-one-out counts prevent an
        # obfuscated word from inflating its own probability.
        return cls._of_counts(table["ngram"].to_numpy(), table["n"].to_numpy() - 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new Parquet table."""
        table = pa.table({"ngram": self.ngrams.to_numpy(), "n": self.counts[:-1]})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CharacterModel":
        """Read a model stored by `save`."""
        table = spark.read.parquet(path).toArrow()
        return cls._of_counts(table["ngram"].to_numpy(), table["n"].to_numpy())

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol.

        Probabilities are interpolated over all n-gram orders.
        """
        indices, ngrams = pd.factorize(ngrams)
        probs = (self._count_of(ngrams & _NGRAM_MASKS[0]) + 1) / (
            self.n_symbols + _NGRAM_MASKS[0]
        )
        for lower_order_mask, mask in zip(_NGRAM_MASKS, _NGRAM_MASKS[1:]):
            counts = self._count_of(ngrams & mask)
            context_counts = self._count_of((ngrams & mask) >> _BITS_PER_SYMBOL)
            interpolated = (counts + _BACKOFF_WEIGHT * probs) / (
                context_counts + _BACKOFF_WEIGHT
            )
            probs = np.where(ngrams > lower_order_mask, interpolated, probs)
        is_between_words = (
            ngrams == BOUNDARY_SYMBOL << _BITS_PER_SYMBOL | BOUNDARY_SYMBOL
        )
        return np.where(is_between_words, 0, -np.log(probs))[indices]

    @classmethod
    def _of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        return cls(
            pd.Index(ngrams),
            np.append(counts, 0),
            counts[ngrams <= _NGRAM_MASKS[0]].sum(),
        )

    def _count_of(self, ngrams: np.ndarray) -> np.ndarray:
        return self.counts[self.ngrams.get_indexer(ngrams)]


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Count the longest n-gram at each position, processing each distinct word once per slice."""
    for batch in slice_by_bytes(batches, "text"):
        words = pc.ascii_split_whitespace(pc.utf8_lower(batch["text"])).values
        distinct_words, frequencies = words.value_counts().flatten()
        codes = code_points(pc.binary_join_element_wise(distinct_words, "", " "))
        symbols = to_symbols(codes.values)
        contexts = np.full(len(symbols), BOUNDARY_SYMBOL)
        for _ in range(ORDER):
            ngrams, next_contexts = extended(contexts, symbols)
            contexts[1:] = next_contexts[:-1]
        indices, distinct_ngrams = pd.factorize(ngrams)
        counts = np.bincount(indices, np.repeat(frequencies.to_numpy(), codes.lengths))
        is_in_word = (
            distinct_ngrams != BOUNDARY_SYMBOL << _BITS_PER_SYMBOL | BOUNDARY_SYMBOL
        )
        yield {
            "ngram": distinct_ngrams[is_in_word],
            "n": counts[is_in_word].astype(np.int64),
        }
