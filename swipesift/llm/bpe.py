"""BPE encoding and decoding of whole documents. Both are narrow transformations with no shuffle.

Token ids are stored in `token_ids`, a binary column of little-endian unsigned 32-bit integers,
which is the format that training data loaders memory-map.
"""

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from swipesift.errors import ConfigurationError
from swipesift.llm.batches import Columns, with_computed_columns
from swipesift.llm.codec import TOKEN_ID_DTYPE, Codec
from swipesift.llm.tables import to_utf8_bytes, sanitize_text
from swipesift.operators.arrays import Ragged

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_codec_cache: dict[str, Codec] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, broadcast so that executors do not need a local copy of the file."""

    digest: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SharedTokenizer":
        """Read a local file; by default `word_bpe_49k.json` in the folder `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR.")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
        definition = spark.sparkContext.broadcast(content.decode())
        return cls(hashlib.sha256(content).hexdigest(), definition)

    @property
    def codec(self) -> Codec:
        """The tokenizer's codec, built once per worker process and cached."""
        if self.digest not in _codec_cache:
            _codec_cache[self.digest] = Codec(self.definition.value)
        return _codec_cache[self.digest]


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize `text`, adding or replacing the `token_ids` and `n_tokens` columns.

    The ids match the `tokenizers` library without added special tokens, truncation or padding.
    A special token that appears literally in the text is encoded as its own id. Null or empty
    text produces no ids. All rows are preserved, including duplicates, and only `text` is read.
    """
    tokenizer = SharedTokenizer.load(docs_df.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.codec.encode(texts)
        return {"token_ids": ids.to_binary(), "n_tokens": ids.lengths}

    return with_computed_columns(
        docs_df, [sanitize_text()], encode_batch, "token_ids binary, n_tokens long"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `token_ids`, adding or replacing the `decoded` column.

    Special tokens are preserved, and null decodes to an empty string.
    """
    tokenizer = SharedTokenizer.load(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(token_ids: pa.Array) -> Columns:
        return {
            "decoded": tokenizer.codec.decode(
                Ragged.from_binary(token_ids, TOKEN_ID_DTYPE)
            )
        }

    return with_computed_columns(
        encoded_df, [to_utf8_bytes("token_ids")], decode_batch, "decoded string"
    )
