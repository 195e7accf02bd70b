"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Finding the groups reads the text once and never shuffles it. Exact duplicates share a fingerprint,
so any number of them collapse into a single point before the join.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swipesift.llm.batches import Columns, with_computed_columns
from swipesift.llm.popcount_grid import GridJoin
from swipesift.llm.tables import to_utf8_bytes, document_order, unique_column_name
from swipesift.operators.components import connected_components
from swipesift.operators.lookup import lookup_join
from swipesift.sources.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42

# Must be below 2**16 so that per-bit counts fit in uint16, which is faster to sum.
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Text shorter than a shingle is
    treated as a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, join: GridJoin = GridJoin()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row, including duplicate rows.

    `component_id` is the smallest doc_id in the connected component, and is null only if all of its
    IDs are null. Null and empty texts have fingerprint 0, which is matched like any other. Other
    input columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _cluster_fingerprints(fingerprints, join)
    first_docs = materialize(
        _get_first_doc_per_group(components).select("component", "doc_id"), "firsts"
    )
    labeled_nodes = lookup_join(
        components.select("node", "component"), first_docs, ["component"], "node"
    )
    component_ids = materialize(
        labeled_nodes.selectExpr("node AS fingerprint", "doc_id AS component_id"),
        "groups",
    )
    grouped = lookup_join(fingerprints, component_ids, ["fingerprint"], "place")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, join: GridJoin = GridJoin()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all its columns.

    Null IDs sort last, and ties are broken by a hash of the text. If rows tie on both, an
    arbitrary one is kept.
    """
    join_keys = [unique_column_name(docs, "place"), unique_column_name(docs, "version")]
    count_col = unique_column_name(docs, "n_rows")
    first_docs = _get_first_doc_per_group(
        _cluster_fingerprints(_compute_fingerprints(docs, shingle_words), join)
    )
    retained_keys = materialize(
        first_docs.select("place", "version", "n_rows").toDF(*join_keys, count_col),
        "kept",
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_order())))
    matched = lookup_join(keyed_docs, retained_keys, join_keys, F.struct(*join_keys))
    deduplicated = matched.where(F.col(count_col) > 1).dropDuplicates(join_keys)
    return (
        matched.where(F.col(count_col) == 1)
        .union(deduplicated)
        .drop(*join_keys, count_col)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    sort_key, text_hash = document_order()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    fingerprints = with_computed_columns(
        texts, [to_utf8_bytes()], fingerprint_batch, "fingerprint long"
    )
    keyed_fingerprints = fingerprints.withColumns(
        {"place": sort_key, "version": text_hash}
    )
    return materialize(keyed_fingerprints.drop("text"), "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, join: GridJoin) -> DataFrame:
    """Return each distinct fingerprint as `node`, with its `first` document and its `component`."""
    doc_counts = fingerprints.groupBy(fingerprints.columns).agg(
        F.count("*").alias("n_rows")
    )
    first_doc = F.min(F.struct("place", "version", "doc_id", "n_rows")).alias("first")
    nodes = materialize(
        doc_counts.groupBy(F.col("fingerprint").alias("node")).agg(first_doc), "nodes"
    )
    edges = join.spanning_links(nodes.select(F.col("node").alias("fingerprint")))
    return connected_components(nodes, edges)


def _get_first_doc_per_group(components: DataFrame) -> DataFrame:
    first_docs = components.groupBy("component").agg(F.min("first").alias("first"))
    return first_docs.select("component", "first.*")
