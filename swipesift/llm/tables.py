"""Readers for the corpus tables in a data directory, and helpers shared by all operators."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.operators.lookup import get_broadcast_limit, lookup_join, total_bytes
from swipesift.sources import files
from swipesift.sources.workspace import materialize

MAX_ID = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Below this many bytes per core, Spark splits a file into fewer partitions than there are cores.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"Input {path} does not exist.")
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning small inputs so expensive per-row work uses all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_stats = files.fingerprint(spark, f"{data_dir}/documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        file_stats["files"] < cores and file_stats["bytes"] < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores) if is_small else docs


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read the JSON metadata of a saved model or index, written last as its commit marker."""
    if not files.exists(spark, path):
        raise InputError(f"Nothing finished is saved there: {path} does not exist.")
    return files.read_json(spark, path)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_hash() -> Column:
    """Return a 64-bit hash of `text` for identifying exact duplicates."""
    return F.xxhash64(to_utf8_bytes())


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), body)[0]


def document_order() -> tuple[Column, Column]:
    """Return the keys that sort and identify documents: the id (nulls last), then the text hash.

    Rows that match on both are duplicates of the same document.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)), text_hash()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most `max_rows` distinct labelled texts, sampled by hash.

    Labels other than 0 and 1 are ignored; an id with both counts as 1. Identical texts are
    deduplicated to one row with their minimum id and the majority label across their ids, or 1 in
    a tie. Only the sampled texts are shuffled.
    """
    hashed = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    sampled_labels = (
        _aggregate_labels_by_text(hashed, labels, label_col)
        .orderBy("text_hash")
        .limit(max_rows)
    )
    sample = hashed.join(F.broadcast(sampled_labels), ["doc_id", "text_hash"]).drop(
        "text_hash"
    )
    return materialize(sample.distinct(), "labelled-sample")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Like `labelled_sample`, but return all labelled texts and preserve fully duplicate rows.

    The texts are not shuffled if their labels can be broadcast, and are shuffled once otherwise.
    """
    hashed = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    join_key = F.xxhash64("doc_id", "text_hash").alias("key")
    lookup = materialize(
        _aggregate_labels_by_text(hashed, labels, label_col).select(join_key, "label"),
        "labels",
    )
    n_bytes = lookup.agg(total_bytes(lookup)).first()[0]
    keyed = hashed.select("doc_id", "text", join_key)
    joined = lookup_join(
        keyed, lookup, ["key"], F.monotonically_increasing_id(), n_bytes
    )
    texts = joined.where(F.isnotnull("label")).drop("key")
    is_shuffled = n_bytes > get_broadcast_limit(docs.sparkSession)
    return materialize(texts, "labelled-texts") if is_shuffled else texts


def _aggregate_labels_by_text(
    hashed: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    valid_labels = labels.where(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    labelled = hashed.drop("text").distinct().join(labels_by_id, "doc_id")
    return labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"),
        (F.avg("label") >= 0.5).cast("int").alias("label"),
    )
