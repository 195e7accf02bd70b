"""Weights under which a text and all its copies count about once, in built-in functions only.

Exact copies share a hash. Near copies are told by a sketch, the least hashes of a text's five-word
windows: a text has as many variants as there are texts that hold the median window of its sketch.
Windows are only counted, so no pairs are formed, however large a group is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.llm.tables import (
    let,
    text_hash,
    sanitize_text,
    unique_column_name,
    split_words,
)
from swipesift.operators.lookup import lookup_join
from swipesift.sources.workspace import materialize

_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 12


def with_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Add or replace `weight`: 1 over the rows with this `text`, and over the text's variants.

    Every row stays, and null is the empty text. Only the weights below 1 are joined back, so the
    texts are not shuffled while those can be broadcast.
    """
    key = unique_column_name(docs, "text_hash")
    keyed = docs.drop("weight").withColumn(key, text_hash())
    spread_by = (
        "doc_id" if "doc_id" in docs.columns else F.monotonically_increasing_id()
    )
    weighed = lookup_join(
        keyed, _compute_duplicate_weights(docs).toDF(key, "weight"), [key], spread_by
    )
    return weighed.withColumn("weight", F.coalesce("weight", F.lit(1.0))).drop(key)


def _compute_duplicate_weights(docs: DataFrame) -> DataFrame:
    hashes = F.array_distinct(let(split_words(sanitize_text()), _shingle_hashes))
    sketch = F.slice(F.sort_array(hashes), 1, _SKETCH_SHINGLES)
    sketched = docs.select(text_hash().alias("text_hash"), sketch.alias("sketch"))
    distinct = sketched.groupBy("text_hash", "sketch").agg(F.count("*").alias("n_rows"))
    middle = F.shiftright(F.size("sketch") - 1, 1).alias("middle")
    windows = materialize(distinct, "sketches").select(
        "text_hash", "n_rows", middle, F.explode_outer("sketch").alias("window")
    )
    counts = windows.groupBy("window").agg(F.count("window").alias("n_texts"))
    shared = materialize(counts.where("n_texts > 1"), "shared-windows")
    suspects = lookup_join(windows, shared, ["window"], "text_hash").where(
        "n_texts > 1 OR n_rows > 1"
    )
    descending = F.sort_array(F.collect_list("n_texts"), asc=False).alias("n_texts")
    per_text = suspects.groupBy("text_hash", "n_rows", "middle").agg(descending)
    n_variants = F.coalesce(F.get("n_texts", F.col("middle")), F.lit(1))
    weights = per_text.select(
        "text_hash", (1 / (F.col("n_rows") * n_variants)).alias("weight")
    )
    return materialize(weights.where("weight < 1"), "copy-weights")


def _shingle_hashes(words: Column) -> Column:
    """A text shorter than a window is one window, and a text without words has none."""

    def window_hash(word: Column, at: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(words, at + step) for step in range(1, _SHINGLE_WORDS))
        )

    firsts = F.slice(words, 1, F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1)))
    return F.transform(firsts, window_hash)
