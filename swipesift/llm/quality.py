"""Quality filtering by heuristics and a trusted-to-raw likelihood ratio, using only Spark built-ins.

Both corpora are modeled as multinomials over hashed n-grams, as in Xie et al., "Data
selection for language models via importance resampling" (2023). A document's score is its mean
log-likelihood ratio per n-gram, which is compared with a fixed threshold. Duplicates share one
weight in the counts; otherwise a large duplicate cluster would lower its own ratio. The ratios are
embedded in the query plan as a literal, so scoring requires no shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesift.llm.copies import with_duplicate_weights
from swipesift.llm.tables import (
    WORD_PATTERN,
    let,
    read_metadata,
    sanitize_text,
    unique_column_name,
    split_words,
)
from swipesift.sources import files

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)

# Log ratios are integer thousandths of a nat, so document sums are exact and machine-independent.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the heuristic rules and the log ratio, plus model size and smoothing."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4
    bucket_bits: int = 15
    pseudo_count: float = 10.0


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios of trusted to raw text, one per n-gram hash bucket."""

    settings: QualitySettings
    log_ratios: list[int]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Fit on the n-gram counts of `text` in both tables. If either has none, all ratios are 0.

        Within each table, exact duplicates count once and near-duplicates share a weight of about 1.
        """

        def extract_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
            return _explode_ngrams(with_duplicate_weights(docs)).withColumn(
                "is_trusted", F.lit(is_trusted)
            )

        counts = (
            extract_ngrams(raw, False)
            .union(extract_ngrams(trusted, True))
            .groupBy(_bucket_index(F.col("hash"), settings).alias("bucket"))
            .agg(
                F.sum(
                    F.when(F.col("is_trusted"), F.col("weight")).otherwise(0.0)
                ).alias("trusted"),
                F.sum(
                    F.when(~F.col("is_trusted"), F.col("weight")).otherwise(0.0)
                ).alias("raw"),
            )
        )
        # Only one row per bucket remains. Scale both sides to the smaller corpus before smoothing,
        # so that n-grams missing from a corpus only because it is small get a log ratio near 0.
        totals = {
            name: F.sum(name).over(Window.partitionBy()) for name in ("trusted", "raw")
        }
        log_trusted, log_raw = (
            F.log(
                F.try_divide(name, total) * F.least(*totals.values())
                + settings.pseudo_count
            )
            for name, total in totals.items()
        )
        scaled_ratio = F.coalesce(
            F.round((log_trusted - log_raw) * _UNITS_PER_NAT).cast("int"), F.lit(0)
        )
        ratios = dict(counts.select("bucket", scaled_ratio).collect())
        return cls(
            settings,
            [ratios.get(bucket, 0) for bucket in range(1 << settings.bucket_bits)],
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and filter flags for `text`, replacing columns of the same names.

        Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines`
        the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered
        by repeated trigrams. `base_failed` flags documents that are too short or too repetitive.
        A document is `kept` unless it fails those rules or its `log_ratio` is below the threshold.

        Null or empty text gets 0 for every metric and is not `kept`. All input rows are returned,
        including duplicates.
        """
        text, settings = sanitize_text(), self.settings
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<int>")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

        def mean_log_ratio(hashes: Column) -> Column:
            zero = F.lit(0).cast("long")
            total = F.aggregate(
                hashes, zero, lambda acc, h: acc + ratios[_bucket_index(h, settings)]
            )
            return total / F.greatest(F.size(hashes), F.lit(1)) / _UNITS_PER_NAT

        def compute_metrics(words: Column) -> Column:
            counts = (
                F.size(words),
                F.length(F.array_join(words, "")),
                F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
                let(
                    lines, lambda items: F.size(items) - F.size(F.array_distinct(items))
                ),
                _count_repeated_words(words),
            )
            log_ratio = let(_ngram_hashes(words), mean_log_ratio)
            values = [*(count.cast("long") for count in counts), log_ratio]
            return F.struct(
                *(value.alias(name) for name, value in zip(_METRIC_COLUMNS, values))
            )

        # Use a generator so the struct is evaluated once, regardless of later filters and projections.
        metrics_col = unique_column_name(docs, "measures")
        scored = docs.withColumn(
            metrics_col,
            F.explode_outer(F.array(let(split_words(text), compute_metrics))),
        )
        scored = scored.withColumns(
            {name: F.col(metrics_col)[name] for name in _METRIC_COLUMNS}
        ).drop(metrics_col)
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > settings.max_repeat_percent * n_words
        )
        base_failed = (n_words < settings.min_words) | is_repetitive
        passes_filters = ~base_failed & (F.col("log_ratio") >= settings.min_log_ratio)
        return scored.withColumns({"base_failed": base_failed, "kept": passes_filters})

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model so that later batches are scored consistently."""
        files.write_json(spark, f"{model_dir}/quality.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityModel":
        """Load a model written by `save`."""
        metadata = read_metadata(spark, f"{model_dir}/quality.json")
        return cls(QualitySettings(**metadata["settings"]), metadata["log_ratios"])


def _ngram_hashes(words: Column) -> Column:
    """Hash unigrams, bigrams and two-character suffixes. Suffixes generalize to unseen words."""
    suffixes = F.transform(words, _suffix_hash)

    def build_features(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda unigram, pos: F.hash(unigram, F.get(unigrams, pos + 1))
        )
        return F.concat(unigrams, bigrams, suffixes)

    return let(F.transform(words, lambda word: F.hash(word)), build_features)


def _explode_ngrams(docs: DataFrame) -> DataFrame:
    """Return `_ngram_hashes` as (weight, hash) rows, avoiding lambdas because they lack codegen."""
    tokenized = docs.select("weight", split_words(sanitize_text()).alias("words"))
    exploded = tokenized.select(
        "weight", "words", F.posexplode_outer("words").alias("at", "word")
    )
    unigram = F.hash("word")
    next_word = F.get("words", F.col("at") + 1)
    bigram = F.hash(unigram, F.when(next_word.isNotNull(), F.hash(next_word)))
    hashes = F.explode(F.array(unigram, bigram, _suffix_hash(F.col("word")))).alias(
        "hash"
    )
    return exploded.where(F.col("word").isNotNull()).select("weight", hashes)


def _suffix_hash(word: Column) -> Column:
    return F.hash(F.lit(0), F.substring(word, -2, 2))


def _bucket_index(ngram_hash: Column, settings: QualitySettings) -> Column:
    return ngram_hash.bitwiseAND((1 << settings.bucket_bits) - 1)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Duplicates are found by sorting: first by hash, which is cheap, then by text for the few
    remaining candidates.
    """

    def pack_hash_and_pos(word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[pos + 1], words[pos + 2]), 32
        ).bitwiseOR(pos)

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram_text = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram_text.alias("words"), pos.alias("at"))

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_hash_and_pos
    )
    candidates = _filter_shared_prefixes(keys, lambda key: F.shiftright(key, 32))
    starts = _filter_shared_prefixes(
        F.transform(candidates, get_trigram), lambda trigram: trigram["words"]
    )["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_shared_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share a prefix with at least one other item."""

    def find_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_items, index + step)) for step in (-1, 1)
            )
            return (get_prefix(item) == prev_prefix) | (get_prefix(item) == next_prefix)

        return F.filter(sorted_items, matches_adjacent)

    return let(F.sort_array(items), find_duplicates)
