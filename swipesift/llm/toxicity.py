"""Toxicity scoring of deobfuscated text.

Each deobfuscated text is reduced to features called cues: its words and their stems. A single cue
can make a text toxic regardless of its length, so the classifier is a noisy-OR over its cues.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.llm.batches import (
    Batches,
    Columns,
    slice_by_bytes,
    map_batches,
    with_computed_columns,
)
from swipesift.llm.character_model import CharacterModel
from swipesift.llm.copies import with_duplicate_weights
from swipesift.llm.deobfuscation import RestoredTexts, restore_texts
from swipesift.llm.tables import (
    labelled_sample,
    labelled_texts,
    read_metadata,
    sanitize_text,
)
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged
from swipesift.sources import files
from swipesift.sources.workspace import materialize

_STEM_LENGTHS = (4, 5, 6, 7)

# Early stopping regularises: at convergence, an insult that never occurs alone would get no weight.
_EM_ITERATIONS = 15

# Pseudocount of non-toxic texts added to each cue. This shrinks the strength of cues that merely
# co-occur with a toxic one.
_NON_TOXIC_PRIOR = 1.0
_MIN_CUE_STRENGTH = 0.01
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier settings. Training uses all labelled texts unless `max_labelled_rows` is set."""

    threshold: float = 0.3
    max_labelled_rows: int | None = None


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: each cue's probability of making a text toxic, plus a no-cue base rate."""

    settings: ToxicitySettings
    characters: CharacterModel
    strengths: dict[str, float]
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit the character model on all of `docs`, and the classifier on the labelled ones.

        `labels` has doc_id and `toxic`. Null labels and ids are ignored, and an id with both labels
        is toxic. Exact duplicates count once, and near-duplicates share the weight of about one
        text. Without toxic examples every score is 0.
        """
        char_model = CharacterModel.fit(docs)
        char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
        if settings.max_labelled_rows is None:
            texts = labelled_texts(docs, labels, "toxic")
        else:
            texts = labelled_sample(docs, labels, "toxic", settings.max_labelled_rows)
        examples = with_duplicate_weights(texts).select(
            sanitize_text().alias("text"), "label", "weight"
        )
        return cls(settings, char_model, *_fit_noisy_or(examples, char_model_bc))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` (0 to 1) and `predicted` columns.

        Only `text` is read. Null or empty text scores the base rate. All rows are preserved,
        including duplicates, and nothing is shuffled.
        """
        char_model_bc = docs.sparkSession.sparkContext.broadcast(self.characters)
        vocab = pa.array(self.strengths, pa.string())
        log_complements = np.log1p(-np.array([*self.strengths.values()]))
        base_rate = self.base_rate

        def score_batch(texts: pa.Array) -> Columns:
            _, cues = _extract_cues(restore_texts(texts, char_model_bc.value), vocab)
            log_p_non_toxic = np.bincount(
                cues.owners, log_complements[cues.values], len(cues)
            )
            return {"score": 1 - (1 - base_rate) * np.exp(log_p_non_toxic)}

        scored = with_computed_columns(
            docs, [sanitize_text()], score_batch, "score double", _SLICE_BYTES
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.settings.threshold).cast("int")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, so later batches can be scored without refitting."""
        self.characters.save(spark, f"{folder}/characters")
        params = {"strengths": self.strengths, "base_rate": self.base_rate}
        metadata = {"settings": asdict(self.settings), **params}
        files.write_json(spark, f"{folder}/toxicity.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        metadata = read_metadata(spark, f"{folder}/toxicity.json")
        char_model = CharacterModel.load(spark, f"{folder}/characters")
        # Older models were saved with a `max_cues` setting, which scoring does not need.
        metadata["settings"].pop("max_cues", None)
        return cls(ToxicitySettings(**metadata.pop("settings")), char_model, **metadata)


def _extract_cues(
    restored: RestoredTexts, vocab: pa.Array | None = None
) -> tuple[pa.Array, Ragged]:
    """Return the cue vocabulary (inferred if `vocab` is None) and each text's distinct cue ids."""
    parts = pc.ascii_split_whitespace(
        pc.replace_substring_regex(restored.words, r"\PL+", " ")
    )
    words = parts.values
    parent_indices = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    names = [words.filter(lengths > 0)]
    word_ids = [parent_indices[lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        names.append(pc.binary_join_element_wise(stems, "", "*"))
        word_ids.append(parent_indices[lengths >= length])
    names = pa.concat_arrays(names)
    word_ids = np.concatenate(word_ids)

    vocab = names.unique() if vocab is None else vocab
    cue_ids = pc.index_in(names, vocab).fill_null(-1).to_numpy()
    word_cues = _distinct_per_owner(
        word_ids[cue_ids >= 0], cue_ids[cue_ids >= 0], len(restored.words)
    )
    text_cues = word_cues.take(restored.texts.values).joined(restored.texts.offsets)
    return vocab, _distinct_per_owner(
        text_cues.owners, text_cues.values, len(text_cues)
    )


def _distinct_per_owner(
    owners: np.ndarray, values: np.ndarray, n_owners: int
) -> Ragged:
    pairs = np.sort(owners.astype(np.int64) << 32 | values)
    pairs = pairs[arrays.mark_run_starts(pairs)]
    return Ragged(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(n_owners + 1) << 32)
    )


def _fit_noisy_or(
    examples: DataFrame, char_model_bc: Broadcast
) -> tuple[dict[str, float], float]:
    """Count cues in Spark, then fit those predictive of toxicity by expectation-maximisation."""
    label_weights = dict(examples.groupBy("label").agg(F.sum("weight")).collect())
    if len(label_weights) < 2:
        return {}, float(1 in label_weights)
    total_weight = label_weights[0] + label_weights[1]
    toxic_rate = label_weights[1] / total_weight
    n = F.col("n")
    toxic = F.col("toxic")
    is_predictive = (toxic > 1) & (
        toxic / (n + _NON_TOXIC_PRIOR) > (1 + toxic_rate) / 2
    )
    cue_counts = (
        _count_cues(examples, char_model_bc)
        .where(is_predictive)
        .toArrow()
        .sort_by("cue")
    )
    vocab_bc = examples.sparkSession.sparkContext.broadcast(
        cue_counts["cue"].combine_chunks()
    )

    def encode_cues(texts: pa.Array) -> Columns:
        _, cues = _extract_cues(
            restore_texts(texts, char_model_bc.value), vocab_bc.value
        )
        return {
            "cues": pa.ListArray.from_arrays(cues.offsets.astype(np.int32), cues.values)
        }

    encoded = with_computed_columns(
        examples.where("label = 1"),
        [F.col("text")],
        encode_cues,
        "cues array<long>",
        _SLICE_BYTES,
    )
    # Fit the base rate as a bias term: an extra cue present in every text.
    with_bias = F.array_append("cues", F.lit(len(cue_counts)).cast("long")).alias(
        "cues"
    )
    toxic_texts = materialize(
        encoded.groupBy(with_bias).agg(F.sum("weight").alias("weight")), "cues"
    )
    smoothed_counts = np.append(
        cue_counts["n"].to_numpy() + _NON_TOXIC_PRIOR, total_weight
    )
    strengths = np.append(np.full(len(cue_counts), 0.1), toxic_rate / 2)
    for _ in range(_EM_ITERATIONS):
        strengths = (
            strengths
            * _compute_expectation_sums(toxic_texts, strengths)
            / smoothed_counts
        )
    fitted = zip(cue_counts["cue"].to_pylist(), strengths.tolist())
    return {cue: prob for cue, prob in fitted if prob >= _MIN_CUE_STRENGTH}, float(
        strengths[-1]
    )


def _count_cues(examples: DataFrame, char_model_bc: Broadcast) -> DataFrame:
    """Return weighted counts of all texts (`n`) and toxic texts (`toxic`) containing each cue."""

    def count_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
            vocab, cues = _extract_cues(
                restore_texts(batch["text"], char_model_bc.value)
            )
            # float32 weights leave spare precision in float64, so summation order does not matter.
            weights, text_indices = (
                batch["weight"].to_numpy().astype(np.float32),
                cues.owners,
            )
            n, toxic = (
                np.bincount(cues.values, text_weights[text_indices], len(vocab))
                for text_weights in (weights, weights * batch["label"].to_numpy())
            )
            yield {"cue": vocab, "n": n, "toxic": toxic}

    counts = map_batches(examples, count_batches, "cue string, n double, toxic double")
    return counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )


def _compute_expectation_sums(
    toxic_texts: DataFrame, strengths: np.ndarray
) -> np.ndarray:
    """For each cue, sum weight / P(toxic) over the toxic texts that contain it."""
    log_complements = np.log1p(-strengths)

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros(len(log_complements))
        for batch in batches:
            cue_ids = pc.list_flatten(batch["cues"]).to_numpy()
            text_indices = pc.list_parent_indices(batch["cues"]).to_numpy()
            p_non_toxic = np.exp(np.bincount(text_indices, log_complements[cue_ids]))
            scaled_weights = batch["weight"].to_numpy() / np.maximum(
                1 - p_non_toxic, 1e-12
            )
            sums += np.bincount(cue_ids, scaled_weights[text_indices], len(sums))
        yield {"cue": np.flatnonzero(sums), "blame": sums[sums != 0]}

    by_cue = map_batches(toxic_texts, sum_partition, "cue long, blame double").groupBy(
        "cue"
    )
    cue_ids, totals = (
        column.to_numpy() for column in by_cue.sum("blame").toArrow().columns
    )
    return np.bincount(cue_ids, totals, len(strengths))
