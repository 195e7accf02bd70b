"""Handle class imbalance with undersampling or class weights.

Rows are sampled by a hash of the seed and row id. The sample is therefore deterministic across
task retries, reruns and file layouts, and is applied as a filter with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import TrainingDataError
from swipesift.functions.labels import LABEL, class_counts, is_fraud, is_legit
from swipesift.operators.frames import create_local_table

SEED = 42
LEGIT_PER_FRAUD = 10

_MIN_DRAW = -(2**63)

# Bucket width in bits for each threshold search pass, giving at most 4,096 buckets per pass.
_RANGE_BITS = (52, 40, 28, 16, 4, 0)


class ClassWeights(NamedTuple):
    """Per-row training weights for each class."""

    fraud: float = 1.0
    legit: float = 1.0

    def column(self) -> Column:
        """Return the weight expression for labelled rows."""
        return F.when(is_fraud(), self.fraud).otherwise(self.legit)


class ClassCounts(NamedTuple):
    """Row counts per class."""

    frauds: int
    legit: int

    @classmethod
    def of(cls, rows: DataFrame, label: str = LABEL) -> "ClassCounts":
        """Count the labelled rows in each class."""
        return cls(*rows.agg(*class_counts(label)).first())

    @property
    def total(self) -> int:
        """The number of labelled rows."""
        return self.frauds + self.legit

    @property
    def has_both(self) -> bool:
        """Whether both classes are present, as required for training."""
        return self.frauds > 0 and self.legit > 0

    def require_both(self) -> None:
        """Raise `TrainingDataError` unless both classes are present."""
        if not self.has_both:
            raise TrainingDataError(
                f"Training needs both classes, but there are {self.frauds} frauds and "
                f"{self.legit} legitimate rows."
            )

    def undersampled(self, ratio: int) -> "ClassCounts":
        """Return the counts after undersampling to at most `ratio` legitimate rows per fraud."""
        return ClassCounts(self.frauds, min(ratio * self.frauds, self.legit))

    def balanced_weights(self) -> ClassWeights:
        """Return weights that give each class a total weight of half the row count."""
        return ClassWeights(*(self.total / (2 * max(count, 1)) for count in self))

    def positive_weights(self) -> ClassWeights:
        """Upweight frauds to match the total weight of legitimate rows, which keep weight 1."""
        return ClassWeights(fraud=self.legit / max(self.frauds, 1))

    def total_weight(self, weights: ClassWeights) -> float:
        """Return the sum of all row weights."""
        return self.frauds * weights.fraud + self.legit * weights.legit


@dataclass(frozen=True)
class Undersample:
    """All fraud rows plus an exact number of legitimate rows, sampled without replacement."""

    before: ClassCounts
    after: ClassCounts
    kept: Column

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        ratio: int = LEGIT_PER_FRAUD,
        seed: int = SEED,
        counts: ClassCounts | None = None,
        label: str = LABEL,
    ) -> "Undersample":
        """Plan the sample using only ids and labels; `kept` can filter any table that has them.

        Pass `counts` to skip a scan if the class counts are already known.
        """
        before = counts or ClassCounts.of(rows, label)
        after = before.undersampled(ratio)
        if after.legit in (0, before.legit):
            is_sampled = F.lit(after.legit > 0)
        else:
            hashes = rows.where(is_legit(label)).select(draw(seed).alias("draw"))
            is_sampled = draw(seed) <= _find_sampling_threshold(hashes, after.legit)
        return cls(before, after, _is_fraud_or_sampled(is_sampled, label))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the class counts and their ratio before and after undersampling."""
        stages = [("before", *self.before), ("after", *self.after)]
        counts = create_local_table(
            spark, stages, "stage string, n_frauds bigint, n_legit bigint"
        )
        return counts.withColumn("legit_per_fraud", F.try_divide("n_legit", "n_frauds"))


def draw(seed: int) -> Column:
    """Return each row's sampling hash. Hashing one bigint is collision-free, so no rows tie."""
    return F.xxhash64(F.lit(seed), F.col("row_id"))


def kept_by_chance(
    rows: DataFrame, ratio: int = LEGIT_PER_FRAUD, seed: int = SEED
) -> Column:
    """Build a filter for all frauds and about `ratio` legitimate rows each, with one count."""
    counts = ClassCounts.of(rows)
    n_accepted_hashes = 2**64 * counts.undersampled(ratio).legit // max(counts.legit, 1)
    if n_accepted_hashes == 0:
        return _is_fraud_or_sampled(F.lit(False))
    return _is_fraud_or_sampled(draw(seed) <= _MIN_DRAW + n_accepted_hashes - 1)


def _is_fraud_or_sampled(is_sampled: Column, label: str = LABEL) -> Column:
    return (
        F.when(is_fraud(label), True).when(is_legit(label), is_sampled).otherwise(False)
    )


def _find_sampling_threshold(hashes: DataFrame, rank: int) -> int:
    """Find a value with exactly `rank` hashes at or below it, using counts to avoid a sort."""
    for bits in _RANGE_BITS:
        prefix = F.shiftright("draw", bits)
        for bucket, count in sorted(hashes.groupBy(prefix).count().collect()):
            if rank <= count:
                break
            rank -= count
        if rank == count:
            break
        hashes = hashes.where(prefix == bucket)
    return ((bucket + 1) << bits) - 1
