"""One-hot vocabularies that treat null as a separate level.

Levels are kept in a DataFrame and applied with a join, so cardinality is not limited by one
machine's memory. MLlib's StringIndexer would also treat null as an unseen value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.operators.lookup import lookup_join, total_bytes
from swipesift.operators.sequences import Sequences, WindowFrame, sum_of
from swipesift.sources import files
from swipesift.sources.workspace import checkpoint, write_table


class OneHotBlock(NamedTuple):
    """Metadata for a column's levels: cardinality, index of null (if seen) and size in bytes."""

    size: int = 0
    null_slot: int | None = None
    n_bytes: int = 0


def slot_name(column: str) -> str:
    """Return the name of the column holding each row's index within `column`'s one-hot block."""
    return f"{column}_slot"


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, level, n) for each level of the categorical columns, including null."""
    levels = df.unpivot([], list(columns), "column_name", "level")
    return levels.groupBy("column_name", "level").agg(F.count("*").alias("n"))


def level_feature_name() -> Column:
    """Return a level's feature name: `column_level`, or just the column name for null."""
    return F.concat_ws("_", "column_name", "level")


@dataclass(frozen=True)
class Vocabulary:
    """Categorical levels seen in training, sorted per column by code point with nulls last.

    `levels` has the columns column_name, level, n and slot (the index within the column's block).
    """

    blocks: dict[str, OneHotBlock]
    levels: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Find and index the levels of all columns in one pass."""
        counts = checkpoint(level_counts(train, columns))
        sort_keys = [F.isnull("level"), F.coalesce("level", F.lit(""))]
        indexed = Sequences.of(counts, ["column_name"], sort_keys)
        indexed = indexed.with_measures(
            slot=sum_of(F.lit(1), WindowFrame.BEFORE)
        ).rows()
        levels = checkpoint(indexed.withColumn("slot", F.col("slot").cast("int")))
        block_stats = levels.groupBy("column_name").agg(
            F.count("*"),
            F.max(F.when(F.isnull("level"), F.col("slot"))),
            total_bytes(levels),
        )
        blocks = {name: OneHotBlock(*stats) for name, *stats in block_stats.collect()}
        return cls({name: blocks.get(name, OneHotBlock()) for name in columns}, levels)

    @property
    def size(self) -> int:
        """The total number of levels across all columns."""
        return sum(block.size for block in self.blocks.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The start index of each column's block in the concatenated vector."""
        sizes = (block.size for block in self.blocks.values())
        return dict(zip(self.blocks, accumulate(sizes, initial=0)))

    def positions(self) -> DataFrame:
        """Return the levels with `position`, their index in the concatenated vector."""
        offsets = F.create_map(
            *(F.lit(part) for entry in self.offsets.items() for part in entry)
        )
        return self.levels.withColumn(
            "position", offsets[F.col("column_name")] + F.col("slot")
        )

    def transform(self, df: DataFrame, id_column: str = "row_id") -> DataFrame:
        """Add each column's one-hot index; null for unseen values, which are encoded as all zeros."""
        for name, block in self.blocks.items():
            index_column = slot_name(name)
            column_levels = self.levels.where(F.col("column_name") == name)
            index_lookup = column_levels.select(
                F.col("level").alias(name), F.col("slot").alias(index_column)
            )
            df = lookup_join(
                df, index_lookup, [name], id_column, block.n_bytes
            ).withColumn(
                index_column,
                F.when(F.isnull(name), block.null_slot).otherwise(F.col(index_column)),
            )
        return df

    def hot_positions(self) -> Column:
        """Return the non-zero one-hot indices of each transformed row, in ascending order."""
        indices = [
            F.col(slot_name(name)) + offset for name, offset in self.offsets.items()
        ]
        return F.array_compact(F.array(*indices))

    def coverage(self, holdout: DataFrame) -> DataFrame:
        """Return every level in the training or holdout data, with its row count in each."""
        train_levels = self.positions().withColumnRenamed("n", "n_train")
        holdout_levels = level_counts(holdout, list(self.blocks)).withColumnRenamed(
            "n", "n_test"
        )
        by_level = train_levels.unionByName(
            holdout_levels, allowMissingColumns=True
        ).groupBy("column_name", "level")
        counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_train", "n_test")
        )
        merged = by_level.agg(F.max("position").alias("position"), *counts)
        return merged.select(level_feature_name().alias("feature"), "*")

    def save(self, directory: str) -> None:
        """Save the vocabulary to a directory."""
        write_table(self.levels, f"{directory}/levels")
        payload = {name: block._asdict() for name, block in self.blocks.items()}
        files.write_json(self.levels.sparkSession, f"{directory}/blocks.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Vocabulary":
        """Load a vocabulary written by `save`."""
        payload = files.read_json(spark, f"{directory}/blocks.json")
        blocks = {name: OneHotBlock(**block) for name, block in payload.items()}
        return cls(blocks, spark.read.parquet(f"{directory}/levels"))
