"""Standard scaling that ignores nulls when fitting and preserves them when transforming.

MLlib's StandardScaler uses the sample standard deviation and cannot skip missing values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.operators.frames import create_local_table
from swipesift.sources import files


class ColumnScaleStats(NamedTuple):
    """A column's non-null count, mean and population standard deviation."""

    n: int
    mean: float | None
    scale: float | None


def scaled_name(column: str) -> str:
    """Return the name of the scaled output column for `column`."""
    return f"{column}_scaled"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each column's mean and scale, fitted on the training data."""

    columns: dict[str, ColumnScaleStats]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute statistics for all columns in one pass. Constant columns get a scale of 1."""
        stats = train.agg(*map(_scale_stats_expr, columns)).first() if columns else {}
        return cls({name: ColumnScaleStats(*stats[name]) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a scaled output column for each fitted column."""
        return df.withColumns(
            {
                scaled_name(name): (F.col(name).cast("double") - F.lit(mean))
                / F.lit(scale)
                for name, (_, mean, scale) in self.columns.items()
            }
        )

    def transform_values(self, values: Mapping[str, float]) -> dict[str, float]:
        """Scale one training value per column and return the results by scaled column name."""
        return {
            scaled_name(name): (values[name] - mean) / scale
            for name, (_, mean, scale) in self.columns.items()
            if name in values
        }

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column."""
        rows = [(name, *stats) for name, stats in self.columns.items()]
        return create_local_table(
            spark, rows, "column_name string, n bigint, mean double, scale double"
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the scaler to a directory."""
        payload = {name: stats._asdict() for name, stats in self.columns.items()}
        files.write_json(spark, f"{directory}/scaler.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Scaler":
        """Load a scaler written by `save`."""
        payload = files.read_json(spark, f"{directory}/scaler.json")
        return cls({name: ColumnScaleStats(**stats) for name, stats in payload.items()})


def _scale_stats_expr(name: str) -> Column:
    value = F.col(name).cast("double")
    is_constant = F.min(value) == F.max(value)
    mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
    scale = F.when(is_constant, 1.0).otherwise(F.stddev_pop(value))
    return F.struct(F.count(value), mean, scale).alias(name)
