"""Numeric columns unpivoted to long format, so they can all be aggregated in one pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.operators.frames import create_local_table

# Named statistics for each non-empty series, keyed by series ID.
SeriesStats = dict[int, dict[str, Any]]


@dataclass(frozen=True)
class Series:
    """A small, fixed set of series of non-null numeric values.

    `values` has the columns `value` and `series`, an integer ID that is cheaper to group by than
    a name. `names[series]` holds the `name_columns` values that identify the series in output.
    """

    values: DataFrame
    names: list[tuple]
    name_columns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        name_column: str = "feature",
        keep: Sequence[str] = (),
    ) -> "Series":
        """Unpivot `columns` into one series each, passing through the columns in `keep`."""
        value_array = F.array(*columns).cast("array<double>")
        values = df.select(*keep, F.posexplode(value_array).alias("series", "value"))
        return cls(
            values.where(F.isnotnull("value")),
            list(zip(columns)),
            {name_column: "string"},
        )

    def split_by(self, flag_column: str) -> "Series":
        """Split each series in two, for the values 0 and 1 of a pass-through column."""
        valid_df = self.values.where(F.col(flag_column).isin(0, 1))
        return Series(
            valid_df.withColumn("series", F.col("series") * 2 + F.col(flag_column)),
            [(*name, flag) for name, flag in product(self.names, (0, 1))],
            {**self.name_columns, flag_column: "int"},
        )

    def where(self, condition: Column) -> "Series":
        """Filter the values of every series by `condition`."""
        return replace(self, values=self.values.where(condition))

    def measure(self, **aggregates: Column) -> SeriesStats:
        """Compute `n`, `min_value`, `max_value` and any additional aggregates in one pass."""
        base_aggregates = {
            "n": F.count("*"),
            "min_value": F.min("value"),
            "max_value": F.max("value"),
        }
        agg_exprs = (
            aggregate.alias(name)
            for name, aggregate in (base_aggregates | aggregates).items()
        )
        stats_df = self.values.groupBy("series").agg(*agg_exprs)
        return {row.series: row.asDict() for row in stats_df.collect()}

    def beside(self, series_stats: SeriesStats, stat_names: Sequence[str]) -> "Series":
        """Broadcast-join the named statistics of each series onto its values."""
        rows = [
            (series_id, *(stats[name] for name in stat_names))
            for series_id, stats in series_stats.items()
        ]
        ddl = ", ".join(["series int", *(f"{name} double" for name in stat_names)])
        stats_df = F.broadcast(create_local_table(self.values.sparkSession, rows, ddl))
        return replace(self, values=self.values.join(stats_df, "series"))

    def table(
        self,
        entries: Iterable[tuple[int, Mapping[str, Any]]],
        column_types: Mapping[str, str],
    ) -> DataFrame:
        """Build a DataFrame with one row per entry, holding its series name and statistics.

        `column_types` maps each statistic to its SQL type. Missing statistics are null.
        """
        rows = [
            (*self.names[series_id], *map(stats.get, column_types))
            for series_id, stats in entries
        ]
        ddl = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in {**self.name_columns, **column_types}.items()
        )
        return create_local_table(self.values.sparkSession, rows, ddl)

    def summary(
        self, series_stats: SeriesStats, column_types: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per series. Empty series get 0 for counts and null for other statistics."""
        empty_stats = {
            name: 0 for name, sql_type in column_types.items() if sql_type != "double"
        }
        entries = (
            (series_id, series_stats.get(series_id, empty_stats))
            for series_id in range(len(self.names))
        )
        return self.table(entries, column_types)
