"""k-nearest-neighbour estimation of mutual information between numeric features and the label.

Uses the estimator from Ross, "Mutual information between discrete and continuous data sets"
(2014). For each row, find the smallest interval around it that contains k other rows of its
class. The fewer rows of the other class in that interval, the higher the mutual information.

All rows tied at the interval boundary are counted, as Gao, Kannan, Oh and Viswanath (2017)
propose for mixed data. This avoids random jitter and lets each distinct value be processed once.
In one dimension, neighbours are adjacent in sorted order, so no self-join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesift.analysis.information import NUMERIC_FEATURES
from swipesift.functions.labels import LABEL, is_labelled
from swipesift.functions.numeric import digamma
from swipesift.operators.sequences import Sequences, WindowFrame, sum_of
from swipesift.operators.series import Series
from swipesift.operators.tallies import compute_cumulative_counts
from swipesift.sources.workspace import materialize

DEFAULT_N_NEIGHBOURS = 3
VALUES_PER_BLOCK = 2_000

_CLASS_KEYS = ["series", LABEL]


def estimate_knn_mutual_information(
    rows: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    k: int = DEFAULT_N_NEIGHBOURS,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the number of rows used and `mi` in nats per feature, excluding single-row classes."""
    series = Series.of(rows.where(is_labelled()), features, keep=[LABEL])
    value_counts = compute_cumulative_counts(
        series.values, _CLASS_KEYS, "value", [F.count("*").alias("n")]
    )
    neighbours = _with_adjacent_values(
        value_counts.where(F.col("n_total") > 1), k, max(values_per_block, 2 * k)
    )
    intervals = _with_interval_counts(
        materialize(_knn_intervals(neighbours, k), "intervals")
    )

    # Intervals have few distinct count combinations, so evaluate digamma once per combination.
    count_groups = intervals.groupBy("series", "n_total", "n_same", "n_any").agg(
        F.sum("n").alias("n")
    )
    n = F.col("n")
    mi_term = (
        digamma(F.col("n_same")) - digamma(F.col("n_total")) - digamma(F.col("n_any"))
    )
    sums = count_groups.groupBy("series").agg(
        F.sum(n).alias("n"), F.sum(n * mi_term).alias("sum")
    )
    scores = sums.withColumn(
        "mi", F.greatest(digamma(n) + F.col("sum") / n, F.lit(0.0))
    )
    stats = {row.series: row.asDict() for row in scores.collect()}
    return series.summary(stats, {"n": "bigint", "mi": "double"})


def _with_adjacent_values(
    value_counts: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Add `value_i` and `n_i` for the k distinct values on either side in the same class.

    The window is partitioned into blocks of consecutive values. Values near a block boundary
    are replicated to the adjacent block, so every value has its neighbours in its own partition.
    """

    def block_at(offset: int) -> Column:
        return F.floor((F.col("point") + offset) / block_size)

    replicated = value_counts.withColumn(
        "block", F.explode(F.sequence(block_at(-k), block_at(k)))
    )
    block_window = Window.partitionBy("block", *_CLASS_KEYS).orderBy("point")
    neighbour_columns = {
        f"{name}_{index}": F.lead(name, offset).over(block_window)
        for index, offset in enumerate([*range(-k, 0), *range(1, k + 1)])
        for name in ("value", "n")
    }
    return replicated.withColumns(neighbour_columns).where(
        F.col("block") == block_at(0)
    )


def _knn_intervals(neighbours: DataFrame, k: int) -> DataFrame:
    """Compute each value's interval [`low`, `high`] and count other same-class rows as `n_same`."""
    value = F.col("value")
    radius = F.col("radius")
    indices = range(2 * k)
    distances = {f"distance_{i}": F.abs(F.col(f"value_{i}") - value) for i in indices}

    def select_within(max_distance: Column, prefix: str) -> list[Column]:
        return [
            F.when(F.col(f"distance_{i}") <= max_distance, F.col(f"{prefix}_{i}"))
            for i in indices
        ]

    def count_neighbours(max_distance: Column) -> Column:
        return sum(
            (count.otherwise(0) for count in select_within(max_distance, "n")),
            F.col("n") - 1,
        )

    effective_k = F.least(F.lit(k), F.col("n_total") - 1)
    candidate_radii = [F.lit(0.0), *map(F.col, distances)]
    min_radius = F.least(
        *(F.when(count_neighbours(r) >= effective_k, r) for r in candidate_radii)
    )
    # value - (value - neighbour) may exclude the neighbour because of floating-point rounding.
    neighbour_values = select_within(radius, "value")
    with_radius = neighbours.withColumns(distances).withColumn("radius", min_radius)
    return with_radius.select(
        *_CLASS_KEYS,
        value,
        "n",
        "n_total",
        count_neighbours(radius).alias("n_same"),
        F.least(value - radius, *neighbour_values).alias("low"),
        F.greatest(value + radius, *neighbour_values).alias("high"),
    )


def _with_interval_counts(intervals: DataFrame) -> DataFrame:
    """Add `n_any`, the number of other rows of any class in the interval.

    Sorts the endpoints together with the values, then subtracts the cumulative count at the
    lower endpoint from that at the upper endpoint.
    """
    group_keys = [*_CLASS_KEYS, "value", "n", "n_total", "n_same"]
    events = F.posexplode(F.array("low", "value", "high")).alias("mark", "at")
    order = [F.col("at"), F.col("mark")]
    sign = F.col("mark") - 1
    n_events = 3 * intervals.count()
    sorted_events = Sequences.of(
        intervals.select(*group_keys, events), ["series"], order, n_rows=n_events
    )
    cumulative_count = sum_of(F.when(sign == 0, F.col("n")), WindowFrame.THROUGH)
    endpoints = (
        sorted_events.with_measures(passed=cumulative_count).rows().where(sign != 0)
    )
    return endpoints.groupBy(group_keys).agg(
        (F.sum(sign * F.col("passed")) - 1).alias("n_any")
    )
