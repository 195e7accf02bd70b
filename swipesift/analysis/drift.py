"""Monthly feature drift from the training data, measured by the population stability index (PSI).

Raw rows are never shuffled: both tables are aggregated to bin counts before they are joined.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.analysis.information import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from swipesift.functions.labels import LABEL
from swipesift.functions.text import NULL_LEVEL, null_safe_key
from swipesift.operators.frames import records
from swipesift.operators.lookup import lookup_join
from swipesift.operators.quantiles import equal_frequency_edges
from swipesift.operators.series import Series
from swipesift.session import run_concurrently_as_list
from swipesift.sources.workspace import materialize

# Exclude `month`, since its distribution differs from the training data in every period.
BINNED_FEATURES = tuple(name for name in NUMERIC_FEATURES if name != "month")
CATEGORICAL_DRIFT_FEATURES = (*CATEGORICAL_FEATURES, LABEL)
DRIFT_BINS = 10

# Lower bound on bin proportions, which keeps the PSI finite for empty bins.
MIN_BIN_PROPORTION = 0.0001

_UNSEEN_BIN = "unseen"


def compute_monthly_drift(
    train_df: DataFrame,
    current_df: DataFrame,
    numeric_features: Sequence[str] = BINNED_FEATURES,
    categorical_features: Sequence[str] = CATEGORICAL_DRIFT_FEATURES,
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Return (period, feature, n, n_null, psi) for each month in `current_df`.

    Both inputs must include row features. Numeric features are binned at the exact quantiles of
    `train_df`. Categorical features get one bin per training value and a shared bin for unseen
    values. Nulls always get their own bin. Rows without a valid timestamp are assigned to the
    "unknown" period. If `train_df` is empty, `psi` is null.
    """
    train_df = materialize(
        train_df.select(*numeric_features, *categorical_features), "drift-baseline"
    )
    series = Series.of(train_df, numeric_features)
    edges = equal_frequency_edges(series, series.measure(), bins)
    bin_exprs = {
        name: _bin_number(name, edges.get(series_id, []))
        for series_id, name in enumerate(numeric_features)
    }
    bin_exprs |= {name: F.col(name) for name in categorical_features}
    month = F.substring("trans_date_trans_time", 1, len("yyyy-MM"))
    period = F.when(F.isnotnull("unix_time"), month).otherwise("unknown")
    n_train, expected_df, actual_df = run_concurrently_as_list(
        train_df.sparkSession,
        train_df.count,
        partial(_bin_counts, train_df, bin_exprs),
        partial(
            _bin_counts, current_df.withColumn("period", period), bin_exprs, "period"
        ),
    )
    baseline_df = expected_df.select(
        "feature", "bin", F.try_divide("size", F.lit(n_train)).alias("p")
    )

    joined_df = lookup_join(actual_df, baseline_df, ["feature", "bin"], "period")
    is_unseen = (
        F.isnull("p")
        & F.col("feature").isin(*categorical_features)
        & (F.col("bin") != NULL_LEVEL)
    )
    rebinned_df = joined_df.withColumn(
        "bin", F.when(is_unseen, _UNSEEN_BIN).otherwise(F.col("bin"))
    )
    counts_df = rebinned_df.groupBy("period", "feature", "bin", "p").agg(
        F.sum("size").alias("size")
    )
    totals_df = actual_df.groupBy("period", "feature").agg(F.sum("size").alias("n"))
    drift_df = _compute_psi(
        lookup_join(counts_df, totals_df, ["period", "feature"], "bin"), baseline_df
    )
    return drift_df.withColumn("psi", F.when(F.lit(n_train > 0), F.col("psi")))


def _bin_number(feature: str, edges: Sequence[float]) -> Column:
    value = F.col(feature).cast("double")
    return F.when(value.isNotNull(), sum((value > edge).cast("int") for edge in edges))


def _bin_counts(rows: DataFrame, values: Mapping[str, Column], *keys: str) -> DataFrame:
    """Count rows per feature and bin as `size`, covering all features in a single scan."""
    wide_df = rows.select(
        *keys, *(null_safe_key(value).alias(name) for name, value in values.items())
    )
    long_df = wide_df.select(
        *keys, records({"feature": name, "bin": F.col(name)} for name in values)
    )
    return materialize(
        long_df.groupBy(long_df.columns).agg(F.count("*").alias("size")), "bin-counts"
    )


def _compute_psi(counts_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute the PSI as if every bin were empty, then add a correction for each non-empty bin.

    This avoids joining each period to training values that do not occur in it.
    """
    empty_bin_term = _psi_term(F.col("p"), F.lit(0.0))
    correction = _psi_term(F.col("p"), F.col("size") / F.col("n")) - empty_bin_term
    corrections_df = counts_df.groupBy("period", "feature", "n").agg(
        F.sum(F.when(F.col("bin") == NULL_LEVEL, F.col("size")).otherwise(0)).alias(
            "n_null"
        ),
        F.sum(correction).alias("correction"),
    )
    empty_psi_df = baseline_df.groupBy("feature").agg(
        F.sum(empty_bin_term).alias("if_all_empty")
    )
    psi = (F.col("if_all_empty") + F.col("correction")).cast("double").alias("psi")
    joined_df = corrections_df.join(F.broadcast(empty_psi_df), "feature", "left")
    return joined_df.select("period", "feature", "n", "n_null", psi)


def _psi_term(expected: Column, actual: Column) -> Column:
    """Return one bin's PSI term. Decimals cancel exactly, so identical distributions give 0."""
    p, q = (
        F.greatest(proportion, F.lit(MIN_BIN_PROPORTION))
        for proportion in (expected, actual)
    )
    return ((q - p) * F.log(q / p)).cast("decimal(20,18)")
