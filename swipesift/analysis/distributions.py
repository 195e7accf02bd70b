"""Distributions of numeric columns: summary statistics, outliers, histograms and box plots."""

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.functions.labels import LABEL, class_counts, is_labelled
from swipesift.functions.money import to_cents
from swipesift.functions.numeric import sample_stddev
from swipesift.operators.frames import create_local_table, records
from swipesift.operators.quantiles import QUARTILES, with_quantiles
from swipesift.operators.series import SeriesStats, Series

CLIP_SIGMAS = 1.5
WHISKER_IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 50
GRID_BINS = 20

# The quantile sketch has a relative rank error of 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Assigns values on a bin edge to the upper bin despite floating-point rounding error.
_EDGE_TOLERANCE = 1e-11

_SUMMARY_SCHEMA = {
    "n": "bigint",
    **dict.fromkeys(("mean", "std", "min_value", *QUARTILES, "max_value"), "double"),
}
_BOXPLOT_STATS = (*QUARTILES, "whisker_low", "whisker_high")
_BOXPLOT_SCHEMA = {
    "n": "bigint",
    **dict.fromkeys(_BOXPLOT_STATS, "double"),
    **dict.fromkeys(("n_below", "n_above"), "bigint"),
}
_HISTOGRAM_SCHEMA = {
    "bin": "int",
    "bin_low": "double",
    "bin_high": "double",
    "n": "bigint",
    "density": "double",
}


def build_series_by_class(df: DataFrame, features: Sequence[str]) -> Series:
    """Build one series per feature and class, excluding unlabelled rows."""
    return Series.of(df, features, keep=[LABEL]).split_by(LABEL)


def describe(series: Series) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each series."""
    return series.summary(_summarise(series), _SUMMARY_SCHEMA)


def with_sigma_clip(
    df: DataFrame, column: str, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Add mean +/- `sigmas` * stddev limits, `is_outlier`, and `column` with outliers nulled."""
    value = F.col(column)
    limit_exprs = _sigma_limits(value, sigmas)
    limits = zip(limit_exprs, df.agg(*limit_exprs.values()).first())
    with_limits_df = df.withColumns(
        {name: F.lit(limit).cast("double") for name, limit in limits}
    )
    is_outlier = _is_outside_limits(value)
    clipped = F.when(~is_outlier, value)
    return with_limits_df.withColumns(
        {"is_outlier": is_outlier, f"{column}_clipped": clipped}
    )


def describe_without_outliers(
    series: Series, sigmas: float = CLIP_SIGMAS
) -> dict[str, DataFrame]:
    """Return the `summary`, `histogram` and `boxplot` of values within `sigmas` of each mean.

    The summary also includes the number of outliers removed, plus skewness and excess kurtosis
    without bias correction.
    """
    value = F.col("value")
    limit_exprs = _sigma_limits(value, sigmas)
    raw_stats = series.measure(**limit_exprs)
    inliers = series.beside(raw_stats, list(limit_exprs)).where(
        ~_is_outside_limits(value)
    )

    has_variance = F.min(value) < F.max(value)
    shape_exprs = {"skewness": F.skewness(value), "kurtosis": F.kurtosis(value)}
    inlier_stats = _summarise(
        inliers,
        **{name: F.when(has_variance, expr) for name, expr in shape_exprs.items()},
    )
    for series_id, stats in inlier_stats.items():
        stats["n_outliers"] = raw_stats[series_id]["n"] - stats["n"]
    schema = {
        "n_outliers": "bigint",
        **_SUMMARY_SCHEMA,
        **dict.fromkeys(shape_exprs, "double"),
    }
    return {
        "summary": series.summary(inlier_stats, schema),
        "histogram": histogram(inliers, inlier_stats),
        "boxplot": boxplot(inliers, inlier_stats),
    }


def histogram(
    series: Series, extents: SeriesStats | None = None, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return counts and densities for equal-width bins, including empty bins.

    Series from the same column share bin edges so that class histograms can be overlaid.
    """
    axes = _shared_axis_ranges(series, series.measure() if extents is None else extents)
    bin_expr = _bin_index(F.col("value"), F.col("low"), F.col("high"), bins)
    counts_df = (
        series.beside(axes, ["low", "high"]).values.groupBy("series", bin_expr).count()
    )
    counts = {(series_id, bin_idx): n for series_id, bin_idx, n in counts_df.collect()}

    def iter_bins(series_id: int, low: float, high: float) -> Iterator[dict]:
        width = (high - low) / bins
        bin_counts = [counts.get((series_id, i), 0) for i in range(bins)]
        edges = [*(low + i * width for i in range(bins)), high]
        for bin_idx, n in enumerate(bin_counts):
            density = n / (sum(bin_counts) * width) if any(bin_counts) else None
            yield dict(
                zip(
                    _HISTOGRAM_SCHEMA,
                    (bin_idx, edges[bin_idx], edges[bin_idx + 1], n, density),
                )
            )

    entries = (
        (series_id, row)
        for series_id, axis in axes.items()
        for row in iter_bins(series_id, **axis)
    )
    return series.table(entries, _HISTOGRAM_SCHEMA)


def compute_pair_histograms(
    df: DataFrame, features: Sequence[str], bins: int = GRID_BINS
) -> DataFrame:
    """Return class counts for the non-empty cells of a uniform 2D grid over each feature pair.

    This summarises a scatter plot matrix with an output size that does not grow with row count.
    """
    labelled_df = df.where(is_labelled())
    series = Series.of(labelled_df, features)
    axes = _shared_axis_ranges(series, series.measure())
    pairs = list(combinations(sorted(axes), 2))
    binned_df = labelled_df.withColumns(
        {
            f"bin_{i}": _bin_index(F.col(features[i]), **axis, bins=bins)
            for i, axis in axes.items()
        }
    )
    cell_ids = F.array(
        *(F.col(f"bin_{x}") * bins + F.col(f"bin_{y}") for x, y in pairs)
    )
    exploded_df = binned_df.select(
        LABEL, F.posexplode(cell_ids.cast("array<int>")).alias("pair", "cell")
    )
    counts_df = exploded_df.dropna().groupBy("pair", "cell").agg(*class_counts())

    def get_axis_scale(series_id: int) -> tuple[str, float, float]:
        low = axes[series_id]["low"]
        high = axes[series_id]["high"]
        return features[series_id], low, (high - low) / bins

    scales_df = create_local_table(
        df.sparkSession,
        (
            (pair_id, *get_axis_scale(x), *get_axis_scale(y))
            for pair_id, (x, y) in enumerate(pairs)
        ),
        "pair int, feature_x string, low_x double, width_x double, "
        "feature_y string, low_y double, width_y double",
    )
    bin_x = F.floor(F.col("cell") / bins).cast("int")
    bin_y = F.col("cell") % bins
    return counts_df.join(F.broadcast(scales_df), "pair").select(
        "feature_x",
        "feature_y",
        bin_x.alias("bin_x"),
        bin_y.alias("bin_y"),
        (F.col("low_x") + (bin_x + 0.5) * F.col("width_x")).alias("centre_x"),
        (F.col("low_y") + (bin_y + 0.5) * F.col("width_y")).alias("centre_y"),
        "n_frauds",
        "n_legit",
    )


def boxplot(series: Series, quartiles: SeriesStats | None = None) -> DataFrame:
    """Return quartiles, whiskers and outlier counts beyond each fence per non-empty series."""
    if quartiles is None:
        quartiles = with_quantiles(series, series.measure())
    value = F.col("value")
    q25 = F.col("q25")
    q75 = F.col("q75")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    is_below = value < q25 - fence_offset
    is_above = value > q75 + fence_offset
    inlier_value = F.when(~is_below & ~is_above, value)
    box_stats = series.beside(quartiles, ["q25", "q75"]).measure(
        whisker_low=F.min(F.least(inlier_value, q25)),
        whisker_high=F.max(F.greatest(inlier_value, q75)),
        n_below=F.count_if(is_below),
        n_above=F.count_if(is_above),
    )
    return series.table(
        (
            (series_id, quartiles[series_id] | stats)
            for series_id, stats in box_stats.items()
        ),
        _BOXPLOT_SCHEMA,
    )


def amount_boxplot(transactions: DataFrame) -> DataFrame:
    """Return the amount box plot per class, computed in cents so that the fences are exact."""
    cents_df = transactions.withColumn("amt", to_cents(F.col("amt")))
    boxplot_df = boxplot(build_series_by_class(cents_df, ["amt"])).drop("feature")
    return boxplot_df.withColumns({name: F.col(name) / 100 for name in _BOXPLOT_STATS})


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate quantiles with mergeable sketches in a single pass, without shuffling raw values."""
    probabilities = [p / 100 for p in percentiles]
    quantiles_df = df.agg(
        *(F.count(name).alias(f"{name}_n") for name in columns),
        *(
            F.percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(name)
            for name in columns
        ),
    )
    entries = (
        {
            "column_name": name,
            "n": F.col(f"{name}_n"),
            "at": F.col(name).cast("array<double>"),
        }
        for name in columns
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "place", "percent"
    )
    long_df = quantiles_df.select(records(entries)).select("*", exploded_percentiles)
    return long_df.select(
        "column_name", "percent", "n", F.get("at", F.col("place")).alias("value")
    )


def _summarise(series: Series, **extra_aggs: Column) -> SeriesStats:
    moments = series.measure(
        mean=F.avg("value"), std=sample_stddev(F.col("value")), **extra_aggs
    )
    return with_quantiles(series, moments)


def _shared_axis_ranges(series: Series, extents: SeriesStats) -> SeriesStats:
    """Return the column-wide `low` and `high` for each series, widened to a unit range if equal."""
    axes = {}
    for series_id, name in enumerate(series.names):
        column_stats = [
            stats
            for other_id, stats in extents.items()
            if series.names[other_id][0] == name[0]
        ]
        if column_stats:
            low = min(stats["min_value"] for stats in column_stats)
            high = max(stats["max_value"] for stats in column_stats)
            margin = 0.5 if low == high else 0.0
            axes[series_id] = {"low": low - margin, "high": high + margin}
    return axes


def _bin_index(
    value: Column, low: Column | float, high: Column | float, bins: int
) -> Column:
    """Return the equal-width bin index of a value, assigning interior edges to the upper bin."""
    position = bins * (value - low) / (high - low) + _EDGE_TOLERANCE
    return F.when(value.isNotNull(), F.least(F.floor(position), F.lit(bins - 1))).cast(
        "int"
    )


def _sigma_limits(value: Column, sigmas: float) -> dict[str, Column]:
    # Rounding error in the mean of a constant column would otherwise clip every value.
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
    margin = sigmas * sample_stddev(value)
    return {"lower_limit": mean - margin, "upper_limit": mean + margin}


def _is_outside_limits(value: Column) -> Column:
    return F.coalesce(
        ~value.between(F.col("lower_limit"), F.col("upper_limit")), F.lit(False)
    )
