"""Mutual information, in nats, between features and the fraud label."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesift.analysis.fraud_rates import highest_rates
from swipesift.functions import labels
from swipesift.operators.frames import create_local_table, union_with_source, top_rows
from swipesift.operators.quantiles import equal_frequency_edges
from swipesift.operators.series import Series
from swipesift.session import run_concurrently_as_list

NUMERIC_FEATURES = (
    "amt",
    "zip",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
    "hour_of_day",
    "day_of_week",
    "month",
    "distance_km",
    "first_digit",
    "last_digit",
)
CATEGORICAL_FEATURES = ("gender", "category", "job", "city", "state")

# Categorical features ranked alongside the numeric ones during feature selection.
RANKED_CATEGORICAL_FEATURES = ("category", "gender")
RANKED_FEATURES = (*NUMERIC_FEATURES, *RANKED_CATEGORICAL_FEATURES)

EQUAL_FREQUENCY_BINS = 20
TOP_NUMERIC = 5


def categorical_information(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each feature's mutual information, overall and averaged over its one-hot levels.

    Null counts as a level. The mean decreases as cardinality grows, so use `mi_level_mean` to
    compare one-hot inputs and `mi_feature` to compare whole columns.
    """
    labelled = rows.where(labels.is_labelled())
    total_frauds, total_legit = map(
        F.lit, map(float, labelled.agg(*labels.class_counts()).first())
    )
    levels = labelled.unpivot(labels.LABEL, features, "feature", "level")
    level_counts = levels.groupBy("feature", "level").agg(*labels.class_counts())

    frauds = F.col("n_frauds")
    legit = F.col("n_legit")
    conditional_entropy = _weighted_entropy(frauds, legit) + _weighted_entropy(
        total_frauds - frauds, total_legit - legit
    )
    weighted_level_mi = F.greatest(
        _weighted_entropy(total_frauds, total_legit) - conditional_entropy, F.lit(0.0)
    )
    mean_level_mi = F.try_divide(F.avg(weighted_level_mi), total_frauds + total_legit)
    scores = level_counts.groupBy("feature").agg(
        F.count("*").alias("n_levels"),
        F.least(mean_level_mi, _mutual_information()).alias("mi_level_mean"),
        _mutual_information().alias("mi_feature"),
    )
    feature_names = create_local_table(
        rows.sparkSession, zip(features), "feature string"
    )
    return feature_names.join(scores, "feature", "left").fillna(0, ["n_levels"])


def binned_information(
    rows: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    bins: int = EQUAL_FREQUENCY_BINS,
) -> DataFrame:
    """Compute each numeric feature's mutual information using exact equal-frequency bins.

    A value's bin is determined by the number of smaller values, so ties share a bin.
    """
    series = Series.of(rows.where(labels.is_labelled()), features, keep=[labels.LABEL])
    extents = series.measure()
    edges_by_series = equal_frequency_edges(series, extents, bins)
    edge_names = [f"edge_{i}" for i in range(1, bins)]
    named_edges = {
        series_id: dict(zip(edge_names, edges))
        for series_id, edges in edges_by_series.items()
    }
    bin_index = sum((F.col("value") > F.col(name)).cast("int") for name in edge_names)
    by_bin = series.beside(named_edges, edge_names).values.groupBy("series", bin_index)
    by_feature = by_bin.agg(*labels.class_counts()).groupBy("series")
    scores = by_feature.agg(
        F.count("*").alias("n_bins"), _mutual_information().alias("mi")
    )
    stats = {row.series: extents[row.series] | row.asDict() for row in scores.collect()}
    return series.summary(stats, {"n": "bigint", "n_bins": "int", "mi": "double"})


def feature_ranking(rows: DataFrame) -> DataFrame:
    """Rank numeric and categorical features together and flag the top numeric ones."""
    numeric, categorical = run_concurrently_as_list(
        rows.sparkSession,
        partial(binned_information, rows),
        partial(categorical_information, rows, RANKED_CATEGORICAL_FEATURES),
    )
    scores = {
        "numeric": numeric.select("feature", F.col("mi").alias("score")),
        "categorical": categorical.select(
            "feature", F.col("mi_level_mean").alias("score")
        ),
    }
    ranked = top_rows(
        union_with_source(scores, "kind"),
        _feature_rank_order("score"),
        len(RANKED_FEATURES),
    )
    rank_in_kind = F.row_number().over(Window.partitionBy("kind").orderBy("rank"))
    is_top = (F.col("kind") == "numeric") & (rank_in_kind <= TOP_NUMERIC)
    return ranked.select(
        "feature", "kind", "score", "rank", is_top.alias("top_numeric")
    )


def top_numeric_features(rows: DataFrame, limit: int = TOP_NUMERIC) -> list[str]:
    """Return the names of the top numeric features, by descending mutual information."""
    top_features = (
        binned_information(rows).orderBy(_feature_rank_order("mi")).limit(limit)
    )
    return [row.feature for row in top_features.collect()]


def riskiest_levels(rows: DataFrame) -> DataFrame:
    """Return the levels with the highest fraud rate in the most informative categorical feature."""
    scores = categorical_information(rows, RANKED_CATEGORICAL_FEATURES)
    rank_order = [F.round("mi_level_mean", 14).desc_nulls_last(), "feature"]
    feature = scores.orderBy(rank_order).first().feature
    top_levels = highest_rates(rows.withColumnRenamed(feature, "level"), "level")
    return top_levels.select(
        "rank", F.lit(feature).alias("feature"), *top_levels.columns[1:]
    )


def _feature_rank_order(score_column: str) -> list[Column]:
    """Return the feature sort order. Scores that differ only by rounding error count as tied."""
    return [F.round(score_column, 12).desc_nulls_last(), F.asc("feature")]


def _weighted_entropy(frauds: Column, legit: Column) -> Column:
    """Return the label entropy of a group, multiplied by the group's row count."""
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(frauds + legit, count))).otherwise(
            0.0
        )
        for count in (frauds, legit)
    )


def _mutual_information() -> Column:
    """Aggregate a feature's contingency table into label entropy minus conditional entropy."""
    frauds = F.sum("n_frauds")
    legit = F.sum("n_legit")
    conditional_entropy = F.sum(_weighted_entropy(F.col("n_frauds"), F.col("n_legit")))
    return F.greatest(
        _weighted_entropy(frauds, legit) - conditional_entropy, F.lit(0.0)
    ) / (frauds + legit)
