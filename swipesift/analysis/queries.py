"""Exploratory data analysis queries. Each takes a SparkSession and a data directory path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.analysis import (
    columns,
    correlation,
    distributions,
    drift,
    fraud_rates,
    information,
    neighbours,
    profile,
    rings,
    time_series,
)
from swipesift.features.card_history import with_all_features
from swipesift.features.row_level import with_row_features, with_time
from swipesift.functions.labels import LABEL
from swipesift.functions.numeric import percent
from swipesift.operators.series import Series
from swipesift.sources.tables import read_splits, read_table, read_train
from swipesift.sources.versions import start_run
from swipesift.sources.workspace import materialize

CASE_NUMBER_DIGITS = 7


def _read_train_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_features(read_train(spark, data_dir))


def _materialize_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Materialize the label and `features` so multi-pass queries compute them only once."""
    return materialize(
        _read_train_with_features(spark, data_dir).select(LABEL, *features), "features"
    )


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.daily_counts(with_time(read_train(spark, data_dir)))


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows, columns and duplicate rows per split, and report each column's type."""
    splits = read_splits(spark, data_dir)
    with start_run(spark, output_dir, "table-profile") as run:
        run.report("columns", profile.column_overview(profile.profile_splits(splits)))
    return profile.table_sizes(splits)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, null count and non-null count per split."""
    return profile.column_overview(profile.profile_splits(read_splits(spark, data_dir)))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage of each column with missing values, per split."""
    return profile.missing_values(profile.profile_splits(read_splits(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each split."""
    return profile.class_shares(profile.profile_splits(read_splits(spark, data_dir)))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of numeric columns."""
    numeric_columns = [*columns.NUMERIC_COLUMNS, LABEL]
    return distributions.describe(
        Series.of(read_train(spark, data_dir), numeric_columns, "column_name")
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each text column."""
    return profile.describe_text(read_train(spark, data_dir), columns.TEXT_COLUMNS)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of amount, merchant distance and age per class."""
    rows = _materialize_features(spark, data_dir, columns.CLASS_COMPARISON_FEATURES)
    return distributions.describe(
        distributions.build_series_by_class(rows, columns.CLASS_COMPARISON_FEATURES)
    )


def top_levels_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build categorical frequency tables, with one row for rare values and one for nulls."""
    return profile.category_frequencies(
        read_train(spark, data_dir), columns.CATEGORY_COLUMNS
    )


def format_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag review case numbers that are not seven digits, and report the totals."""
    cases = (
        read_table(spark, data_dir, "fraud_reviews")
        .select("review_id", "case_no")
        .distinct()
    )
    flagged = profile.with_code_flags(cases, "case_no", CASE_NUMBER_DIGITS)
    totals = (
        F.count_if(flag).alias(f"n_{flag}") for flag in ("wrong_length", "non_numeric")
    )
    with start_run(spark, output_dir, "format-violations") as run:
        run.report("totals", flagged.agg(F.count("*").alias("n"), *totals))
    return flagged


def sigma_clip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set amounts far from the overall mean to null, and report the outlier count."""
    clipped = distributions.with_sigma_clip(read_train(spark, data_dir), "amt")
    n_amounts = F.count("amt")
    n_outliers = F.count_if("is_outlier")
    totals = clipped.agg(
        n_amounts.alias("n_amounts"),
        n_outliers.alias("n_outliers"),
        percent(n_outliers, n_amounts).alias("outlier_pct"),
    )
    with start_run(spark, output_dir, "sigma-clip") as run:
        run.report("outliers", totals)
    return clipped.select(
        "row_id", "lower_limit", "upper_limit", "is_outlier", "amt_clipped"
    )


def numeric_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe long-tailed features excluding outliers, and write histogram and box-plot data."""
    rows = _materialize_features(spark, data_dir, columns.LONG_TAILED_FEATURES)
    tables = distributions.describe_without_outliers(
        Series.of(rows, columns.LONG_TAILED_FEATURES)
    )
    with start_run(spark, output_dir, "numeric-profile") as run:
        run.write("histogram", tables["histogram"])
        run.write("boxplot", tables["boxplot"])
    return tables["summary"]


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density histograms of amount, merchant distance and age on shared bins."""
    series = distributions.build_series_by_class(
        _read_train_with_features(spark, data_dir), columns.CLASS_COMPARISON_FEATURES
    )
    return distributions.histogram(series)


def class_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the amount per class."""
    return distributions.amount_boxplot(read_train(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric columns in one pass, within 0.05% of the true rank."""
    return distributions.estimate_quantiles(
        read_train(spark, data_dir), columns.NUMERIC_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cards, timestamps, jobs and locations, per split and overall."""
    column_names = (
        "cc_num",
        "trans_date_trans_time",
        "category",
        "job",
        "city",
        "state",
        "zip",
        "dob",
    )
    return profile.estimate_distinct(read_splits(spark, data_dir), column_names)


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume and fraud rate by hour of the day."""
    return fraud_rates.fraud_rates(
        _read_train_with_features(spark, data_dir), ["hour_of_day"]
    )


def fraud_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume and fraud rate by day of the week."""
    return fraud_rates.rates_by_weekday(_read_train_with_features(spark, data_dir))


def top_fraud_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the highest fraud rate."""
    return fraud_rates.highest_rates(read_train(spark, data_dir), "state")


def top_fraud_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 levels by fraud rate for the most informative categorical feature."""
    return information.riskiest_levels(read_train(spark, data_dir))


def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading digits of fraudulent and legitimate amounts with Benford's law."""
    return fraud_rates.first_digit_shares(_read_train_with_features(spark, data_dir))


def last_digit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last-digit distribution of fraudulent and legitimate amounts."""
    return fraud_rates.last_digit_shares(_read_train_with_features(spark, data_dir))


def flag_fraud_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the impossible-speed and amount-outlier flags separately against the label."""
    return fraud_rates.flag_crosstab(with_all_features(read_train(spark, data_dir)))


def joint_flag_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each combination of the speed flag and the amount flag."""
    features_df = with_all_features(read_train(spark, data_dir))
    return fraud_rates.fraud_rates(features_df, fraud_rates.WARNING_FLAGS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among numeric features, ranked by correlation with the label."""
    return correlation.correlations(_read_train_with_features(spark, data_dir))


def mi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between each categorical column and the label."""
    return information.categorical_information(read_train(spark, data_dir))


def mi_numeric_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between each numeric feature and the label, using 20 bins."""
    return information.binned_information(
        _materialize_features(spark, data_dir, information.NUMERIC_FEATURES)
    )


def mi_numeric_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information between each numeric feature and the label, using k-NN."""
    return neighbours.estimate_knn_mutual_information(
        _read_train_with_features(spark, data_dir)
    )


def mi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric and categorical features by mutual information with the label."""
    return information.feature_ranking(
        _materialize_features(spark, data_dir, information.RANKED_FEATURES)
    )


def top_feature_pair_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 2D histograms for each pair of the five most informative features."""
    rows = _materialize_features(spark, data_dir, information.NUMERIC_FEATURES)
    return distributions.compute_pair_histograms(
        rows, information.top_numeric_features(rows)
    )


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day, month and year."""
    return time_series.counts_by_period(_read_daily_counts(spark, data_dir))


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's time range and its number of missing or invalid timestamps."""
    splits = read_splits(spark, data_dir)
    return time_series.time_spans(
        {split: with_time(rows) for split, rows in splits.items()}
    )


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts with their trailing 30-day average."""
    return time_series.with_moving_average(_read_daily_counts(spark, data_dir))


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing average over 30 calendar days, counting missing days as 0."""
    return time_series.with_moving_average(
        time_series.fill_missing_days(_read_daily_counts(spark, data_dir))
    )


def daily_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of the daily counts."""
    return time_series.autocorrelations(_read_daily_counts(spark, data_dir))


def daily_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily counts for stationarity with the augmented Dickey-Fuller test."""
    return time_series.check_stationarity(_read_daily_counts(spark, data_dir)).drop(
        "p_value"
    )


def daily_stationarity_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the augmented Dickey-Fuller statistic and p-value for the daily counts."""
    adf_result = time_series.check_stationarity(_read_daily_counts(spark, data_dir))
    return adf_result.select("n_days", "adf_statistic", "p_value")


def fraud_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of defrauded cards, linked directly or transitively by shared merchants."""
    return rings.find_fraud_rings(read_train(spark, data_dir))


def feature_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's drift from the training set for each month of the hold-out set."""
    splits = {
        name: with_row_features(rows)
        for name, rows in read_splits(spark, data_dir).items()
    }
    with start_run(spark, output_dir, "drift") as run:
        return run.report(
            "drift", drift.compute_monthly_drift(splits["train"], splits["test"])
        )
