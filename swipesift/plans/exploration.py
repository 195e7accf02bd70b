"""The full exploratory data analysis as a single job."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from swipesift.analysis import (
    columns,
    correlation,
    distributions,
    fraud_rates,
    information,
    profile,
    time_series,
)
from swipesift.features.row_level import with_row_features, with_time
from swipesift.functions.labels import LABEL
from swipesift.operators.frames import create_local_table, collect_as_local_table
from swipesift.operators.series import Series
from swipesift.session import run_concurrently_as_list
from swipesift.sources.versions import OutputVersion
from swipesift.sources.workspace import materialize

_ANALYSED_COLUMNS = (
    LABEL,
    "transaction_timestamp",
    "state",
    "idade",
    "first_significant_digit",
    *information.RANKED_FEATURES,
)


def write_report(
    raw_splits: Mapping[str, DataFrame], output: OutputVersion
) -> DataFrame:
    """Write one table per report section and return the written tables' row and column counts."""

    def write_section(
        name: str, build: Callable[[], DataFrame]
    ) -> tuple[str, int, int]:
        written_df = output.write(name, build())
        return name, written_df.count(), len(written_df.columns)

    sizes = run_concurrently_as_list(
        output.spark,
        *(
            partial(write_section, *section)
            for section in _get_section_builders(raw_splits).items()
        )
    )
    return create_local_table(
        output.spark, sizes, "section string, n_rows bigint, n_columns int"
    )


def _get_section_builders(
    raw_splits: Mapping[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report section, slowest first.

    Time features, distances and daily counts are computed once and shared between sections.
    """
    train_df = raw_splits["train"]
    features_df = materialize(
        with_row_features(train_df).select(*_ANALYSED_COLUMNS), "analysed"
    )
    daily_df = collect_as_local_table(time_series.daily_counts(features_df))
    numeric_series = Series.of(
        train_df, [*columns.NUMERIC_COLUMNS, LABEL], "column_name"
    )
    series_by_class = distributions.build_series_by_class(
        features_df, columns.CLASS_COMPARISON_FEATURES
    )
    timestamped_splits = {split: with_time(df) for split, df in raw_splits.items()} | {
        "train": features_df
    }
    return {
        "mi_ranking": partial(information.feature_ranking, features_df),
        "describe_by_class": partial(distributions.describe, series_by_class),
        "describe_numeric": partial(distributions.describe, numeric_series),
        "class_boxplot": partial(distributions.amount_boxplot, train_df),
        "class_histogram": partial(distributions.histogram, series_by_class),
        "correlation_matrix": partial(correlation.correlations, features_df),
        "table_profile": partial(profile.table_sizes, raw_splits),
        "missing_profile": partial(
            profile.missing_values, profile.profile_splits(raw_splits)
        ),
        "describe_categorical": partial(
            profile.describe_text, train_df, columns.TEXT_COLUMNS
        ),
        "class_balance": partial(
            profile.class_shares, profile.profile_splits(raw_splits)
        ),
        "top_fraud_levels": partial(information.riskiest_levels, features_df),
        "top_fraud_states": partial(fraud_rates.highest_rates, features_df, "state"),
        "fraud_rate_by_hour": partial(
            fraud_rates.fraud_rates, features_df, ["hour_of_day"]
        ),
        "fraud_rate_by_weekday": partial(fraud_rates.rates_by_weekday, features_df),
        "benford_first_digit": partial(fraud_rates.first_digit_shares, features_df),
        "last_digit_distribution": partial(fraud_rates.last_digit_shares, features_df),
        "series_span": partial(time_series.time_spans, timestamped_splits),
        "calendar_counts": partial(time_series.counts_by_period, daily_df),
        "daily_moving_average": partial(time_series.with_moving_average, daily_df),
        "daily_autocorrelation": partial(time_series.autocorrelations, daily_df),
        "daily_stationarity_test": lambda: time_series.check_stationarity(
            daily_df
        ).drop("p_value"),
    }
