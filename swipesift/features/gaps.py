"""Impute missing numeric values by interpolating over each card's transaction history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import card_sequences, when_time_valid
from swipesift.functions.clock import SECONDS_PER_HOUR
from swipesift.operators import quantiles
from swipesift.operators.frames import any_null
from swipesift.operators.sequences import (
    Sequences,
    WindowFrame,
    max_of,
    min_of,
    position,
)
from swipesift.session import run_concurrently_as_list
from swipesift.sources.workspace import materialize

INTERPOLATION_COLUMNS = ("amt", "lat", "long", "merch_lat", "merch_long")


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has at least one non-null value."""
    return quantiles.compute_medians(rows, columns)


def interpolate(
    transactions: DataFrame, columns: Sequence[str] = INTERPOLATION_COLUMNS
) -> DataFrame:
    """Return `row_id`, the imputed `columns` and `time_diff_hours`, and the count `n_filled`.

    Nulls between two non-null values of a card are linearly interpolated by row position. Leading
    and trailing nulls take the nearest non-null value. Interpolation never crosses cards: any
    remaining nulls fall back to the column's global median.
    """
    placed = materialize(_with_card_position(transactions, columns), "placed")
    names = [*columns, "time_diff_hours"]
    medians, with_neighbours = run_concurrently_as_list(
        placed.sparkSession,
        partial(column_medians, placed, names),
        partial(_with_nearest_non_null, placed.where("is_near_gap"), names),
    )
    n_filled = sum((F.isnull(name).cast("int") for name in medians), F.lit(0))
    imputed = with_neighbours.select(
        "row_id",
        *(
            F.coalesce(name, _interpolated_value(name), F.lit(medians.get(name))).alias(
                name
            )
            for name in names
        ),
        n_filled.alias("n_filled"),
    )
    unchanged = placed.where(~F.col("is_near_gap")).select(
        "row_id", *names, F.lit(0).alias("n_filled")
    )
    return unchanged.unionByName(imputed)


def _with_card_position(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `place`, the row number per card. Only rows with or next to a null need further work."""
    history = card_sequences(transactions, ["unix_time"]).with_previous("previous")
    history = history.with_measures(place=position()).with_vicinity(
        "is_near", any_null(columns)
    )
    card_key = when_time_valid(F.col("cc_num"))
    time_diff_hours = (
        F.col("unix_time") - F.col("previous.unix_time")
    ) / SECONDS_PER_HOUR
    # `time_diff_hours` is null on a card's first row and is backfilled from the second.
    is_near_gap = F.col("is_near") | card_key.isNull() | (F.col("place") <= 2)
    return history.rows().select(
        "row_id",
        card_key.alias("cc_num"),
        when_time_valid(F.col("place")).alias("place"),
        *columns,
        time_diff_hours.alias("time_diff_hours"),
        is_near_gap.alias("is_near_gap"),
    )


def _with_nearest_non_null(placed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each column's previous and next non-null values, with their row positions."""
    neighbour_exprs = {}
    for name in names:
        known_point = F.when(
            F.isnotnull(name), F.struct("place", F.col(name).alias("value"))
        )
        neighbour_exprs[f"{name}_before"] = max_of(known_point, WindowFrame.BEFORE)
        neighbour_exprs[f"{name}_after"] = min_of(known_point, WindowFrame.AFTER)
    history = Sequences.of(placed, ["cc_num"], [F.coalesce("place", "row_id")])
    return history.with_measures(**neighbour_exprs).rows()


def _interpolated_value(name: str) -> Column:
    before = F.col(f"{name}_before")
    after = F.col(f"{name}_after")
    fraction = (F.col("place") - before["place"]) / (after["place"] - before["place"])
    interpolated = before["value"] + (after["value"] - before["value"]) * fraction
    return F.coalesce(interpolated, before["value"], after["value"])
