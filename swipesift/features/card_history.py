"""Window features over each card's transaction history.

Each function shuffles once, by card and time slice, so a skewed key (such as a company card with
a third of all rows) is split across as many tasks as needed. Inputs must have `unix_time`.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesift.features import spending
from swipesift.features.row_level import (
    AGE_AS_OF,
    with_row_features_from_parsed_time,
    with_time,
)
from swipesift.functions import money
from swipesift.functions.clock import SECONDS_PER_HOUR
from swipesift.functions.geo import haversine_km
from swipesift.operators.frames import add_codegen_barrier, records
from swipesift.operators.sequences import (
    WindowAggregate,
    Sequences,
    WindowFrame,
    sum_of,
)

IMPOSSIBLE_SPEED_KMH = 1000.0
HOLDER_POSITION = ("lat", "long")
SHOP_POSITION = ("merch_lat", "merch_long")
RECENT_HOURS = {"24h": 24, "7d": 168}
VELOCITY_COLUMNS = (
    "prev_lat",
    "prev_long",
    "prev_unix_time",
    "time_diff_hours",
    "transaction_distance_km",
    "transaction_velocity_kmh",
    "impossible_velocity",
)

_AFTER_ALL_TIMES = 2**62

# The only columns needed from a row to compute features for the card's other rows.
_HISTORY_COLUMNS = ("row_id", "cc_num", "unix_time", "amt", *HOLDER_POSITION)


def time_order(tie_break: Sequence[str] = ("row_id",)) -> list[Column]:
    """Return the transaction sort order: time (invalid times last), then `tie_break`."""
    return [F.coalesce("unix_time", F.lit(_AFTER_ALL_TIMES)), *map(F.col, tie_break)]


def card_sequences(
    transactions: DataFrame,
    remember: Sequence[str] = (),
    tie_break: Sequence[str] = ("row_id",),
) -> Sequences:
    """Partition transactions by card and order them by time, then `tie_break`.

    Rows without a valid time sort last. They are included in per-card aggregates, but never
    precede a row with a valid time.
    """
    return Sequences.of(transactions, ["cc_num"], time_order(tie_break), remember)


def when_time_valid(value: Column) -> Column:
    """Return `value` for rows with a valid time, and null for the rest, which cannot be ordered."""
    return F.when(F.col("unix_time").isNotNull(), value)


def with_velocity(
    transactions: DataFrame,
    position_columns: tuple[str, str] = HOLDER_POSITION,
    id_column: str = "row_id",
    remember: Sequence[str] = (),
) -> DataFrame:
    """Add the `VELOCITY_COLUMNS`: elapsed time, distance and speed since the card's previous row.

    Also adds a `previous` struct with that row's time, position and `remember` columns.
    """
    history = card_sequences(
        transactions, ["unix_time", *position_columns, *remember], [id_column]
    )
    return _with_velocity_metrics(
        history.with_previous("previous").rows(), position_columns
    )


def with_card_zscore(transactions: DataFrame) -> DataFrame:
    """Add the `spending.ZSCORE_COLUMNS`, computed over all of the card's amounts."""
    sequences = Sequences.of(transactions, ["cc_num"], [F.col("row_id")])
    return _with_zscore_from_moments(
        sequences.with_measures(**_moments(WindowFrame.WHOLE)).rows()
    )


def with_past_zscore(transactions: DataFrame) -> DataFrame:
    """Add `n_prior` and the z-score columns from earlier rows only, to avoid look-ahead bias."""
    moments_df = (
        card_sequences(transactions)
        .with_measures(**_moments(WindowFrame.BEFORE))
        .rows()
    )
    n_prior = F.coalesce(when_time_valid(F.col("n_amounts")), F.lit(0))
    return _with_zscore_from_moments(
        moments_df.withColumns({"n_amounts": n_prior, "n_prior": n_prior})
    )


def with_card_features(
    transactions: DataFrame, tie_break: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add the velocity and z-score columns using a single shuffle, sort and window."""
    history = card_sequences(transactions, ["unix_time", *HOLDER_POSITION], tie_break)
    totals = _card_totals()
    df = _with_velocity_metrics(
        history.with_previous("previous", **totals).rows(), HOLDER_POSITION
    )
    return _with_zscore_from_totals(df.drop("previous"), list(totals))


def with_all_features(
    raw: DataFrame, age_as_of: datetime.date = AGE_AS_OF, kept: Column | None = None
) -> DataFrame:
    """Add all model features to raw transactions, computing row-level ones after the shuffle.

    `kept` is an optional filter on the output. History features are still computed over all rows.
    """
    parsed_df = with_time(raw)
    history_df = (
        with_card_features(parsed_df)
        if kept is None
        else _filter_with_card_features(parsed_df, kept)
    )
    features_df = with_row_features_from_parsed_time(
        add_codegen_barrier(history_df), age_as_of
    )
    return features_df.select(
        *raw.columns, *(c for c in features_df.columns if c not in raw.columns)
    )


def compute_recent_activity(
    transactions: DataFrame, hours: Mapping[str, int] = RECENT_HOURS
) -> DataFrame:
    """Compute the card's transaction count and total amount in each lookback period, per row_id.

    A sliding window frame would take quadratic time on high-volume cards. Instead, a transaction
    is added to a running total at its timestamp and subtracted one period later. Each row reads
    the total before any updates in the same second are applied.
    """

    def build_event(
        delay_hours: int, deltas: Mapping[str, int]
    ) -> dict[str, Column | int]:
        event_time = F.col("unix_time") + delay_hours * SECONDS_PER_HOUR
        signs = {f"sign_{period}": deltas.get(period, 0) for period in hours}
        return {"at": event_time, "is_change": bool(deltas), **signs}

    read_event = build_event(0, {})
    add_event = build_event(0, dict.fromkeys(hours, 1))
    expiry_events = [
        build_event(length, {period: -1}) for period, length in hours.items()
    ]
    events_df = transactions.select(
        "row_id",
        "unix_time",
        when_time_valid(F.col("cc_num")).alias("cc_num"),
        money.to_cents(F.col("amt")).alias("cents"),
    ).select(
        "row_id", "cc_num", "cents", records([read_event, add_event, *expiry_events])
    )

    totals, output_columns = {}, []
    for period in hours:
        sign = F.col(f"sign_{period}")
        count_column = f"n_{period}"
        amount_column = f"amt_{period}"
        totals[count_column] = sum_of(sign, WindowFrame.THROUGH)
        totals[amount_column] = sum_of(sign * F.col("cents"), WindowFrame.THROUGH)
        output_columns += [
            count_column,
            money.from_cents(F.col(amount_column)).alias(amount_column),
        ]
    order = [F.col("at"), F.col("is_change"), F.col("row_id")]
    n_events = transactions.count() * (2 + len(hours))
    sequences = Sequences.of(
        events_df, ["cc_num"], order, n_rows=n_events
    ).with_measures(**totals)
    return sequences.rows().where(~F.col("is_change")).select("row_id", *output_columns)


def _filter_with_card_features(df: DataFrame, kept: Column) -> DataFrame:
    """Return rows matching `kept` with card features; other rows shuffle only history columns."""
    payload = F.when(kept, F.struct(*df.drop(*_HISTORY_COLUMNS).columns))
    pruned_df = df.select(*_HISTORY_COLUMNS, payload.alias("_rest"))
    filtered_df = with_card_features(pruned_df).where(F.isnotnull("_rest"))
    feature_columns = filtered_df.drop(*pruned_df.columns).columns
    return filtered_df.select("*", "_rest.*").select(*df.columns, *feature_columns)


def _moments(frame: WindowFrame) -> dict[str, WindowAggregate]:
    return {
        name: sum_of(term, frame)
        for name, term in money.moment_terms(F.col("amt")).items()
    }


def _card_totals() -> dict[str, WindowAggregate]:
    """Return the per-card aggregates in the argument order of `money.stddev_from_parts`."""
    amount = F.col("amt")
    high, low, large = money.square_parts(amount)
    return {
        "n_amounts": WindowAggregate(amount, WindowFrame.WHOLE, F.count, F.coalesce),
        "sum_cents": sum_of(money.to_cents(amount), WindowFrame.WHOLE),
        "high_squares": sum_of(high, WindowFrame.WHOLE),
        "low_squares": sum_of(low, WindowFrame.WHOLE),
        "large_squares": WindowAggregate(large, WindowFrame.WHOLE, F.sum, F.coalesce),
    }


def _with_zscore_from_totals(df: DataFrame, total_columns: Sequence[str]) -> DataFrame:
    n, cents, *squares = map(F.col, total_columns)
    amount_stats = {
        "avg_amt": money.mean_amount(n, cents),
        "stddev_amt": money.stddev_from_parts(n, cents, *squares),
    }
    return spending.with_zscore(df.withColumns(amount_stats)).drop(*total_columns)


def _with_zscore_from_moments(df: DataFrame) -> DataFrame:
    return spending.with_zscore(spending.with_mean_and_stddev(df)).drop(
        *spending.MOMENTS
    )


def _with_velocity_metrics(
    df: DataFrame, position_columns: tuple[str, str]
) -> DataFrame:
    lat, long = position_columns
    df = df.withColumn("previous", when_time_valid(F.col("previous")))
    previous = F.col("previous")
    df = df.withColumns(
        {
            "prev_lat": previous[lat],
            "prev_long": previous[long],
            "prev_unix_time": previous["unix_time"],
            "time_diff_hours": (F.col("unix_time") - previous["unix_time"])
            / SECONDS_PER_HOUR,
            "transaction_distance_km": haversine_km(
                previous[lat], previous[long], F.col(lat), F.col(long)
            ),
        }
    )
    speed = F.try_divide("transaction_distance_km", "time_diff_hours")
    return df.withColumns(
        {
            "transaction_velocity_kmh": speed,
            "impossible_velocity": F.when(speed > IMPOSSIBLE_SPEED_KMH, 1).otherwise(0),
        }
    )
