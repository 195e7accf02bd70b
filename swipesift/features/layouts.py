"""Input layouts that define each model's features and how they are encoded."""

import datetime
from dataclasses import dataclass

from swipesift.features.row_level import AGE_AS_OF
from swipesift.features.scaler import scaled_name
from swipesift.features.spending import ZSCORE_COLUMNS


@dataclass(frozen=True)
class InputLayout:
    """Model inputs in vector order: one-hot blocks, scaled columns, then unscaled columns.

    With `levels_before_balancing`, the one-hot blocks also include levels dropped by undersampling.
    """

    one_hot: tuple[str, ...]
    scaled: tuple[str, ...]
    unscaled: tuple[str, ...]
    age_as_of: datetime.date = AGE_AS_OF
    levels_before_balancing: bool = False

    @property
    def source_columns(self) -> list[str]:
        """The feature columns required to build the model inputs."""
        return [*self.one_hot, *self.scaled, *self.unscaled]

    @property
    def numeric_inputs(self) -> list[str]:
        """The names of the numeric inputs, which follow the one-hot blocks."""
        return [*map(scaled_name, self.scaled), *self.unscaled]

    def to_json(self) -> dict:
        """Return the layout as a JSON-serializable dict."""
        return {**vars(self), "age_as_of": self.age_as_of.isoformat()}

    @classmethod
    def from_json(cls, payload: dict) -> "InputLayout":
        """Build a layout from the output of `to_json`."""
        groups = (tuple(payload[group]) for group in ("one_hot", "scaled", "unscaled"))
        age_as_of = datetime.date.fromisoformat(payload["age_as_of"])
        return cls(*groups, age_as_of, payload["levels_before_balancing"])


# Categorical columns that describe the cardholder.
CARDHOLDER_CATEGORICAL_FEATURES = ("gender", "job", "city")

# Location and time features of the current and previous transactions.
LOCATION_TIME_FEATURES = (
    "lat",
    "long",
    "city_pop",
    "unix_time",
    "merch_lat",
    "merch_long",
    "distance_km",
    "prev_lat",
    "prev_long",
    "prev_unix_time",
    "time_diff_hours",
)

# Features left unscaled so that tree split thresholds stay interpretable.
BEHAVIOURAL_FEATURES = (
    "amt",
    "hour_of_day",
    "day_of_week",
    "month",
    "first_digit",
    "last_digit",
    "transaction_velocity_kmh",
    "impossible_velocity",
    *ZSCORE_COLUMNS,
    "idade",
)

# Layout for the four standard models.
STANDARD = InputLayout(
    CARDHOLDER_CATEGORICAL_FEATURES,
    ("zip", *LOCATION_TIME_FEATURES),
    BEHAVIOURAL_FEATURES,
)

# Layout for the model studies: no scaling, with ages computed as of 2021-01-01.
UNSCALED = InputLayout(
    one_hot=CARDHOLDER_CATEGORICAL_FEATURES,
    scaled=(),
    unscaled=(*BEHAVIOURAL_FEATURES, *LOCATION_TIME_FEATURES),
    age_as_of=datetime.date(2021, 1, 1),
    levels_before_balancing=True,
)

# Features available in real time: the transaction's own fields and its card's stored profile.
LIVE = InputLayout(
    one_hot=("category",),
    scaled=(),
    unscaled=("amt", "hour_of_day", "day_of_week", "is_night", "distance_km", "idade")
    + ZSCORE_COLUMNS,
)

# Layout for two-stage screening. The threshold must generalize to later months and new cards,
# so dates and the cardholder's job and home location are excluded.
SCREENING = InputLayout(
    one_hot=LIVE.one_hot,
    scaled=(),
    unscaled=(*LIVE.unscaled, "time_diff_hours", "transaction_velocity_kmh"),
)
