"""Historical spending features by merchant category, per card and across all cards.

Only strictly earlier seconds count, so later rows never change a row's features. There are only
a few dozen categories, so each is partitioned into time slices to avoid skew, as high-volume
cards are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import when_time_valid
from swipesift.functions import money
from swipesift.functions.clock import SECONDS_PER_HOUR
from swipesift.functions.text import null_safe_key
from swipesift.operators.sequences import (
    WindowAggregate,
    Sequences,
    WindowFrame,
    max_of,
    sum_of,
)
from swipesift.sources.workspace import materialize


def compute_spend_patterns(transactions: DataFrame) -> DataFrame:
    """Compute category spending history features per row_id. The input must have `unix_time`.

    `n_prior`, `card_category_avg` and `hours_since` describe the card's earlier transactions in
    the category, and `category_share` is their share of all its earlier transactions.
    `category_avg` is the category's mean earlier amount across all cards. Null is treated as a
    separate category. Rows without a card get only `category_avg`, and rows without a valid time
    get null for every feature.
    """
    df = transactions.select(
        "row_id",
        F.coalesce("unix_time", F.lit(0)).alias("second"),
        when_time_valid(F.col("cc_num")).alias("card"),
        when_time_valid(null_safe_key(F.col("category"))).alias("category"),
        money.to_cents(F.col("amt")).alias("cents"),
    )
    n_rows = sum_of(F.lit(1), WindowFrame.EARLIER)
    n_amounts = sum_of(F.isnotnull("cents").cast("long"), WindowFrame.EARLIER)
    sum_cents = sum_of(F.col("cents"), WindowFrame.EARLIER)
    latest_time = max_of(F.col("second"), WindowFrame.EARLIER)

    df = materialize(_with_history(df, ["card"], n_of_card=n_rows), "card-counts")
    df = _with_history(df, ["category"], n_of_all=n_amounts, cents_of_all=sum_cents)
    card_category_aggs = {
        "n_prior": n_rows,
        "n_own": n_amounts,
        "own_cents": sum_cents,
        "latest": latest_time,
    }
    return _with_history(
        materialize(df, "category-sums"), ["card", "category"], **card_category_aggs
    ).select(
        "row_id",
        "n_prior",
        money.mean_amount(F.col("n_own"), F.col("own_cents")).alias(
            "card_category_avg"
        ),
        ((F.col("second") - F.col("latest")) / SECONDS_PER_HOUR).alias("hours_since"),
        F.try_divide("n_prior", "n_of_card").alias("category_share"),
        money.mean_amount(F.col("n_of_all"), F.col("cents_of_all")).alias(
            "category_avg"
        ),
    )


def _with_history(
    df: DataFrame, keys: Sequence[str], **aggregates: WindowAggregate
) -> DataFrame:
    sequences = Sequences.of(df, keys, [F.col("second")]).scattering_ties("row_id")
    return sequences.with_measures(**aggregates).rows()
