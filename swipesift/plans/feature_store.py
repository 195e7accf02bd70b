"""A persisted table of card features, updated incrementally as new deliveries are merged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import HOLDER_POSITION, with_card_features
from swipesift.features.row_level import with_time
from swipesift.operators.lookup import semi_join
from swipesift.sources.keyed_tables import KeyedTable
from swipesift.sources.versions import OutputFolder
from swipesift.sources.workspace import materialize

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("split", "row_id")
_SOURCE_COLUMNS = ("row_id", "cc_num", "unix_time", "amt", *HOLDER_POSITION)


class CardFeatureTable:
    """Velocity and z-score features computed over the combined history of all deliveries.

    Rows are keyed by `split` (the delivery name) and `row_id`. Rows with the same timestamp, to
    the second, are sorted in delivery order.
    """

    def __init__(self, output: OutputFolder) -> None:
        self._table = KeyedTable(output, _KEY_COLUMNS)

    def deliveries(self) -> list[str]:
        """Return the names of the deliveries merged so far, in order."""
        return self._table.note().get("deliveries", [])

    def read(self) -> DataFrame:
        """Return the current features."""
        return self._table.read()

    def merge(self, delivery_name: str, transactions: DataFrame) -> None:
        """Upsert a delivery and recompute the features of affected cards in a single commit.

        A new amount changes its card's mean, and therefore every z-score for that card. Other
        cards are neither shuffled nor rewritten. Merging a delivery again inserts new rows and
        updates changed ones; rows missing from the new version are not deleted.
        """
        merged_deliveries = self.deliveries()
        deliveries = (
            merged_deliveries
            if delivery_name in merged_deliveries
            else [*merged_deliveries, delivery_name]
        )
        updates_df = with_time(transactions).select(
            F.lit(delivery_name).alias("split"),
            F.lit(deliveries.index(delivery_name)).alias("delivery_no"),
            *_SOURCE_COLUMNS
        )
        if merged_deliveries:
            existing_df = self.read().select(updates_df.columns)
            affected_cards = updates_df.select("cc_num")
            if delivery_name in merged_deliveries:
                previous_df = existing_df.where(F.col("split") == delivery_name)
                updates_df = materialize(
                    updates_df.subtract(previous_df), "changed-rows"
                )
                if updates_df.isEmpty():
                    log.info(
                        "All rows of the delivery '%s' have been merged already",
                        delivery_name,
                    )
                    return
                # An update may change a row's card number, which affects both the old and new card.
                affected_cards = updates_df.union(
                    previous_df.join(updates_df, "row_id", "left_semi")
                ).select("cc_num")
                existing_df = existing_df.join(
                    updates_df, list(_KEY_COLUMNS), "left_anti"
                )
            updates_df = materialize(
                updates_df.unionByName(
                    semi_join(existing_df, affected_cards, "row_id")
                ),
                "affected-rows",
            )
        features_df = with_card_features(
            updates_df, tie_break=["delivery_no", "row_id"]
        )
        self._table.upsert(features_df, deliveries=deliveries)
