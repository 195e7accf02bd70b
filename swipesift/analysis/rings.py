"""Fraud rings: connected components of cards linked by fraud at the same merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.features.card_history import SHOP_POSITION
from swipesift.functions.labels import is_fraud
from swipesift.operators.components import connected_components
from swipesift.operators.lookup import lookup_join
from swipesift.sources.workspace import materialize


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Return each defrauded card's fraud count and its ring's ID, card count and fraud count.

    The ring ID is its lowest card number. Each card is linked only to the lowest card number
    defrauded at the same merchant. This yields the same components as linking every pair, with
    at most one edge per fraud regardless of merchant volume.
    """
    frauds = transactions.where(is_fraud() & F.col("cc_num").isNotNull())
    fraud_counts = frauds.groupBy(F.col("cc_num").alias("node"), *SHOP_POSITION).count()
    fraud_counts = materialize(fraud_counts, "fraud-visits")

    with_location = fraud_counts.dropna(subset=SHOP_POSITION)
    hubs = with_location.groupBy(*SHOP_POSITION).agg(F.min("node").alias("b"))
    edges = lookup_join(with_location, hubs, SHOP_POSITION, "node").select(
        F.col("node").alias("a"), "b"
    )
    nodes = fraud_counts.groupBy("node").agg(F.sum("count").alias("n_frauds"))

    components = connected_components(nodes, edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_cards"),
        F.sum("n_frauds").alias("group_frauds"),
    )
    return lookup_join(components, component_stats, ["component"], "node").select(
        F.col("node").alias("cc_num"),
        "n_frauds",
        "group_id",
        "group_cards",
        "group_frauds",
    )
