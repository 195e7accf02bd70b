"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). The graph shrinks by a constant factor per step, so even a long chain takes a
logarithmic number of steps, and the edge count never exceeds that of the input.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.operators.lookup import BYTES_PER_FIELD, lookup_join
from swipesift.sources.workspace import materialize


class _ComponentMapping(NamedTuple):
    """A materialized lookup table from `node` to `component`, with at most `most_nodes` rows."""

    table: DataFrame
    most_nodes: int

    def apply(self, df: DataFrame, column: str, salt_column: str) -> DataFrame:
        """Replace the nodes in `column` with their components, leaving unmapped nodes unchanged."""
        lookup_df = self.table.select(
            F.col("node").alias(column), F.col("component").alias("_new")
        )
        joined_df = lookup_join(
            df, lookup_df, [column], salt_column, 2 * BYTES_PER_FIELD * self.most_nodes
        )
        return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`.

    `nodes` must have one row per numeric `node`, and `edges` must have endpoint columns `a` and
    `b`. Each component is identified by an arbitrary member node.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while n_edges := edges.count():
        mapping = _ComponentMapping(
            _choose_representatives(edges, step=len(mappings)), 2 * n_edges
        )
        mappings.append(mapping)
        edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        edges = _simplify_edges(
            mapping.apply(mapping.apply(edges, "a", "edge"), "b", "edge")
        )

    # Compose the mappings in reverse, starting from the smallest, to keep the total work linear.
    labelled_df = nodes.withColumn("component", F.col("node"))
    if mappings:
        composed = mappings.pop()
        for mapping_df, max_nodes in reversed(mappings):
            resolved_df = materialize(
                composed.apply(mapping_df, "component", "node"), "components"
            )
            composed = _ComponentMapping(resolved_df, max_nodes)
        labelled_df = composed.apply(labelled_df, "component", "node")
    return materialize(labelled_df, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a, b = F.col("a"), F.col("b")
    min_hash_node = F.when(
        F.xxhash64(F.lit(step), a) < F.xxhash64(F.lit(step), b), a
    ).otherwise(b)
    candidates_df = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("offer")
    )
    representative = F.min_by("offer", F.xxhash64(F.lit(step), "offer")).alias(
        "component"
    )
    return materialize(
        candidates_df.groupBy("node").agg(representative), "representatives"
    )
