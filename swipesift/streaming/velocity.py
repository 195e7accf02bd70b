"""Impossible-travel alerts for cards, corrected when transactions arrive late.

Keyed state would send a high-volume card's entire history to one task. Instead, the history is
stored in a table, and each micro-batch applies the same sliced window as the batch feature.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.features.card_history import HOLDER_POSITION, with_velocity
from swipesift.features.row_level import with_time
from swipesift.operators.lookup import lookup_join, semi_join
from swipesift.sources.keyed_tables import TOMBSTONE_COLUMN
from swipesift.sources.parts import AppendOnlyTable
from swipesift.sources.workspace import materialize
from swipesift.streaming.job import MicroBatchJob

# Columns that define a transaction as a point in its card's location history, in sort key order.
_POINT_COLUMNS = ("unix_time", "txn_id", *HOLDER_POSITION)


class VelocityAlerts(MicroBatchJob):
    """Maintains one alert per pair of consecutive transactions that implies an impossible speed.

    The job also logs each point with its predecessor (a hop) and stores each card's latest
    point. A new point's neighbours are found among the hops that end after it, so a batch only
    reads history back to its earliest event time.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._alerts = self.table("alerts", "txn_id")
        self._hops = AppendOnlyTable(self.output("hops"), "unix_time")
        self._newest = self.table("newest_points", "cc_num")

    def rows(self, stream: DataFrame) -> DataFrame:
        return with_time(stream).select("cc_num", *_POINT_COLUMNS)

    def result(self) -> DataFrame:
        """Return the active alerts, each keyed by the later transaction in its pair."""
        return self._alerts.read()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Merge new points into each card's history, and insert, update or delete its alerts.

        Points that are already stored have no effect. Alerts are written first and the latest
        points last, so a batch that fails between writes is safe to retry.
        """
        valid_points = batch.dropna(subset=["cc_num", "unix_time"]).distinct()
        points = materialize(
            valid_points.withColumn("is_new", F.lit(True)), "new-points"
        )
        if self._newest.exists():
            grouped = points.unionByName(self._stored_around(points)).groupBy(
                "cc_num", *_POINT_COLUMNS
            )
            points = materialize(
                grouped.agg(F.bool_and("is_new").alias("is_new")), "track"
            )

        hops = with_velocity(points, id_column="txn_id", remember=["txn_id", "is_new"])
        changed_hops = materialize(
            hops.where(F.col("is_new") | F.col("previous.is_new")), "hops"
        )
        is_alert = F.col("impossible_velocity") == 1
        self._alerts.upsert(
            changed_hops.where(is_alert | ~F.col("is_new")).select(
                "txn_id",
                "cc_num",
                F.col("previous.txn_id").alias("prev_txn_id"),
                "time_diff_hours",
                "transaction_distance_km",
                "transaction_velocity_kmh",
                (~is_alert).alias(TOMBSTONE_COLUMN),
            )
        )
        start_point = F.struct(
            *(F.col("previous")[name].alias(name) for name in _POINT_COLUMNS)
        )
        self._hops.append(
            changed_hops.select("cc_num", *_POINT_COLUMNS, start_point.alias("start"))
        )
        latest_points = points.groupBy("cc_num").agg(
            F.max(F.struct(*_POINT_COLUMNS)).alias("point")
        )
        self._newest.upsert(latest_points.select("cc_num", "point.*"))

    def _stored_around(self, new_points: DataFrame) -> DataFrame:
        """Return each card's stored points, starting at its earliest new point's predecessor."""
        card_min_times = new_points.groupBy("cc_num").agg(
            F.min("unix_time").alias("earliest")
        )
        card_min_times = materialize(card_min_times, "earliest-points")
        batch_min_time = card_min_times.agg(F.min("earliest")).first()[0]
        if batch_min_time is None:
            return new_points
        hops = lookup_join(
            self._hops.since(batch_min_time),
            card_min_times,
            ["cc_num"],
            spread_by="txn_id",
        )
        endpoints = hops.where(F.col("unix_time") >= F.col("earliest")).select(
            "cc_num", F.inline(F.array(F.struct(*_POINT_COLUMNS), "start"))
        )
        latest_points = semi_join(
            self._newest.read(), card_min_times.select("cc_num"), spread_by="cc_num"
        )
        return (
            endpoints.dropna(subset="txn_id")
            .unionByName(latest_points)
            .withColumn("is_new", F.lit(False))
        )
