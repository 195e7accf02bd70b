"""Monitor each model's weekly performance from its score log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesift.evaluation.metrics import confusion_counts, with_rates
from swipesift.functions.clock import week_start
from swipesift.streaming.job import MicroBatchJob

# Alert when a week's F1 falls below this fraction of the previous week's F1.
F1_ALERT_RATIO = 0.5


class ModelMonitor(MicroBatchJob):
    """Tracks each model's weekly precision, recall and F1, and flags sudden drops.

    A late row can also change the following week's alert. The table has only one row per model
    and week, so every batch rewrites it in full.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._weeks = self.table("weeks", "model", "week_start")

    def rows(self, stream: DataFrame) -> DataFrame:
        n_unusable = F.count_if(F.isnull("score") | F.isnull("label")).alias(
            "n_unusable"
        )
        weekly_groups = stream.groupBy(
            "model", week_start(F.col("scored_at")).alias("week_start")
        )
        return weekly_groups.agg(
            F.count("*").alias("n"), n_unusable, *confusion_counts()
        )

    def result(self) -> DataFrame:
        """Return the row count, confusion counts, metrics and `alert` flag per model and week."""
        return self._weeks.read()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        model_window = Window.partitionBy("model").orderBy(F.unix_date("week_start"))
        prev_week_f1 = F.max("f1").over(model_window.rangeBetween(-7, -7))
        has_dropped = F.coalesce(
            F.col("f1") < F1_ALERT_RATIO * prev_week_f1, F.lit(False)
        )
        alert = has_dropped & (F.col("tp") + F.col("fn") > 0)
        self._weeks.upsert(
            with_rates(batch).drop("accuracy").withColumn("alert", alert)
        )
