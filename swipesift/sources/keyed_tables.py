"""Merge-on-read upserts and deletes on plain Parquet, with write cost proportional to changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesift.operators.frames import union_with_source
from swipesift.operators.lookup import semi_join
from swipesift.sources.parts import TablePart, MultipartTable
from swipesift.sources.workspace import materialize

TOMBSTONE_COLUMN = "withdrawn"


@dataclass(frozen=True)
class KeyedTable(MultipartTable):
    """A table with one row per key. Its first part is a snapshot, and the others hold changes."""

    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows, with all changes applied to the snapshot."""
        return self._applied(self._parts())

    def upsert(self, changes: DataFrame, **note: Any) -> None:
        """Insert or replace rows by key; a row with `withdrawn` set to true deletes its key."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        self._add(changes if self.exists() else _drop_tombstones(changes), note)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. Existing rows are only scanned."""
        if self.exists():
            df = materialize(df, "offered-rows")
            keys = list(self.keys)
            existing_keys = semi_join(
                self.read().select(keys), df.select(keys), spread_by=keys[0]
            )
            df = df.join(existing_keys, keys, "left_anti")
        self.upsert(df)

    def _merge(
        self, parts: list[TablePart], path: str, is_full_compaction: bool
    ) -> Sequence[int]:
        merged = self._applied(parts) if is_full_compaction else self._newest(parts)
        merged.hint("rebalance").write.parquet(path)
        return ()

    def _newest(self, parts: list[TablePart]) -> DataFrame:
        changes = [self.folder.spark.read.parquet(self._path(part)) for part in parts]
        if len(changes) == 1:
            return changes[0]
        latest_first_window = Window.partitionBy(*self.keys).orderBy(F.desc("_part"))
        all_changes = union_with_source(dict(enumerate(changes)), "_part")
        ranked = all_changes.withColumn(
            "_age", F.row_number().over(latest_first_window)
        )
        return ranked.where(F.col("_age") == 1).drop("_part", "_age")

    def _applied(self, parts: list[TablePart]) -> DataFrame:
        snapshot = self._newest(parts[:1])
        if len(parts) == 1:
            return snapshot
        changes = self._newest(parts[1:])
        unchanged = snapshot.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged.unionByName(_drop_tombstones(changes)).select(snapshot.columns)


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
