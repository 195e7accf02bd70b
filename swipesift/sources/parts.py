"""Tables that add one part per version and use compaction to bound the number of parts read."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.sources import files
from swipesift.sources.versions import OutputFolder, OutputVersion

# Number of previous versions to retain, since readers may still be scanning them.
GRACE_VERSIONS = 16

_SECONDS_PER_DAY = 86_400
_DAY = "event_day"


class TablePart(NamedTuple):
    """A Parquet table within a version, with its event-day partition values, if any."""

    version: str
    table: str
    n_bytes: int
    days: Sequence[int] = ()


@dataclass(frozen=True)
class MultipartTable(ABC):
    """A table that tracks its current parts in each version's metadata to avoid folder listings.

    Above `max_parts`, the newest parts are compacted. A part is included only once the later parts
    add up to its size, which keeps the data rewritten proportional to the volume of changes.
    """

    folder: OutputFolder
    max_parts: int = field(default=12, kw_only=True)

    def exists(self) -> bool:
        """Return whether the first part has been committed."""
        return self.folder.exists()

    def note(self) -> dict[str, Any]:
        """Return the latest version's metadata, or an empty dict before the first commit."""
        return self.folder.latest().note() if self.exists() else {}

    @abstractmethod
    def _merge(
        self, parts: list[TablePart], path: str, is_full_compaction: bool
    ) -> Sequence[int]:
        """Compact the newest parts, or all of them, into one and return its partition days."""

    def _parts(self, version: OutputVersion | None = None) -> list[TablePart]:
        return [
            TablePart(*entry)
            for entry in (version or self.folder.latest()).note()["parts"]
        ]

    def _path(self, part: TablePart) -> str:
        return f"{self.folder.root}/{part.version}/{part.table}"

    def _add(self, df: DataFrame, note: dict[str, Any]) -> None:
        def describe_part(table: str, days: Sequence[int] = ()) -> TablePart:
            n_bytes = files.fingerprint(version.spark, version.path(table))["bytes"]
            return TablePart(version.name, table, n_bytes, days)

        parts = self._parts() if self.exists() else []
        with self.folder.new_version(note | {"parts": parts}) as version:
            version.write("added", df)
            parts.append(describe_part("added"))
            if len(parts) > self.max_parts:
                sizes = [part.n_bytes for part in parts]
                candidates = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                start = next(candidates, len(parts) - 2)
                days = self._merge(parts[start:], version.path("merged"), start == 0)
                parts[start:] = [describe_part("merged", days)]
        if version.number >= GRACE_VERSIONS:
            oldest_retained = self.folder.version(version.number - GRACE_VERSIONS)
            self.folder.expire(
                oldest_retained.number,
                {part.version for part in self._parts(oldest_retained)},
            )


@dataclass(frozen=True)
class AppendOnlyTable(MultipartTable):
    """An append-only table. With a `time_column` in Unix seconds, compaction partitions by day."""

    time_column: str | None = None

    def append(self, df: DataFrame, **note: Any) -> None:
        """Append rows in a single commit."""
        self._add(df, note)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._scan(self._parts())

    def since(self, unix_time: int) -> DataFrame:
        """Return rows at or after `unix_time`, pruning earlier partitions without listing them."""
        recent = self._scan(self._parts(), unix_time // _SECONDS_PER_DAY)
        return recent.where(F.col(self.time_column) >= unix_time)

    def _scan(
        self, parts: list[TablePart], first_day: float = float("-inf")
    ) -> DataFrame:
        paths = []
        for part in parts:
            # Always read a part's last partition, so that there is a file to infer the schema from.
            days = [day for day in part.days if day >= min(first_day, part.days[-1])]
            paths += [f"{self._path(part)}/{_DAY}={day}" for day in days] or [
                self._path(part)
            ]
        return self.folder.spark.read.parquet(*paths)

    def _merge(
        self, parts: list[TablePart], path: str, is_full_compaction: bool
    ) -> Sequence[int]:
        df = self._scan(parts)
        if self.time_column is None or df.isEmpty():
            df.hint("rebalance").write.parquet(path)
            return ()
        with_day = df.withColumn(
            _DAY, F.floor(F.col(self.time_column) / _SECONDS_PER_DAY)
        )
        with_day.hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(path)
        partition_dirs = files.list_names(self.folder.spark, path)
        return sorted(int(name.removeprefix(f"{_DAY}=")) for name in partition_dirs)
