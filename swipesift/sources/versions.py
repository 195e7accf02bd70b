"""Job outputs stored as immutable, numbered versions with commit markers.

    output/00000000-3fa85f64/train/   tables of one run or one micro-batch
    output/_finished/00000000         commit marker, written last; holds folder name and metadata

Readers resolve versions through the markers, so partial writes are invisible and a rerun replaces
the previous output atomically. Markers are numbered consecutively, so the latest is found by
exponential search, however many there are. Data from earlier runs is never modified or deleted.
"""

import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipesift.errors import InputError
from swipesift.sources import files
from swipesift.sources.workspace import new_scratch_path, write_table

log = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 50
_COMMIT_MARKER_DIR = "_finished"


@dataclass(frozen=True)
class OutputVersion:
    """The tables, reports and models of one run."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        """The zero-based version number."""
        return int(self.name.partition("-")[0])

    def note(self) -> Any:
        """Return the run metadata stored in the commit marker."""
        return files.read_json(self.spark, _commit_marker_path(self.root, self.number))[
            "note"
        ]

    def path(self, artifact: str) -> str:
        """Return the path of a table or model in this version."""
        return f"{self.root}/{self.name}/{artifact}"

    def has(self, artifact: str) -> bool:
        """Return whether this version contains the named table or model."""
        return files.exists(self.spark, self.path(artifact))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        return write_table(df, self.path(table))

    def report(self, table: str, df: DataFrame) -> DataFrame:
        """Write a summary table and log a preview of it."""
        report_df = self.write(table, df)
        if log.isEnabledFor(logging.INFO):
            preview = (
                report_df.limit(LOGGED_REPORT_ROWS).toPandas().to_string(index=False)
            )
            log.info("%s (%s)\n%s", table, self.path(table), preview)
        return report_df

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        if not self.has(table):
            raise InputError(f"There is no table '{table}' in {self.root}/{self.name}.")
        return self.spark.read.parquet(self.path(table))


@dataclass
class OutputFolder:
    """All versions of one job's output. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    _n_seen: int = field(default=0, init=False, compare=False)
    _made_here: list[OutputVersion] = field(
        default_factory=list, init=False, compare=False
    )

    def next_number(self) -> int:
        """Find the next version number by exponential search from the last known commit."""
        step = 1
        while step:
            if files.exists(
                self.spark, _commit_marker_path(self.root, self._n_seen + step - 1)
            ):
                self._n_seen, step = self._n_seen + step, 2 * step
            else:
                step //= 2
        return self._n_seen

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.next_number() > 0

    def version(self, number: int) -> OutputVersion:
        """Return the committed version with the given number."""
        name = files.read_json(self.spark, _commit_marker_path(self.root, number))[
            "name"
        ]
        return OutputVersion(self.spark, self.root, name)

    def latest(self) -> OutputVersion:
        """Return the latest committed version, the current output of a full-refresh job."""
        if not self.exists():
            raise InputError(
                f"{self.root} holds no finished output; run the job that writes it."
            )
        return self.version(self._n_seen - 1)

    def read_all(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table across all versions. With a `schema`, skip versions that lack the table."""
        versions = map(self.version, range(self.latest().number + 1))
        selected = (version for version in versions if not schema or version.has(table))
        return self.spark.read.load(
            [version.path(table) for version in selected], "parquet", schema
        )

    @contextmanager
    def new_version(self, note: Any = None) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        version = OutputVersion(
            self.spark, self.root, f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}"
        )
        yield version
        marker = _commit_marker_path(self.root, version.number)
        files.write_json(self.spark, marker, {"name": version.name, "note": note})
        self._made_here.append(version)

    def expire(self, cutoff: int, referenced_versions: Collection[str]) -> None:
        """Delete unreferenced versions before `cutoff`, but only those this instance created."""
        for version in [
            candidate for candidate in self._made_here if candidate.number < cutoff
        ]:
            if version.name not in referenced_versions:
                files.delete_run_owned_folder(self.spark, f"{self.root}/{version.name}")
                self._made_here.remove(version)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> OutputFolder:
    """Return the output at `output_dir`, defaulting to a new folder in the shared workspace."""
    return OutputFolder(spark, output_dir or new_scratch_path(spark, purpose))


def start_run(
    spark: SparkSession, output_dir: str | None, purpose: str, note: Any = None
) -> AbstractContextManager[OutputVersion]:
    """Start the next version of a job's output."""
    return resolve_output_folder(spark, output_dir, purpose).new_version(note)


def _commit_marker_path(root: str, number: int) -> str:
    return f"{root}/{_COMMIT_MARKER_DIR}/{number:08d}"
