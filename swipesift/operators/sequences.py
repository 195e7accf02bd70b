"""Skew-tolerant window functions over groups of any size.

A standard window sends all rows of a key to one task, which adaptive query execution cannot
split. This module samples the input to detect skewed keys and picks some of their rows as slice
boundaries. The window is partitioned by (key, slice), so the table is shuffled once and evenly.
State from a key's other slices comes from a broadcast table with one row per slice of a skewed
key, whose size is bounded by `slicing.MAX_SLICES`. Other keys fit in one slice and need no extra
state. Results are exact regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipesift.operators.frames import any_null, collect_as_local_table
from swipesift.operators.slicing import sample_for_slicing

SLICE_COLUMN = "_slice"
_CONSTANT_KEY_COLUMN = "_only_key"
_SALT_COLUMN = "_salt_of_tie"


class WindowFrame(Enum):
    """The rows of a sequence that an aggregate covers, relative to the current row."""

    BEFORE = "the rows before it"
    EARLIER = (
        "the rows before it that do not tie with it, in an order of one whole number"
    )
    THROUGH = "the rows before it, and itself"
    AFTER = "the rows after it"
    WHOLE = "all rows"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to merge adjacent partial results."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column, frame: WindowFrame) -> WindowAggregate:
    """Return an aggregate for the sum over the frame, or 0 if the frame has no values."""
    return WindowAggregate(value, frame, F.sum, _add)


def max_of(value: Column, frame: WindowFrame) -> WindowAggregate:
    """Return an aggregate for the maximum non-null value in the frame."""
    return WindowAggregate(value, frame, F.max, F.greatest)


def min_of(value: Column, frame: WindowFrame) -> WindowAggregate:
    """Return an aggregate for the minimum non-null value in the frame."""
    return WindowAggregate(value, frame, F.min, F.least)


def position() -> WindowAggregate:
    """Return an aggregate for the one-based row number within a sequence, as a bigint."""
    return sum_of(F.lit(1), WindowFrame.THROUGH)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by key and ordered, each tagged with its slice within that key.

    Rows with a null key belong to no sequence: they are kept, and all their results are null.
    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """

    sliced: DataFrame
    original_columns: list[str]
    keys: list[str]
    order: list[str]
    remembered: list[str]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        lag_columns: Sequence[str] = (),
        n_rows: int | None = None,
    ) -> "Sequences":
        """Split each key's rows into slices by `order`, whose values must not be null.

        `lag_columns` lists the columns that `with_previous` reads from the previous row. If
        `keys` is empty, the whole table is one sequence.
        """
        order_exprs = {f"_order_{index}": column for index, column in enumerate(order)}
        columns = df.columns
        keys = list(keys)
        order_columns = list(order_exprs)
        df = df.withColumns(order_exprs)
        if not keys:
            # Always 0, but not a literal, which would turn the hash joins into nested loop joins.
            df = df.withColumn(
                _CONSTANT_KEY_COLUMN, F.pmod(F.hash(order_columns[-1]), 1)
            )
            keys = [_CONSTANT_KEY_COLUMN]
        boundaries_df, max_boundaries = _choose_slice_boundaries(
            df, keys, order_columns, lag_columns, n_rows
        )
        sliced_df = _assign_slices(
            df, keys, order_columns, boundaries_df, max_boundaries
        )
        return cls(
            sliced_df, columns, keys, order_columns, list(lag_columns), boundaries_df
        )

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE_COLUMN]

    def rows(self) -> DataFrame:
        """Return the original and added columns, dropping the internal ones."""
        known_columns = {
            *self.original_columns,
            SLICE_COLUMN,
            _CONSTANT_KEY_COLUMN,
            _SALT_COLUMN,
            *self.order,
        }
        added_columns = (
            name for name in self.sliced.columns if name not in known_columns
        )
        return self.sliced.select(*self.original_columns, *added_columns)

    def with_previous(self, name: str, **measures: WindowAggregate) -> "Sequences":
        """Add the previous row's lag columns as a struct.

        The ordering must have no ties. Each slice then ends on its boundary row, which is the
        previous row for the start of the next slice. Any `measures` share the same window.
        """
        slice_window = self._in_slice()
        unbounded_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # A struct inside the window function would be built before the shuffle and add to its size.
        previous = F.struct(
            *(
                F.lag(column).over(slice_window).alias(column)
                for column in self.remembered
            )
        )
        has_previous = (
            ~any_null(self.keys) & F.lag(self.order[0]).over(slice_window).isNotNull()
        )
        window_exprs = {
            name: F.when(has_previous, previous),
            **self._within_slices(measures, unbounded_window),
        }
        df = self.sliced.withColumns(window_exprs)
        if self.cuts is not None:
            slice_ends_df = self.cuts.select(
                *self.keys, F.posexplode("_ends").alias(SLICE_COLUMN, "_end")
            )
            previous_ends_df = slice_ends_df.withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) + 1
            )
            df = df.join(F.broadcast(previous_ends_df), self.slice_keys, "left")
            df = df.withColumn(name, F.coalesce(name, "_end")).drop("_end")
        return replace(
            self, sliced=self._across_slices(df, measures) if measures else df
        )

    def with_vicinity(self, name: str, condition: Column) -> "Sequences":
        """Add a flag that is false only if neither the row nor an adjacent row meets `condition`.

        The flag is a pre-filter for later steps. It is also true for the first and last row of
        every slice.
        """
        prev_matches, next_matches = (
            F.lead(condition, offset, True).over(self._in_slice()) for offset in (-1, 1)
        )
        return replace(
            self,
            sliced=self.sliced.withColumn(
                name, condition | prev_matches | next_matches
            ),
        )

    def scattering_ties(self, spread_by: str) -> "Sequences":
        """Salt tied rows to avoid skew. Only valid for measures over `WindowFrame.EARLIER`.

        An order value shared by many rows becomes a slice boundary. Rows on a boundary get their
        own slice, where they do not depend on each other and can be sent to any task.
        """
        if self.cuts is None:
            return self
        boundaries_df = F.broadcast(self.cuts.select(*self.keys, "_points"))
        is_on_boundary = F.get("_points", F.col(SLICE_COLUMN)).eqNullSafe(
            F.struct(*self.order)
        )
        partition_exprs = {
            SLICE_COLUMN: 2 * F.col(SLICE_COLUMN) + is_on_boundary.cast("int"),
            _SALT_COLUMN: F.when(
                is_on_boundary | any_null(self.keys), F.hash(spread_by)
            ),
        }
        df = self.sliced.join(boundaries_df, self.keys, "left").withColumns(
            partition_exprs
        )
        return replace(self, sliced=df.drop("_points"))

    def with_measures(self, **measures: WindowAggregate) -> "Sequences":
        """Add one column per measure."""
        df = self.sliced.withColumns(self._within_slices(measures))
        return replace(self, sliced=self._across_slices(df, measures))

    def _within_slices(
        self,
        measures: dict[str, WindowAggregate],
        unbounded_window: WindowSpec | None = None,
    ) -> dict[str, Column]:
        partition_by = [
            name
            for name in (*self.slice_keys, _SALT_COLUMN)
            if name in self.sliced.columns
        ]

        def get_window(frame: WindowFrame) -> WindowSpec:
            return (
                unbounded_window
                if unbounded_window and frame is WindowFrame.WHOLE
                else _build_window(partition_by, self.order, frame)
            )

        return {
            name: measure.aggregate(measure.value).over(get_window(measure.span))
            for name, measure in measures.items()
        }

    def _across_slices(
        self, df: DataFrame, measures: dict[str, WindowAggregate]
    ) -> DataFrame:
        if self.cuts is None:
            df = df.withColumns(
                {_outside_column_name(name): F.lit(None) for name in measures}
            )
        else:
            cross_slice_df = self._other_slices(measures)
            join_keys = [
                name for name in self.slice_keys if name in cross_slice_df.columns
            ]
            df = df.join(F.broadcast(cross_slice_df), join_keys, "left")
        has_key, merged = ~any_null(self.keys), {}
        for name, measure in measures.items():
            cross_slice = F.col(_outside_column_name(name))
            within_slice = (
                F.when(cross_slice.isNull(), F.col(name))
                if measure.span is WindowFrame.WHOLE
                else F.col(name)
            )
            merged[name] = F.when(has_key, measure.merge(cross_slice, within_slice))
        return df.withColumns(merged).drop(*map(_outside_column_name, measures))

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def _other_slices(self, measures: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a skewed key, aggregate over the preceding, following or all slices.

        If every measure covers the whole key, order and slices are irrelevant and the result has
        one row per key.
        """
        skewed_df = self.sliced.join(
            F.broadcast(self.cuts.select(self.keys)), self.keys, "left_semi"
        )
        aliased_measures = {
            _outside_column_name(name): measure for name, measure in measures.items()
        }
        agg_exprs = [
            measure.aggregate(measure.value).alias(name)
            for name, measure in aliased_measures.items()
        ]
        if all(
            measure.span is WindowFrame.WHOLE for measure in aliased_measures.values()
        ):
            return collect_as_local_table(skewed_df.groupBy(self.keys).agg(*agg_exprs))
        window_exprs = {}
        for name, measure in aliased_measures.items():
            frame = (
                WindowFrame.BEFORE
                if measure.span is WindowFrame.THROUGH
                else measure.span
            )
            window_exprs[name] = measure.aggregate(F.col(name)).over(
                _build_window(self.keys, [SLICE_COLUMN], frame)
            )
        return collect_as_local_table(
            skewed_df.groupBy(self.slice_keys).agg(*agg_exprs).withColumns(window_exprs)
        )


def _choose_slice_boundaries(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    lag_columns: Sequence[str],
    n_rows: int | None,
) -> tuple[DataFrame | None, int]:
    """Return one row of sorted boundaries per skewed key, and the maximum boundaries per key."""
    sampling = sample_for_slicing(df, n_rows)
    if sampling is None:
        return None, 0
    sample_df, samples_per_slice = sampling
    candidate = F.struct(
        F.struct(*order).alias("point"), F.struct(*(lag_columns or order)).alias("end")
    )
    sorted_candidates = F.sort_array(F.collect_list(candidate))
    boundaries = F.filter(
        sorted_candidates, lambda _, index: (index + 1) % samples_per_slice == 0
    )
    boundaries_df = (
        sample_df.where(~any_null(keys))
        .groupBy(keys)
        .agg(boundaries.alias("chosen"))
        .where(F.size("chosen") > 0)
        .select(
            *keys,
            F.col("chosen.point").alias("_points"),
            F.col("chosen.end").alias("_ends"),
        )
    )
    arrow_table = boundaries_df.toArrow()
    if arrow_table.num_rows == 0:
        return None, 0
    max_boundaries = max(len(points) for points in arrow_table["_points"])
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
        max_boundaries,
    )


def _assign_slices(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    boundaries_df: DataFrame | None,
    max_boundaries: int,
) -> DataFrame:
    """Set each row's slice ID to the number of its key's boundaries that precede it.

    Rows with a null key are distributed across slices by hash.
    """
    df = df.withColumn(
        SLICE_COLUMN, F.when(~any_null(keys), 0).otherwise(F.hash(*order) % 2**30)
    )
    if boundaries_df is None:
        return df
    df = df.join(F.broadcast(boundaries_df.select(*keys, "_points")), keys, "left")
    # Binary search with one projection per step, to stay within whole-stage codegen.
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col(SLICE_COLUMN) + 2**power
        is_past_boundary = F.get("_points", candidate_slice - 1) < F.struct(*order)
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(is_past_boundary, candidate_slice).otherwise(F.col(SLICE_COLUMN)),
        )
    return df.drop("_points")


def _build_window(
    partition_by: list[str], order: list[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if frame is WindowFrame.WHOLE:
        return window
    if frame is WindowFrame.EARLIER:
        return window.orderBy(*order).rangeBetween(Window.unboundedPreceding, -1)
    # Spark recomputes a shrinking frame for every row, so run AFTER as BEFORE in reverse order.
    ordering = [F.desc(name) for name in order] if frame is WindowFrame.AFTER else order
    frame_end = Window.currentRow if frame is WindowFrame.THROUGH else -1
    return window.orderBy(*ordering).rowsBetween(Window.unboundedPreceding, frame_end)


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _outside_column_name(name: str) -> str:
    return f"_outside_{name}"
