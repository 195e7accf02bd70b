"""Data profiling: table sizes, missing values, class balance and text column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesift.features.vocabulary import level_counts
from swipesift.functions import labels, text
from swipesift.functions.numeric import percent
from swipesift.operators.frames import create_local_table, records, union_with_source
from swipesift.sources.workspace import materialize

# Report labels for the row that groups rare values and the row that counts nulls.
OTHERS_LABEL, MISSING_LABEL = "Outros", "Faltante"

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def table_sizes(
    splits: Mapping[str, DataFrame], id_column: str = "row_id"
) -> DataFrame:
    """Count rows, columns and duplicate rows per split. Duplicate detection ignores `id_column`."""

    def compute_size(rows: DataFrame) -> DataFrame:
        row_counts = rows.groupBy(rows.drop(id_column).columns).count()
        n_rows = F.coalesce(F.sum("count"), F.lit(0))
        return row_counts.agg(
            n_rows.alias("n_rows"),
            F.lit(len(rows.columns)).alias("n_columns"),
            (n_rows - F.count("*")).alias("n_duplicates"),
        )

    return union_with_source(
        {split: compute_size(rows) for split, rows in splits.items()}, "split"
    )


def profile_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each split in one scan: row count `n`, class counts and null counts in `columns`.

    Column pruning means Spark reads only the columns that a downstream report uses.
    """

    def profile_split(rows: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                (F.count("*") - F.count(name)).alias("n_missing"),
                F.count(name).alias("n_present"),
            )
            for name, data_type in rows.dtypes
        )
        columns = F.array(*column_stats).alias("columns")
        return rows.agg(F.count("*").alias("n"), *labels.class_counts(), columns)

    return union_with_source(
        {split: profile_split(rows) for split, rows in splits.items()}, "split"
    )


def column_overview(counts: DataFrame) -> DataFrame:
    """Return the type and null/non-null counts per split and column of `profile_splits` output."""
    return counts.select("split", F.inline("columns"))


def missing_values(counts: DataFrame) -> DataFrame:
    """Report the columns that have nulls, given `profile_splits` output.

    Percentages are rounded half up to two decimals.
    """
    missing = F.col("n_missing")
    n_rows = F.col("n_missing") + F.col("n_present")
    basis_points = F.call_function("div", missing * 20_000 + n_rows, n_rows * 2)
    columns_with_nulls = column_overview(counts).where(missing > 0)
    return columns_with_nulls.drop("data_type").withColumn("pct", basis_points / 100)


def class_shares(counts: DataFrame) -> DataFrame:
    """Return class counts, shares and the legitimate-to-fraud ratio per `profile_splits` row."""
    frauds = F.col("n_frauds")
    legit = F.col("n_legit")
    return counts.select(
        "split",
        frauds,
        legit,
        (F.col("n") - frauds - legit).alias("n_unlabelled"),
        percent(frauds, frauds + legit).alias("fraud_pct"),
        percent(legit, frauds + legit).alias("legit_pct"),
        F.try_divide(legit, frauds).alias("legit_per_fraud"),
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each text column."""
    mode = F.min(F.struct((-F.col("n")).alias("rarity"), "level"))
    counts = level_counts(rows, columns).where(F.col("level").isNotNull())
    stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_unique"),
        mode["level"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )
    column_names = create_local_table(
        rows.sparkSession, zip(columns), "column_name string"
    )
    return column_names.join(stats, "column_name", "left").fillna(0, ["n", "n_unique"])


def category_frequencies(
    rows: DataFrame, columns: Sequence[str], top_n: int = 5, max_levels: int = 10
) -> DataFrame:
    """Build a frequency table per column, grouping rare values in high-cardinality columns.

    Above `max_levels` distinct values, only the `top_n` most frequent are listed and the rest
    are combined into one row. Nulls are always reported in a separate final row.
    """
    counts = materialize(level_counts(rows, columns), "levels")
    is_not_null = F.col("level").isNotNull()
    n = F.col("n")
    totals = counts.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        F.count_if(is_not_null).alias("n_levels"),
        F.sum(F.when(is_not_null, 0).otherwise(n)).alias("n_null"),
    )
    # Spark applies the rank limit within each task first, so few rows are shuffled to the window.
    by_frequency = Window.partitionBy("column_name").orderBy(n.desc(), "level")
    top_levels = counts.where(is_not_null).withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    top_levels = top_levels.where(F.col("rank") <= max(top_n, max_levels)).groupBy(
        "column_name"
    )
    top_levels = top_levels.agg(
        F.sort_array(F.collect_list(F.struct("rank", "level", n))).alias("best")
    )

    def build_entry(kind, label, count):
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(label).alias("label"), count.alias("n")
        )

    n_listed = F.when(F.col("n_levels") > max_levels, top_n).otherwise(max_levels)
    listed = F.slice(F.coalesce("best", F.array()), 1, n_listed)
    n_others = F.aggregate(
        listed, F.col("n_rows") - F.col("n_null"), lambda acc, x: acc - x.n
    )
    entries = F.concat(
        F.transform(listed, lambda entry: build_entry("level", entry.level, entry.n)),
        F.array(build_entry("others", OTHERS_LABEL, n_others)),
        F.array(build_entry("missing", MISSING_LABEL, F.col("n_null"))),
    )
    frequencies = totals.join(top_levels, "column_name", "left").select(
        "column_name",
        "n_rows",
        F.posexplode(F.filter(entries, lambda x: x.n > 0)).alias("i", "line"),
    )
    return frequencies.select(
        "column_name",
        (F.col("i") + 1).alias("position"),
        "line.*",
        percent(F.col("line.n"), F.col("n_rows")).alias("pct"),
    )


def estimate_distinct(
    splits: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return non-null and approximate distinct counts per split and for `all` splits combined.

    Each table is scanned once; the combined estimate merges the splits' HyperLogLog sketches.
    """

    def build_sketches(rows: DataFrame) -> DataFrame:
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        hashed = {
            name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
        }
        aggregated = rows.agg(
            *(F.count(name).alias(f"{name}_n") for name in columns),
            *(
                F.hll_sketch_agg(hashed[name], SKETCH_BITS).alias(name)
                for name in columns
            ),
        )
        entries = (
            {"column_name": c, "n": F.col(f"{c}_n"), "sketch": F.col(c)}
            for c in columns
        )
        return aggregated.select(records(entries))

    per_split = union_with_source(
        {split: build_sketches(rows) for split, rows in splits.items()}, "split"
    )
    with_all = per_split.withColumn("split", F.explode(F.array("split", F.lit("all"))))
    return with_all.groupBy("split", "column_name").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_unique"),
    )


def with_code_flags(rows: DataFrame, column: str, length: int) -> DataFrame:
    """Add `wrong_length` and `non_numeric` flags for a code that should be `length` digits."""
    return rows.withColumns(
        {
            "wrong_length": text.has_wrong_length(F.col(column), length),
            "non_numeric": text.has_non_numeric(F.col(column)),
        }
    )
