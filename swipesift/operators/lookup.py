"""Many-to-one joins that handle skewed keys and lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from swipesift.operators.frames import any_null, collect_as_local_table
from swipesift.operators.slicing import sample_for_slicing
from swipesift.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.swipesift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 24


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must have a flat schema and one row per join key.

    A small lookup table is broadcast; pass `table_bytes` to reuse an earlier size estimate.
    Otherwise, skewed and null keys are salted using `spread_by`, which should vary between rows
    with the same key, and the lookup row for each skewed key is replicated once per salt value.
    Both sides may be scanned more than once.
    """
    if table_bytes is None:
        table_bytes = lookup_df.agg(total_bytes(lookup_df)).first()[0]
    if table_bytes <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return _salted_join(df, lookup_df, list(keys), F.xxhash64(spread_by))


def semi_join(df: DataFrame, keys_df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Return the rows of `df` whose key appears in `keys_df`.

    `keys_df` holds only the key columns and may contain duplicates. With few keys, as when a
    small update is joined to a large stored table, `df` is scanned without a shuffle.
    """
    lookup_df = materialize(keys_df.dropna().distinct(), "keys").withColumn(
        "_is_wanted", F.lit(True)
    )
    return (
        lookup_join(df, lookup_df, keys_df.columns, spread_by)
        .where("_is_wanted")
        .select(df.columns)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for `lookup_join`, as measured by `total_bytes`."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the broadcast size of a DataFrame with a flat schema."""
    row_bytes = F.lit(BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], salt_hash: Column
) -> DataFrame:
    sampling = sample_for_slicing(df)
    if sampling is None:
        return df.join(lookup_df, keys, "left")
    sample_df, samples_per_slice = sampling
    salt_counts = sample_df.groupBy(keys).agg(
        F.ceil(F.count("*") / samples_per_slice).alias("_parts")
    )
    skewed_keys = F.broadcast(
        collect_as_local_table(salt_counts.where(F.col("_parts") > 1))
    )
    n_salts = F.coalesce("_parts", F.lit(1))
    salt = F.when(any_null(keys), salt_hash).otherwise(F.pmod(salt_hash, n_salts))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left = df.join(skewed_keys, keys, "left").withColumn("_salt", salt).drop("_parts")
    right = (
        lookup_df.join(skewed_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_parts")
    )
    return left.join(right, [*keys, "_salt"], "left").drop("_salt")
