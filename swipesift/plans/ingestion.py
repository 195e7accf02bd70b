"""Ingest CSV files into a typed table and quarantine invalid lines.

Each line is parsed independently, so a malformed quote cannot corrupt subsequent lines and large
files are parsed in parallel. Lines are identified by file name and content, so redelivering a
corrected, extended or replaced file appends only its new lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from swipesift.errors import InputError
from swipesift.functions import text
from swipesift.operators.frames import union_all
from swipesift.operators.lookup import lookup_join, semi_join
from swipesift.operators.sequences import Sequences, position
from swipesift.sources.csv_files import read_lines
from swipesift.sources.schemas import CSV_LINES, TRANSACTIONS
from swipesift.sources.tables import read_input
from swipesift.sources.versions import OutputFolder
from swipesift.sources.workspace import materialize

# The first column of each input file is an unnamed row index.
EXPECTED_HEADER = ",".join(["", *TRANSACTIONS.names[1:]])
STATUSES = ("ok", "bad_line", "bad_file")

_LINEAGE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("status", "string")
)
_ACCEPTED_SCHEMA = StructType([*_LINEAGE_SCHEMA, *TRANSACTIONS])
_QUARANTINE_SCHEMA = (
    StructType([*_LINEAGE_SCHEMA]).add("reason", "string").add("line", "string")
)
_DIGEST_SCHEMA = StructType([*_LINEAGE_SCHEMA]).add("digest", "binary")
_STORAGE_AREAS = ("accepted", "quarantined")
_DEDUP_KEYS = ("file_name", "status", "digest")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a directory of CSV files or a Parquet table of raw lines."""
    if path.rstrip("/").endswith(".parquet"):
        return read_input(spark, path, CSV_LINES)
    return read_lines(spark, path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a `status` and either typed fields or a rejection `reason`."""
    headers = lines.where((F.col("line_no") == 1) & (F.col("line") == EXPECTED_HEADER))
    valid_files = materialize(
        headers.select("file_name", F.lit(True).alias("has_header")), "files"
    )
    data_lines = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    records = lookup_join(data_lines, valid_files, ["file_name"], spread_by="line_no")

    fields = F.col("fields")
    raw_cols = {
        name: F.get(fields, index) for index, name in enumerate(TRANSACTIONS.names)
    }
    typed_cols = {
        field.name: text.strict_cast(raw_cols[field.name], field.dataType)
        for field in TRANSACTIONS
    }
    records = records.withColumn(
        "fields", text.parse_csv_fields(F.col("line"))
    ).withColumns(typed_cols)

    reason = (
        F.when(F.isnull("has_header"), "the file's header is missing or different")
        .when(fields.isNull(), "the quoting is broken")
        .when(
            F.size(fields) != len(TRANSACTIONS),
            f"there are not {len(TRANSACTIONS)} fields",
        )
    )
    for name in (
        field.name for field in TRANSACTIONS if field.dataType != StringType()
    ):
        reason = reason.when(
            raw_cols[name].isNotNull() & F.isnull(name), f"{name} is not valid"
        )
    is_valid = F.isnull("reason")
    status = (
        F.when(is_valid, "ok")
        .when(F.col("has_header"), "bad_line")
        .otherwise("bad_file")
    )
    return records.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        status.alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in TRANSACTIONS.names),
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )


def ingest(lines: DataFrame, store: OutputFolder) -> DataFrame:
    """Append lines not already in the store and report their counts by file and status.

    Returns all data lines in the batch, new or not, with their status and parsed fields.
    """
    if lines.isEmpty():
        raise InputError("The delivery holds no lines.")
    parsed = new_lines = parse_lines(lines)
    new_files = lines.select("file_name").distinct()
    is_initial_load = not store.exists()
    if not is_initial_load:
        parsed = materialize(parsed, "parsed-lines")
        stored = union_all(
            store.read_all(f"lines/area={area}", _DIGEST_SCHEMA)
            for area in _STORAGE_AREAS
        )
        new_lines = _find_new_lines(parsed, semi_join(stored, new_files, "line_no"))
        new_files = new_files.join(store.read_all("files"), "file_name", "left_anti")

    area = F.when(F.col("status") == "ok", "accepted").otherwise("quarantined")
    status_counts = (
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    )
    with store.new_version() as run:
        # A single partitioned write populates both tables, so each line is parsed only once.
        new_lines.withColumn("area", area).write.partitionBy("area").parquet(
            run.path("lines")
        )
        written = store.spark.read.schema(_ACCEPTED_SCHEMA).parquet(run.path("lines"))
        report_rows = written.unionByName(new_files, allowMissingColumns=True)
        run.report("files", report_rows.groupBy("file_name").agg(*status_counts))
    return (written if is_initial_load else parsed).select(_ACCEPTED_SCHEMA.names)


def accepted(store: OutputFolder) -> DataFrame:
    """Read the typed transactions from all batches, with their source file and line number."""
    return store.read_all("lines/area=accepted", _ACCEPTED_SCHEMA)


def quarantined(store: OutputFolder) -> DataFrame:
    """Read the rejected lines from all batches, with their raw text and rejection reason."""
    return store.read_all("lines/area=quarantined", _QUARANTINE_SCHEMA)


def _find_new_lines(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each line's occurrences beyond the count stored for its file, ignoring position."""
    stored_counts = materialize(
        stored.groupBy(*_DEDUP_KEYS).agg(F.count("*").alias("n_known")), "known"
    )
    numbered = Sequences.of(parsed, _DEDUP_KEYS, [F.col("line_no")]).with_measures(
        copy_no=position()
    )
    joined = lookup_join(
        numbered.rows(), stored_counts, _DEDUP_KEYS, spread_by="line_no"
    )
    return joined.where(F.col("copy_no") > F.coalesce("n_known", F.lit(0))).select(
        parsed.columns
    )
