"""Read and write CSV files with RFC 4180 quoting, as typed tables or as numbered raw lines."""

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from swipesift.errors import InputError
from swipesift.functions import text
from swipesift.operators.lookup import lookup_join, total_bytes
from swipesift.operators.sequences import Sequences, WindowFrame, position, sum_of
from swipesift.sources import files
from swipesift.sources.workspace import checkpoint, materialize

# Most readers cannot split multiline CSV files, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

# Header names of the row-number column: empty, or the name pandas assigns to an unnamed column.
ROW_NUMBER_HEADINGS = ("", "Unnamed: 0")

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT = {"mode": "FAILFAST", "enforceSchema": False}
_IDS_PER_PARTITION = 2**33
_FIRST_LINE = "_first_line"
_LINES_PER_STRETCH = 1024


class _Records(NamedTuple):
    """The data records as (line_no, record), and all lines as (line_no, starts_record)."""

    texts: DataFrame
    lines: DataFrame


def write_csv(df: DataFrame, folder: str) -> None:
    """Replace the contents of `folder` with CSV files, each with a header.

    The files are written to a staging folder and moved into place once complete. Any previous
    export is archived in the sibling `_replaced` folder.
    """
    spark, (parent, name) = df.sparkSession, posixpath.split(folder.rstrip("/"))
    header = text.format_csv_record(list(map(F.lit, df.columns)))
    record = text.format_csv_record([df[index] for index in range(len(df.columns))])
    # Write as text because Spark's CSV writer would also convert line feeds inside values to CRLF.
    is_first_row = (
        F.monotonically_increasing_id() % _IDS_PER_PARTITION % ROWS_PER_FILE == 0
    )
    records = df.select(F.concat_ws("\r\n", F.when(is_first_row, header), record))
    if df.isEmpty():
        records = spark.range(1).select(header)
    with files.temporary_folder(spark, parent) as staging:
        records.write.option("maxRecordsPerFile", ROWS_PER_FILE).text(
            f"{staging}/text", lineSep="\r\n"
        )
        for index, part in enumerate(files.list_names(spark, f"{staging}/text")):
            if files.fingerprint(spark, f"{staging}/text/{part}")["bytes"]:
                files.rename(
                    spark,
                    f"{staging}/text/{part}",
                    f"{staging}/csv/part-{index:05d}.csv",
                )
        if files.exists(spark, folder):
            files.rename(
                spark, folder, f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:8]}"
            )
        files.rename(spark, f"{staging}/csv", folder)


def csv_columns(spark: SparkSession, path: str) -> dict[str, str]:
    """Map column names to raw CSV header names; an unnamed first column becomes `row_id`."""
    names = spark.read.options(**_DIALECT).csv(path).columns
    # Spark names columns with an empty header _c0, _c1 and so on.
    headings = [
        "" if name == f"_c{index}" else name for index, name in enumerate(names)
    ]
    if names and headings[0] in ROW_NUMBER_HEADINGS and "row_id" not in names:
        names = ["row_id", *names[1:]]
    return dict(zip(names, headings))


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Parse trusted CSV files with the given `csv_columns` and materialize them with `schema`.

    A malformed record or a mismatched header fails the job. NaN is read as null, because Spark
    would sort it above every number.
    """
    if _has_line_breaks_in_fields(spark, path):
        df = _parse_records(
            _read_records(spark, path, list(columns.values())), columns, schema
        )
    else:
        file_schema = _build_file_schema(columns, schema)
        fields = [
            StructField(columns[field.name], field.dataType) for field in file_schema
        ]
        reader = spark.read.schema(StructType(fields)).options(**_DIALECT, **_STRICT)
        df = reader.csv(path).toDF(*columns)
    return materialize(df.select(*_nan_to_null_columns(schema)), "parsed-csv")


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read one file like `read_csv`, adding each record's zero-based index as `record_no`.

    The index is the offset of the record's first line minus the preceding lines that start no
    record. This avoids materializing or sorting the records, which are parsed lazily.
    """
    records = _read_records(spark, path, list(columns.values()))
    line_no = F.col(_FIRST_LINE)
    df = _parse_records(records, columns, schema).select(
        line_no, _line_bucket(line_no), *_nan_to_null_columns(schema)
    )
    if files.fingerprint(spark, path)["files"] > 1:
        # Line numbers restart in each file, so records from multiple files have to be sorted.
        ordered = Sequences.of(materialize(df, "parsed-csv"), [], [line_no])
        numbered = ordered.with_measures(
            record_no=sum_of(F.lit(1), WindowFrame.BEFORE)
        ).rows()
        return numbered.select("record_no", *schema.names)
    skipped = _continuation_lines_by_bucket(records.lines)
    n_bytes = (
        skipped.agg(total_bytes(skipped) + F.sum(8 * F.size("_skipped"))).first()[0]
        or 0
    )
    n_skipped = F.col("_n_before") + F.size(F.filter("_skipped", lambda x: x < line_no))
    joined = lookup_join(df, skipped, ["_stretch"], line_no, n_bytes)
    return joined.select((line_no - 1 - n_skipped).alias("record_no"), *schema.names)


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read a folder's text files as (file_name, line_no, line), with one-based line numbers.

    Large files are read in parallel blocks. Per-block line counts give the offsets that convert
    a position within a block to a line number in the file, without sorting any text.
    """
    if not files.list_names(spark, folder):
        raise InputError(f"There are no files in {folder}.")
    keys = ["file_name", "block_start"]
    lines = spark.read.text(folder, lineSep=line_end).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_id"),
        F.col("value").alias("line"),
    )
    # Block boundaries depend on the number of executors, so they could change between scans.
    lines = materialize(lines, "lines")
    counts = lines.groupBy(keys).agg(
        F.count("*").alias("n"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = checkpoint(
        counts.select(*keys, (last_line_no - F.col("last_id")).alias("shift"))
    )
    return lookup_join(lines, offsets, keys, spread_by="scan_id").select(
        "file_name", (F.col("scan_id") + F.col("shift")).alias("line_no"), "line"
    )


def _build_file_schema(columns: Mapping[str, str], schema: StructType) -> StructType:
    """Build a file's schema from the declared types; undeclared columns default to string."""
    types = {field.name: field.dataType for field in schema}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


def _nan_to_null_columns(schema: StructType) -> list[Column]:
    return [
        (
            F.nanvl(field.name, F.lit(None)).alias(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        for field in schema
    ]


def _line_bucket(line_no: Column) -> Column:
    return F.floor(line_no / _LINES_PER_STRETCH).alias("_stretch")


def _continuation_lines_by_bucket(lines: DataFrame) -> DataFrame:
    """List the lines that start no record per bucket, with their count in all earlier buckets."""
    line_no = F.col("line_no")
    is_skipped = ~F.col("starts_record")
    # Keep each bucket's first line so that buckets with no skipped lines still get a row.
    filtered = lines.where(is_skipped | (line_no % _LINES_PER_STRETCH == 0))
    skipped = F.collect_list(F.when(is_skipped, line_no)).alias("_skipped")
    buckets = materialize(
        filtered.groupBy(_line_bucket(line_no)).agg(skipped), "stretches"
    )
    ordered = Sequences.of(buckets, [], [F.col("_stretch")])
    counts = ordered.with_measures(
        _n_before=sum_of(F.size("_skipped"), WindowFrame.BEFORE)
    ).rows()
    return materialize(
        counts.select("_stretch", "_skipped", "_n_before"), "skipped-lines"
    )


def _parse_records(
    records: _Records, columns: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Parse each record into typed columns, keeping its starting line number."""
    options = {name: str(value) for name, value in (_DIALECT | _STRICT).items()}
    parsed = F.from_csv("record", _build_file_schema(columns, schema).toDDL(), options)
    return records.texts.select(
        F.col("line_no").alias(_FIRST_LINE), F.inline(F.array(parsed))
    )


def _has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Check for multiline quoted fields, which limit Spark's CSV reader to one task per file."""
    return not spark.read.text(path).where(_has_odd_quotes("value")).isEmpty()


def _has_odd_quotes(line: str) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _read_records(spark: SparkSession, path: str, headings: Sequence[str]) -> _Records:
    """Read the data records of multiline CSV files, using multiple tasks per file.

    Within a file, lines with an odd number of quotes alternately open and close a multiline
    record. Only the lines of multiline records are shuffled.
    """
    lines = read_lines(spark, path, "\n")
    rank = F.col("number")
    line_no = F.col("line_no")
    boundaries = materialize(
        lines.where(_has_odd_quotes("line")).drop("line"), "odd-lines"
    )
    ordered = Sequences.of(
        boundaries, ["file_name"], [line_no], ["line_no"]
    ).with_previous("opening")
    ordered = ordered.with_measures(
        number=position(), n_odd=sum_of(F.lit(1), WindowFrame.WHOLE)
    ).rows()
    # An unclosed quote produces a single-line record, which fails the validation below.
    is_last = rank == F.col("n_odd")
    start = F.when(rank % 2 == 0, F.col("opening.line_no")).when(is_last, line_no)
    span_line_no = F.explode(F.sequence(start, line_no)).alias("line_no")
    spans = materialize(
        ordered.select("file_name", span_line_no, start.alias("first")), "spans"
    )
    tagged = lookup_join(lines, spans, ["file_name", "line_no"], spread_by="line_no")

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    error = F.raise_error(
        F.format_string("Broken quoting in %s, line %d", "file_name", "first")
    )
    multiline_records = (
        tagged.where(F.isnotnull("first"))
        .groupBy("file_name", "first")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    record = F.regexp_replace("line", r"\r\z", "")
    records = tagged.where(F.isnull("first")).select(
        "file_name", "line_no", record.alias("record")
    )
    validated_record = F.when(text.is_csv_record(record), record).otherwise(error)
    records = records.union(
        multiline_records.select("file_name", "first", validated_record)
    )

    expected_header = F.array(*(F.lit(heading or None) for heading in headings))
    header_matches = text.parse_csv_fields(F.col("record")).eqNullSafe(expected_header)
    if mismatch := records.where(line_no == 1).where(~header_matches).first():
        raise InputError(
            f"The header of {mismatch.file_name} does not conform to the others."
        )
    starts_record = (line_no > 1) & F.coalesce(F.col("first") == line_no, record != "")
    return _Records(
        records.where((line_no > 1) & (F.col("record") != "")),
        tagged.select("line_no", starts_record.alias("starts_record")),
    )
