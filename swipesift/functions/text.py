"""Strict validation of manually entered codes and incoming CSV records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Sentinel that `null_safe_key` returns for null. No other value maps to it.
NULL_LEVEL = ""

# One RFC 4180 field. Possessive quantifiers keep matching linear on fields of any length.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def has_wrong_length(code: Column, length: int) -> Column:
    """Return true unless the code has exactly `length` code points; false for null."""
    return F.coalesce(F.length(code) != length, F.lit(False))


def has_non_numeric(code: Column) -> Column:
    """Return true if any character is outside Unicode's number categories; false for null."""
    return F.coalesce(code.rlike(r"\P{N}"), F.lit(False))


def null_safe_key(value: Column) -> Column:
    """Build a string grouping or join key that treats null as a distinct value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(NULL_LEVEL))


def is_csv_record(record: Column) -> Column:
    """Return true if the string is a single RFC 4180 record with no line terminator."""
    return record.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z")


def format_csv_record(values: Sequence[Column]) -> Column:
    """Format values as an RFC 4180 record with no line terminator.

    Nulls and empty strings both become empty fields.
    """

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    record = F.concat_ws(",", *(format_field(value.cast("string")) for value in values))
    # CSV readers skip empty lines, so quote the field if it is the only one and is empty.
    return F.when(record == "", '""').otherwise(record) if len(values) == 1 else record


def parse_csv_fields(line: Column) -> Column:
    """The texts of a record's fields, null where empty; null as a whole if the quoting is broken.

    Spark's CSV reader repairs stray quotes silently, which a delivery check must not do.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    raw_fields = F.when(~line.rlike(r'["\r\n]'), F.split(line, ",")).when(
        is_csv_record(line), fields
    )
    return F.transform(raw_fields, _unquote)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`.

    Numeric casts return null unless the value is a plain ASCII number within the type's range.
    """
    if data_type == StringType():
        return text
    number = text.try_cast(data_type)
    if data_type == DoubleType():
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(text.rlike(_INTEGER_PATTERN), number)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
