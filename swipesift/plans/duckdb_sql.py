"""DuckDB SQL reference implementations of the deterministic jobs, used to verify them in tests."""

from swipesift.features.duckdb_sql import (
    BOTH_SPLITS,
    ONE_HOT_VOCABULARY,
    SCALED_COLUMNS,
    card_features,
    row_features,
)

_FIELD_TYPES = {
    "row_id": "BIGINT",
    "trans_date_trans_time": "VARCHAR",
    "cc_num": "BIGINT",
    "category": "VARCHAR",
    "amt": "DOUBLE",
    **dict.fromkeys(("gender", "job", "city", "state"), "VARCHAR"),
    **dict.fromkeys(("zip", "city_pop"), "BIGINT"),
    **dict.fromkeys(("lat", "long", "merch_lat", "merch_long"), "DOUBLE"),
    "dob": "VARCHAR",
    "is_fraud": "INT",
}
_NUMBER_PATTERNS = {"INT": r"-?\d+", "BIGINT": r"-?\d+", "DOUBLE": r"-?\d+(\.\d+)?"}
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

_TYPED_FIELDS = ", ".join(
    f"""if(status = 'ok', try_cast(fields[{index}] AS {sql_type}), NULL) AS "{name}" """
    for index, (name, sql_type) in enumerate(_FIELD_TYPES.items(), start=1)
)
_VALID_NUMBERS_CONDITION = " AND ".join(
    f"""(fields[{index}] IS NULL OR regexp_full_match(fields[{index}], '{_NUMBER_PATTERNS[sql_type]}')
        AND isfinite(try_cast(fields[{index}] AS {sql_type})))"""
    for index, sql_type in enumerate(_FIELD_TYPES.values(), start=1)
    if sql_type in _NUMBER_PATTERNS
)

INGEST_CSV_FILES = f"""
WITH records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM csv_lines
    WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT *, CASE
        WHEN file_name NOT IN (
            SELECT file_name FROM csv_lines
            WHERE line_no = 1 AND line = ',{",".join(list(_FIELD_TYPES)[1:])}'
        ) THEN 'bad_file'
        WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{16}}') AND {_VALID_NUMBERS_CONDITION}
            THEN 'ok'
        ELSE 'bad_line' END AS status
    FROM records
)
SELECT file_name, line_no, status, {_TYPED_FIELDS} FROM judged
"""

_EMPTY_TEXTS_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, sql_type in _FIELD_TYPES.items()
    if sql_type == "VARCHAR"
)
EXPORT_CSV = f"SELECT * REPLACE ({_EMPTY_TEXTS_AS_NULL}) FROM txn_train"


def _scaled(name: str) -> str:
    value = f'"{name}"::DOUBLE'
    train_window = "FILTER (split = 'train') OVER ()"
    is_constant = f"min({value}) {train_window} = max({value}) {train_window}"
    scale = f"if({is_constant}, 1, stddev_pop({value}) {train_window})"
    return f"({value} - avg({value}) {train_window}) / {scale} AS {name}_scaled"


def _slot(name: str) -> str:
    predicate = f"column_name = '{name}' AND level IS NOT DISTINCT FROM {name}"
    return f"(SELECT slot FROM slots WHERE {predicate}) AS {name}_slot"


TRANSFORM_FEATURES = f"""
WITH slots AS (
    SELECT column_name, level, position - min(position) OVER (PARTITION BY column_name) AS slot
    FROM ({ONE_HOT_VOCABULARY})
    WHERE n_train > 0
)
SELECT split, row_id, is_fraud, {", ".join(map(_scaled, SCALED_COLUMNS))},
    {_slot("gender")}, {_slot("job")}, {_slot("city")},
    (SELECT count(*) + 25 FROM slots)::INT AS n_inputs
FROM {card_features(row_features(BOTH_SPLITS), within="split, cc_num")}
"""

MERGE_REVIEW_VERDICTS = """
WITH winners AS (
    SELECT row_id, review_id, verdict FROM fraud_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT row_id, train.is_fraud AS old_label, coalesce(verdict, train.is_fraud) AS is_fraud,
    review_id, coalesce(verdict, train.is_fraud) IS DISTINCT FROM train.is_fraud AS changed
FROM txn_train AS train LEFT JOIN winners USING (row_id)
"""

REFRESH_CARD_FEATURES = f"""
SELECT split, row_id, prev_unix_time, time_diff_hours, transaction_distance_km,
    transaction_velocity_kmh, impossible_velocity, avg_amt, stddev_amt, amt_zscore, amt_is_outlier
FROM {card_features(row_features(BOTH_SPLITS), tie_break="split = 'test', row_id")}
"""
