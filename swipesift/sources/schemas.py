"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TRANSACTION_FIELDS = {
    "trans_date_trans_time": _TEXT,
    "cc_num": _LONG,
    "category": _TEXT,
    "amt": _DOUBLE,
    "gender": _TEXT,
    "job": _TEXT,
    "city": _TEXT,
    "state": _TEXT,
    "zip": _LONG,
    "city_pop": _LONG,
    "lat": _DOUBLE,
    "long": _DOUBLE,
    "merch_lat": _DOUBLE,
    "merch_long": _DOUBLE,
    "dob": _TEXT,
}

TRANSACTIONS = _build_schema(row_id=_LONG, **_TRANSACTION_FIELDS, is_fraud=_INT)
UNLABELLED_TRANSACTIONS = _build_schema(row_id=_LONG, **_TRANSACTION_FIELDS)
FEED = _build_schema(txn_id=_LONG, received_at=_TIME, **_TRANSACTION_FIELDS)
CSV_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, line=_TEXT)
REVIEWS = _build_schema(
    review_id=_LONG,
    row_id=_LONG,
    reviewed_at=_TIME,
    verdict=_INT,
    case_no=_TEXT,
    note=_TEXT,
)
SCORE_LOG = _build_schema(
    row_id=_LONG, model=_TEXT, scored_at=_TIME, label=_INT, score=_DOUBLE
)
TRIAL_SCORES = _build_schema(
    row_id=_LONG, candidate_id=_LONG, fold=_INT, label=_INT, score=_DOUBLE
)
TRIAL_PARAMS = _build_schema(candidate_id=_LONG, model=_TEXT, params=_TEXT)

TABLES = {
    "txn_train": TRANSACTIONS,
    "txn_test": TRANSACTIONS,
    "txn_feed": FEED,
    "csv_lines": CSV_LINES,
    "fraud_reviews": REVIEWS,
    "score_log": SCORE_LOG,
    "trial_scores": TRIAL_SCORES,
    "trial_params": TRIAL_PARAMS,
}
