"""Table comparison helpers and reference implementations for tests."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np

from swipesift.operators.lookup import BROADCAST_BYTES_SETTING
from swipesift.operators.slicing import MIN_SLICE_ROWS_SETTING
from swipesift.sources import schemas

# Force small tables through the large-input code paths: many slices and no broadcast joins.
LARGE_INPUT_CONF = {MIN_SLICE_ROWS_SETTING: "5", BROADCAST_BYTES_SETTING: "0"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments):
    """Raise SimulatedCrash. Patch this over any step to make the job fail there."""
    raise SimulatedCrash


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the configuration of the shared Spark session."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql, data_dir, *extra_tables):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in (*schemas.TABLES, *extra_tables):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}\n!=\n{expected_row}"


def pairwise_roc_auc(labels, scores):
    """Compute ROC AUC by comparing every fraud score with every legitimate score."""
    labels = np.array(labels)
    scores = np.array(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + (margins == 0) / 2)) if margins.size else None


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(row[field.name]) for field in table.schema if field.type != "double"
        ]
        return exact_values, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
