"""Tests for loading one CSV file per split, using synthetic files written by the csv module."""

import csv
from contextlib import redirect_stdout
from io import StringIO
from itertools import cycle

import pytest

from swipesift.errors import InputError
from swipesift.plans import raw_files
from swipesift.sources.schemas import TRANSACTIONS
from swipesift.sources.tables import read_raw_files
from tests.made_up import SKEWED_CARD, VALID_CSV_LINE, transaction
from tests.support import LARGE_INPUT_CONF, collect_by_key, session_settings

JOB_TITLES = (
    None,
    " null ",
    'a "b",\\',
    "S\u00e3o\r",
    "\n\n",
    f"x\r\n{VALID_CSV_LINE}\n",
    "NaN",
    "y\n" * 900,
)


def write_file(path, rows, line_terminator="\r\n", names=TRANSACTIONS.names):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerows(
            [["", *names[1:]], *([row[name] for name in names] for row in rows)]
        )
    return str(path)


def test_record_numbers_and_values_are_preserved_across_partitions(
    spark, tmp_path, output
):
    jobs = zip([*range(90, 0, -3), 7, 7], cycle(JOB_TITLES))
    rows = [transaction(n, job=job, cc_num=SKEWED_CARD, lat=n / 7) for n, job in jobs]
    paths = {
        "train": write_file(tmp_path / "train.csv", rows),
        "test": write_file(tmp_path / "test.txt", rows, "\n"),
        "empty": write_file(tmp_path / "empty.csv", []),
    }
    (tmp_path / "test.txt").write_bytes(
        (tmp_path / "test.txt").read_bytes().removesuffix(b"\n")
    )
    settings = LARGE_INPUT_CONF | {"spark.sql.files.maxPartitionBytes": "1500"}
    with session_settings(spark, settings), output.new_version() as run:
        assert spark.read.text(paths["train"]).rdd.getNumPartitions() > 5
        loaded = collect_by_key(raw_files.load(paths, run), "split", "record_no")
    assert {key: row[2:] for key, row in loaded.items()} == {
        (split, record_no): tuple(row.values())
        for split in ("train", "test")
        for record_no, row in enumerate(rows)
    }
    assert dict(run.read("row_counts").collect()) == {
        "train": 32,
        "test": 32,
        "empty": 0,
    }


def test_record_numbering_handles_blank_lines_and_multiline_fields_without_sort(
    spark, tmp_path
):
    rows = [
        transaction(n, job="a\n\nb" if n % 1_300 == 0 else "c") for n in range(3_500)
    ]
    path = tmp_path / "train.csv"
    write_file(path, rows)
    path.write_bytes(path.read_bytes().replace(b"\r\n1020,", b"\r\n\r\n\n1020,"))
    [loaded_df] = read_raw_files(spark, {"train": str(path)}).values()
    assert sorted(row[:2] for row in loaded_df.collect()) == [
        (n, n) for n in range(3_500)
    ]
    with redirect_stdout(StringIO()) as plan:
        loaded_df.explain()
    assert "Window" not in plan.getvalue()


def test_missing_file_and_missing_column_are_reported_in_one_error(
    spark, tmp_path, output
):
    unlabelled_path = write_file(
        tmp_path / "train.csv", [transaction(1)], names=TRANSACTIONS.names[:-1]
    )
    expected = "lacks the columns is_fraud.*absent does not exist"
    with pytest.raises(InputError, match=expected), output.new_version() as run:
        raw_files.load(
            {"train": unlabelled_path, "test": str(tmp_path / "absent")}, run
        )
    assert not output.exists()
