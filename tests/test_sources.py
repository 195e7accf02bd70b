"""Tests for validated input reads and atomic output writes."""

import csv
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from swipesift.errors import ConfigurationError, InputError
from swipesift.operators.frames import create_local_table
from swipesift.plans.ingestion import EXPECTED_HEADER
from swipesift.session import run_concurrently_as_list
from swipesift.sources import csv_files, files, parts, schemas
from swipesift.sources.csv_files import read_lines, write_csv
from swipesift.sources.keyed_tables import KeyedTable
from swipesift.sources.tables import read_input, read_train, read_transactions
from swipesift.sources.versions import OutputFolder
from swipesift.sources.workspace import (
    materialize,
    prepare_shared_folder,
    temporary_scratch,
)
from tests.made_up import VALID_CSV_LINE, make_dataframe, transaction
from tests.support import assert_same_table, session_settings


def test_single_error_lists_all_missing_inputs_and_columns(spark, tmp_path):
    make_dataframe(spark, [transaction(1)]).drop("amt", "dob").write.parquet(
        str(tmp_path / "train")
    )
    paths = {"train": str(tmp_path / "train"), "test": str(tmp_path / "absent")}
    with pytest.raises(
        InputError, match="lacks the columns amt, dob.*absent does not exist"
    ):
        read_transactions(spark, paths)


def test_rejects_empty_input_directory(spark, tmp_path):
    with pytest.raises(InputError, match="no readable files"):
        read_input(spark, str(tmp_path), schemas.TRANSACTIONS)


@pytest.mark.parametrize("row_number_heading", ["", "Unnamed: 0"])
def test_reads_raw_csv_with_unnamed_index_and_extra_columns(
    spark, tmp_path, row_number_heading
):
    header = row_number_heading + EXPECTED_HEADER.replace(",amt,", ",merchant,amt,")
    line = VALID_CSV_LINE.replace(",1.5,", ',"Shop, ""the""\nsecond",NaN,')
    (tmp_path / "txn_train.csv").write_text(f"{header}\n{line}\n")
    df = read_train(spark, str(tmp_path))
    assert df.dtypes == make_dataframe(spark, []).dtypes
    assert df.select("row_id", "amt", "job", "merch_lat").collect() == [
        (7, None, "Cook", -3.5)
    ]


def test_csv_without_multiline_fields_is_parsed_in_parallel(spark, tmp_path):
    line = VALID_CSV_LINE.replace("Cook", '"Cook, ""chief"""')
    (tmp_path / "txn_train.csv").write_text("\n".join([EXPECTED_HEADER, *[line] * 100]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_train(spark, str(tmp_path))
    assert len(df.inputFiles()) > 1
    assert df.groupBy("row_id", "job").count().collect() == [(7, 'Cook, "chief"', 100)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_csv_with_multiline_fields_is_parsed_in_parallel(
    spark, sample_dir, tmp_path, as_if_large, line_end
):
    jobs = [
        "a\n\nb",
        '"\n"',
        "\n",
        'one\r\n"two",\nthree\r',
        EXPECTED_HEADER + "\n",
    ] * 200
    source_df = read_train(spark, sample_dir).union(
        make_dataframe(spark, [transaction(0, job=job) for job in jobs])
    )
    with open(tmp_path / "txn_train.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["", *source_df.columns[1:]], *source_df.collect()]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        parsed_df = read_train(spark, str(tmp_path))
    assert len(parsed_df.inputFiles()) > 1
    assert_same_table(parsed_df.toArrow(), source_df.replace("", None).toArrow())


@pytest.mark.parametrize("n_lines", [1, 2])
def test_unescaped_quotes_raise_instead_of_dropping_rows(spark, tmp_path, n_lines):
    # The malformed lines are synthetic test data.
    lines = [
        EXPECTED_HEADER,
        *[VALID_CSV_LINE.replace("Cook", 'Co"ok'), VALID_CSV_LINE] * n_lines,
    ]
    (tmp_path / "txn_train.csv").write_text("\n".join(lines))
    with pytest.raises(
        SparkRuntimeException, match="Broken quoting in txn_train.csv, line 2"
    ):
        read_train(spark, str(tmp_path))


def test_csv_export_overwrites_previous_output_and_uses_crlf(
    spark, tmp_path, monkeypatch
):
    def export(rows):
        write_csv(
            create_local_table(spark, rows, "n int, note string").coalesce(1),
            f"{tmp_path}/out.csv",
        )
        return [path.read_bytes() for path in sorted(tmp_path.glob("out.csv/*.csv"))]

    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    assert len(export([(n, "old") for n in range(9)])) == 5
    assert export([(1, "a\nb"), (2, None), (3, ' "c", ')]) == [
        b'n,note\r\n1,"a\nb"\r\n2,\r\n',
        b'n,note\r\n3," ""c"", "\r\n',
    ]
    assert export([]) == [b"n,note\r\n"]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    csv_dir = tmp_path / "txn_train.csv"
    csv_dir.mkdir()
    swapped_header = EXPECTED_HEADER.replace("zip,city_pop", "city_pop,zip")
    for name, header in {"a.csv": EXPECTED_HEADER, "b.csv": swapped_header}.items():
        (csv_dir / name).write_text(f"{header}\n{VALID_CSV_LINE}\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_train(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c.csv": [f"line {n}" * (n % 3) for n in range(300)],
        "d.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]
    assert sorted(actual) == expected


def test_only_successful_runs_replace_latest_version(spark, output):
    with pytest.raises(InputError, match="no finished output"):
        output.latest()
    for n_rows in (3, 5):
        with output.new_version() as run:
            run.write("numbers", spark.range(n_rows))
    with pytest.raises(KeyboardInterrupt), output.new_version() as run:
        run.write("numbers", spark.range(9))
        raise KeyboardInterrupt
    assert output.latest().read("numbers").count() == 5


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, output):
    table, expected = KeyedTable(output, ["key"], max_parts=3), {}
    for step in range(8):
        changes = [
            (step, step, False),
            (100, step, False),
            (step - 2, 0, step % 2 == 0),
        ]
        table.upsert(
            create_local_table(spark, changes, "key int, value int, withdrawn boolean")
        )
        for key, value, is_deleted in changes:
            expected = {k: v for k, v in expected.items() if k != key}
            expected |= {} if is_deleted else {key: value}
        assert sorted(table.read().collect()) == sorted(expected.items())
    table.insert_new(
        create_local_table(spark, [(100, -1), (200, -1)], "key int, value int")
    )
    assert dict(table.read().collect()) == expected | {200: -1}


def test_small_upserts_do_not_rewrite_large_snapshot(spark, output):
    table = KeyedTable(output, ["id"], max_parts=3)
    table.upsert(spark.range(200_000))
    snapshot_files = set(table.read().inputFiles())
    for step in range(1, 7):
        table.upsert(spark.range(-step, 1 - step))
    assert snapshot_files < set(table.read().inputFiles())
    assert table.read().count() == 200_006


def test_finds_latest_version_without_full_listing(spark, tmp_path, monkeypatch):
    (tmp_path / "_finished").mkdir()
    for number in range(3_000):
        (tmp_path / "_finished" / f"{number:08d}").write_text(
            f'{{"name": "{number:08d}-x"}}'
        )
    probes, exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: probes.append(args) or exists(*args)
    )
    versioned_output = OutputFolder(spark, str(tmp_path))
    assert versioned_output.latest().number == 2_999 and len(probes) < 50
    probes.clear()
    assert versioned_output.next_number() == 3_000 and len(probes) == 1


def test_append_only_table_bounds_files_read_and_expires_only_own_versions(
    spark, tmp_path, monkeypatch
):
    def make_daily_batch(day):
        return spark.range(day, day + 1, numPartitions=1).selectExpr(
            "id * 86400 AS time"
        )

    monkeypatch.setattr(parts, "GRACE_VERSIONS", 2)
    previous_log, log = (
        parts.AppendOnlyTable(OutputFolder(spark, str(tmp_path)), "time", max_parts=4)
        for _ in "12"
    )
    previous_log.append(make_daily_batch(0))
    for day in range(1, 30):
        log.append(make_daily_batch(day))
        assert len(log.since((day - 1) * 86_400).inputFiles()) <= 5
    assert (log.read().count(), log.since(10 * 86_400).count()) == (30, 20)
    assert len(list(tmp_path.glob("0*"))) <= 8
    assert previous_log.folder.version(0).read("added").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_removes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with temporary_scratch(spark):
        [inner_df] = run_concurrently_as_list(
            spark, lambda: materialize(outer_df, "copy")
        )
        scratch_files = inner_df.inputFiles()
    assert scratch_files
    assert not any(files.exists(spark, path) for path in scratch_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        prepare_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
