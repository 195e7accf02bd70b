"""Tests that streaming output matches batch output regardless of order, batching and restarts."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swipesift.sources import files, schemas
from swipesift.sources.tables import read_table, read_train, stream_input
from swipesift.streaming import duckdb_sql, queries
from swipesift.streaming.landing import Landing
from swipesift.streaming.monitoring import ModelMonitor
from swipesift.streaming.scoring import LiveScoring
from swipesift.streaming.spending import CardStatistics, OutlierAlerts, ProfiledJob
from swipesift.streaming.velocity import VelocityAlerts
from swipesift.streaming.volume import HourlyVolume
from tests import quick_models
from tests.made_up import make_arrow_table, feed_row, format_timestamp
from tests.support import (
    assert_same_table,
    collect_by_key,
    pairwise_roc_auc,
    run_sql,
    stop,
)

JOBS = {
    Landing: ("txn_feed", duckdb_sql.STREAM_LAND_TRANSACTIONS),
    HourlyVolume: ("txn_feed", duckdb_sql.STREAM_HOURLY_VOLUME),
    VelocityAlerts: ("txn_feed", duckdb_sql.STREAM_VELOCITY_ALERTS),
    CardStatistics: ("txn_feed", duckdb_sql.STREAM_CARD_STATS),
    OutlierAlerts: ("txn_feed", duckdb_sql.STREAM_OUTLIER_ALERTS),
    ModelMonitor: ("score_log", duckdb_sql.STREAM_MODEL_MONITORING),
}


class StreamSourceFolder:
    """A directory that tests write Parquet files to, and the file stream that reads it."""

    def __init__(self, spark, source_dir, schema=schemas.FEED):
        source_dir.mkdir()
        self._names = (source_dir / f"{index}.parquet" for index in itertools.count())
        self.stream = stream_input(spark, str(source_dir), schema)

    def deliver(self, table):
        path = next(self._names)
        staging_path = path.with_name(f"_{path.name}")
        pq.write_table(table, staging_path)
        staging_path.rename(path)


def _make_shuffled_batches(data_dir, table_name, n_batches=3):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[start::n_batches]) for start in range(n_batches)]


def _delete_batch_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between its write and its commit."""
    for commit_file in (job_dir / "progress" / "commits").iterdir():
        if commit_file.name.strip(".").partition(".")[0] == str(batch_id):
            commit_file.unlink()


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_out_of_order_stream_matches_batch_after_restarts_and_replay(
    spark, awkward_dir, tmp_path, job_type
):
    table_name, sql = JOBS[job_type]
    source = StreamSourceFolder(spark, tmp_path / "inbox", schemas.TABLES[table_name])
    for batch_id, batch in enumerate(_make_shuffled_batches(awkward_dir, table_name)):
        source.deliver(batch)
        job = job_type(spark, str(tmp_path / "job"))
        if isinstance(job, ProfiledJob):
            job.start_from(read_train(spark, awkward_dir))
        result_df = job.catch_up(source.stream)
        if batch_id == 1:
            _delete_batch_commit(tmp_path / "job", batch_id)
    expected = run_sql(sql, awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("failing_table", ["alerts", "hops", "newest_points"])
def test_velocity_alerts_recover_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch, as_if_large, failing_table
):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = VelocityAlerts(spark, str(tmp_path / "job"))
    first_batch, second_batch, third_batch = _make_shuffled_batches(
        awkward_dir, "txn_feed"
    )
    source.deliver(first_batch)
    job.catch_up(source.stream)

    def commit_or_fail(session, path, metadata, write_json=files.write_json):
        (stop if f"/{failing_table}/" in path else write_json)(session, path, metadata)

    source.deliver(second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", commit_or_fail)
        job.catch_up(source.stream)
    source.deliver(third_batch)
    expected = run_sql(duckdb_sql.STREAM_VELOCITY_ALERTS, awkward_dir)
    assert_same_table(job.catch_up(source.stream).toArrow(), expected)


def test_late_rows_insert_update_and_retract_velocity_alerts(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = VelocityAlerts(spark, str(tmp_path / "job"))

    def ingest_and_get_alerts(txn_id, minutes, lat, cc_num=1):
        event_time = format_timestamp(minutes=minutes)
        row = feed_row(txn_id, trans_date_trans_time=event_time, lat=lat, cc_num=cc_num)
        source.deliver(make_arrow_table([row], schemas.FEED))
        return dict(
            job.catch_up(source.stream).select("txn_id", "prev_txn_id").collect()
        )

    assert ingest_and_get_alerts(1, minutes=60, lat=50.0) == {}
    assert ingest_and_get_alerts(2, minutes=0, lat=0.0) == {1: 2}
    assert ingest_and_get_alerts(3, minutes=20, lat=0.0) == {1: 3}
    assert ingest_and_get_alerts(4, minutes=30, lat=50.0, cc_num=None) == {1: 3}
    assert ingest_and_get_alerts(5, minutes=40, lat=None) == {}


@pytest.mark.parametrize(
    "job_type", [*JOBS, LiveScoring], ids=lambda job_type: job_type.__name__
)
def test_empty_source_returns_empty_table(spark, awkward_dir, tmp_path, job_type):
    table_name = "score_log" if job_type is ModelMonitor else "txn_feed"
    source = StreamSourceFolder(spark, tmp_path / "inbox", schemas.TABLES[table_name])
    job = job_type(spark, str(tmp_path / "job"))
    if isinstance(job, ProfiledJob):
        job.start_from(read_train(spark, awkward_dir))
    before_df = job.catch_up(source.stream)
    assert (
        before_df.where("n_new > 0") if job_type is CardStatistics else before_df
    ).isEmpty()
    source.deliver(pq.read_table(f"{awkward_dir}/{table_name}.parquet"))
    after_df = job.catch_up(source.stream)
    assert after_df.dtypes == before_df.dtypes and not after_df.isEmpty()


def test_velocity_alerts_remain_correct_over_many_micro_batches(
    spark, awkward_dir, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = VelocityAlerts(spark, str(tmp_path / "job"))
    for batch in _make_shuffled_batches(awkward_dir, "txn_feed", 15):
        source.deliver(batch)
    alerts_df = job.catch_up(
        stream_input(spark, str(tmp_path / "inbox"), schemas.FEED, 1)
    )
    assert_same_table(
        alerts_df.toArrow(), run_sql(duckdb_sql.STREAM_VELOCITY_ALERTS, awkward_dir)
    )
    assert len(job.output("hops").latest().note()["parts"]) < 5


def test_running_job_picks_up_new_files(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = HourlyVolume(spark, str(tmp_path / "job"))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for n_hours in (1, 2):
            source.deliver(
                make_arrow_table(map(feed_row, range(n_hours)), schemas.FEED)
            )
            # The first call may return based on a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [row.n for row in job.result().collect()] == [1] * n_hours
    finally:
        query.stop()


def test_landing_deduplicates_before_shuffle(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = Landing(spark, str(tmp_path / "job"))
    source.deliver(make_arrow_table([feed_row(1), feed_row(2)] * 15_000, schemas.FEED))
    query = job.start(source.stream)
    query.awaitTermination()
    assert job.result().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_landing_quarantines_invalid_rows(spark, awkward_dir, tmp_path):
    landed_df = queries.stream_land_transactions(spark, awkward_dir, str(tmp_path))
    job = Landing(spark, str(tmp_path))
    assert job.accepted().columns == [*schemas.FEED.names, "transaction_timestamp"]
    assert job.accepted().count() == landed_df.where("status = 'ok'").count()
    statuses = {row.status for row in job.quarantined().collect()}
    assert statuses == {"bad_time", "no_card", "no_amount"}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_scoring_matches_batch_with_one_score_per_transaction(
    spark, awkward_dir, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path / "inbox")
    job = LiveScoring(spark, str(tmp_path / "job"))
    job.train(read_train(spark, awkward_dir), quick_models.FOREST)
    job.start_from(read_train(spark, awkward_dir))
    for batch_id, batch in enumerate(_make_shuffled_batches(awkward_dir, "txn_feed")):
        source.deliver(batch)
        stream_scores_df = job.catch_up(source.stream)
        if batch_id == 1:
            _delete_batch_commit(tmp_path / "job", batch_id)
    batch_scores_df = job.score(
        job.model(), read_table(spark, awkward_dir, "txn_feed").distinct()
    )
    assert_same_table(stream_scores_df.toArrow(), batch_scores_df.toArrow())


def test_live_scoring_detects_held_out_frauds(spark, sample_dir):
    scored_by_id = collect_by_key(
        queries.stream_score_transactions(spark, sample_dir), "row_id"
    )
    rows = read_table(spark, sample_dir, "txn_test").collect()
    assert len(scored_by_id) == len(rows)
    labels, scores = zip(
        *((row.is_fraud, scored_by_id[row.row_id].score) for row in rows)
    )
    assert pairwise_roc_auc(labels, scores) >= 0.8
