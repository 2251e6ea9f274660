"""Streams under many restarts, scattered copies and batches that fail halfway."""

import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lagwood.plans import streams, streams_sql
from lagwood.sources.keyed_table import KeyedTable
from lagwood.sources.registry import Registry
from lagwood.sources.tables import SCHEMAS, read_table
from lagwood.streaming import monitoring, scoring, series
from lagwood.streaming.backfill import Backfill
from lagwood.streaming.runtime import BATCH_BYTES_SETTING, Inbox, start
from tests.support import assert_same_table, make_df, run_sql, to_sorted_tuples


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: Inbox(spark, f"{tmp_path}/inbox/{table}", SCHEMAS[table])


@pytest.fixture
def catch_up(spark, tmp_path):
    return lambda writer: start(
        spark, writer, f"{tmp_path}/progress"
    ).awaitTermination()


@pytest.fixture
def scatter(spark, odd_data, inbox, catch_up):
    """Run a job over three deliveries that part copies of a row and ignore all order."""

    def run(job, *tables):
        for part in range(3):
            for table in tables:
                chosen = F.pmod(F.xxhash64("_metadata.row_index"), 3) == part
                inbox(table).deliver(
                    str(part), read_table(spark, odd_data, table).where(chosen)
                )
            catch_up(job(*(inbox(table).stream() for table in tables)))

    return run


def test_predictions_count_once_across_batches(spark, odd_data, scatter, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/out", ["run_id"])
    scatter(partial(monitoring.track_run_metrics, table=table), "holdout_predictions")
    assert_same_table(
        table.read(), run_sql(streams_sql.RUNNING_METRICS_STREAM, odd_data)
    )


def test_requests_count_once_across_batches(spark, odd_data, scatter, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/out", ["hour", "outcome"])
    scatter(partial(monitoring.count_request_outcomes, table=table), "score_requests")
    assert_same_table(
        table.read(), run_sql(streams_sql.REQUEST_OUTCOMES_STREAM, odd_data)
    )


def test_pairs_form_whichever_side_comes_first(spark, odd_data, scatter, tmp_path):
    folder = f"{tmp_path}/out"
    scatter(
        partial(series.match_feeds, folder=folder), "signal_readings", "price_quotes"
    )
    expected = run_sql(streams_sql.ALIGN_SERIES_STREAM, odd_data)
    assert_same_table(
        spark.read.parquet(folder).select(expected.column_names), expected
    )


def test_forecasts_ignore_arrival_order(
    spark, odd_data, scatter, inbox, catch_up, tmp_path
):
    history, forecasts = (
        KeyedTable(spark, f"{tmp_path}/{n}", ["series_id"]) for n in "hf"
    )
    forest = Registry(spark, odd_data).forest()

    def job(signal):
        return series.upsert_forecasts(signal, forest, history, forecasts)

    scatter(job, "signal_readings")
    assert_same_table(forecasts.read(), run_sql(streams_sql.FORECAST_STREAM, odd_data))

    before = to_sorted_tuples(forecasts.read())
    spoiler = (10**6, before[0][0], "2030-01-01", float("inf"), None)
    inbox("signal_readings").deliver(
        "last", make_df(spark, [spoiler], SCHEMAS["signal_readings"])
    )
    catch_up(job(inbox("signal_readings").stream()))
    assert to_sorted_tuples(forecasts.read()) == before[1:]


def test_a_request_logged_again_is_not_rescored_by_the_next_model(
    spark, odd_data, inbox, catch_up, tmp_path
):
    requests = inbox("score_requests")
    folder = f"{tmp_path}/out"
    log = read_table(spark, odd_data, "score_requests")
    for name, delivery in [
        ("base", log.where("received_at < '2023-11-15'")),
        ("base_raw", log),
    ]:
        requests.deliver(name, delivery)
        forest = Registry(spark, odd_data).forest(name)
        catch_up(
            scoring.answer_each_request_once(requests.stream(), forest, name, folder)
        )
    expected = run_sql(streams_sql.SCORE_STREAM_MODEL_SWAP, odd_data)
    assert_same_table(spark.read.parquet(folder).drop("raw_prediction"), expected)


def test_live_features_over_many_batches_of_a_running_stream(
    spark, odd_data, inbox, tmp_path
):
    readings = inbox("signal_readings")
    log = read_table(spark, odd_data, "signal_readings")
    history = KeyedTable(spark, f"{tmp_path}/history", ["series_id"])
    writer = series.append_live_features(readings.stream(), history, f"{tmp_path}/out")
    query = start(spark, writer, f"{tmp_path}/progress", every="100 milliseconds")
    try:
        for week in range(43, 51):
            readings.deliver(str(week), log.where(F.weekofyear("received_at") == week))
            query.processAllAvailable()
    finally:
        query.stop()
    found = spark.read.parquet(f"{tmp_path}/out").drop("received_at", "batch_no")
    assert_same_table(found, run_sql(streams_sql.SIGNAL_FEATURES_STREAM, odd_data))


@pytest.mark.parametrize(
    "job",
    [
        streams.signal_features_stream,
        streams.forecast_stream,
        streams.running_metrics_stream,
    ],
)
def test_a_batch_that_fails_after_writing_is_replayed_safely(
    spark, odd_data, tmp_path, monkeypatch, job
):
    upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, changed, version):
        upsert(table, rows, changed, version)
        if version == 1:
            raise OSError("lost the machine")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            job(spark, odd_data, tmp_path)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), odd_data)
    assert_same_table(job(spark, odd_data, tmp_path), expected)


def test_running_a_finished_stream_again_adds_nothing(spark, odd_data, tmp_path):
    streams.score_stream(spark, odd_data, tmp_path)
    responses = streams.score_stream(spark, odd_data, tmp_path)
    assert_same_table(responses, run_sql(streams_sql.SCORE_STREAM, odd_data))
    kept = spark.read.parquet(f"{tmp_path}/responses").where("payload IS NOT NULL")
    assert to_sorted_tuples(kept.select("status").distinct()) == [("rejected",)]


INPUT_TABLES_BY_JOB = {
    streams.score_stream: ["score_requests"],
    streams.score_stream_model_swap: ["score_requests"],
    streams.request_outcomes_stream: ["score_requests"],
    streams.running_metrics_stream: ["holdout_predictions"],
    streams.forecast_stream: ["signal_readings"],
    streams.signal_features_stream: ["signal_readings"],
    streams.align_series_stream: ["signal_readings", "price_quotes"],
}


@pytest.mark.parametrize("job", INPUT_TABLES_BY_JOB)
def test_a_growing_log_loses_nothing_after_a_stop_or_a_finished_run(
    spark, odd_data, tmp_path, monkeypatch, job
):
    data_dir = shutil.copytree(odd_data, f"{tmp_path}/data")

    def run_on(thirds):
        """Later thirds hold late rows and copies, except for the job that needs arrival order."""
        for name in INPUT_TABLES_BY_JOB[job]:
            log = pq.read_table(f"{odd_data}/{name}.parquet")
            places = [at % 3 for at in range(len(log))]
            if job is streams.signal_features_stream:
                places = 2.999 * log["received_at"].to_pandas().rank(
                    method="dense", pct=True
                )
            so_far = log.filter(pa.array([place < thirds for place in places]))
            pq.write_table(so_far, f"{data_dir}/{name}.parquet")
        return job(spark, data_dir, f"{tmp_path}/out")

    def catch_up_then_stop(backfill, *arguments, catch_up=Backfill._catch_up):
        catch_up(backfill, *arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Backfill, "_catch_up", catch_up_then_stop)
        run_on(1)
    run_on(2)
    assert_same_table(
        run_on(3), run_sql(getattr(streams_sql, job.__name__.upper()), odd_data)
    )


@pytest.mark.parametrize("as_folder", [True, False])
def test_batches_are_bounded_and_a_folder_is_read_in_place(
    spark, odd_data, tmp_path, as_folder
):
    log = pq.read_table(f"{odd_data}/score_requests.parquet")
    path = tmp_path / "score_requests.parquet"
    pq.write_table(log, tmp_path / "whole")
    spark.conf.set(BATCH_BYTES_SETTING, (tmp_path / "whole").stat().st_size // 4)
    try:
        for parts in ([0, 1], [2, 3]) if as_folder else [[]]:
            for part in parts:
                path.mkdir(exist_ok=True)
                pq.write_table(
                    log.take(list(range(part, len(log), 4))), path / f"{part}.parquet"
                )
            if not as_folder:
                pq.write_table(log, path)
            found = streams.score_stream(
                spark, str(tmp_path), tmp_path / "out", model_dir=odd_data
            )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert_same_table(found, run_sql(streams_sql.SCORE_STREAM, odd_data))
    assert (tmp_path / "out/progress/commits/3").exists()
    assert (tmp_path / "out/inbox").exists() != as_folder


def test_a_table_refuses_a_stream_with_another_checkpoint(
    spark, odd_data, inbox, tmp_path
):
    requests = inbox("score_requests")
    table = KeyedTable(spark, f"{tmp_path}/out", ["hour"])
    requests.deliver("all", read_table(spark, odd_data, "score_requests"))

    def run(checkpoint):
        writer = monitoring.count_request_outcomes(requests.stream(), table)
        start(spark, writer, f"{tmp_path}/{checkpoint}").awaitTermination()

    run("one")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run("other")


@pytest.mark.parametrize("last_written", ["00000001", "batch_no=1"])
def test_matching_needs_no_state_store_and_replays_a_half_written_batch(
    spark, odd_data, tmp_path, monkeypatch, last_written
):
    def deliver_then_fail(inbox, name, rows, deliver=Inbox.deliver):
        deliver(inbox, name, rows)
        if "/pairs" in inbox.folder and name.startswith(last_written):
            raise OSError("lost the machine")

    with monkeypatch.context() as patch:
        patch.setattr(Inbox, "deliver", deliver_then_fail)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            streams.align_series_stream(spark, odd_data, tmp_path)
    found = streams.align_series_stream(spark, odd_data, tmp_path, lanes=3)
    assert_same_table(found, run_sql(streams_sql.ALIGN_SERIES_STREAM, odd_data))
    assert not (tmp_path / "progress/state").exists()


def test_matching_refuses_the_lines_of_another_checkpoint(
    spark, odd_data, inbox, tmp_path
):
    tables = INPUT_TABLES_BY_JOB[streams.align_series_stream]
    for table in tables:
        inbox(table).deliver("all", read_table(spark, odd_data, table))

    def run(checkpoint):
        writer = series.match_feeds(
            *(inbox(table).stream() for table in tables), f"{tmp_path}/out"
        )
        start(spark, writer, f"{tmp_path}/{checkpoint}").awaitTermination()

    run("one")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run("other")
