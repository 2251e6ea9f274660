"""Tests that jobs avoid redundant scans and recomputation without changing their results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from lagwood.operators.groups import (
    HEAVY_ROWS_SETTING,
    HEAVY_SHARE_SETTING,
    SkewProfile,
)
from lagwood.plans import exploration, exploration_sql, feeds, feeds_sql
from lagwood.session import temporary_settings
from lagwood.sources.feeds import Feeds
from tests.support import assert_same_table, run_sql, to_sorted_tuples, write_table

EARLY = datetime(2023, 11, 1)
LATE = datetime(2023, 12, 2)


def write_feeds(folder, long_days=60):
    """Write synthetic feeds with one long series, a null key, duplicate dates and invalid rows."""
    rows = []
    for series_id, n_days in {
        1: long_days,
        None: 12,
        **dict.fromkeys(range(2, 12), 16),
    }.items():
        for k in range(n_days):
            day = str(date(2023, 1, 1) + timedelta(k))
            is_late = series_id in (1, 2, 3) and k % 7 == 3
            rows.append((series_id, day, float(k * k % 11), LATE if is_late else EARLY))
    for series_id in (1, 2):
        rows += [
            (series_id, "2023-01-09", value, LATE)
            for value in (None, math.nan, math.inf)
        ]
    rows += [
        (4, "soon", 1.0, LATE),
        (5, None, 1.0, LATE),
        (12, "2023-01-01", 1.0, LATE),
    ]
    for name in ("signal_readings", "price_quotes"):
        write_table(folder, name, [(row_id, *row) for row_id, row in enumerate(rows)])
    return str(folder)


@pytest.fixture(autouse=True)
def only_the_long_series_is_heavy(spark):
    with temporary_settings(
        spark, {HEAVY_ROWS_SETTING: "100", HEAVY_SHARE_SETTING: "0"}
    ):
        yield


@pytest.fixture
def data(tmp_path):
    return write_feeds(tmp_path / "data")


@pytest.fixture
def no_data(tmp_path):
    for name in ("signal_readings", "price_quotes"):
        write_table(tmp_path / "data", name, [])
    return str(tmp_path / "data")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture each Parquet write's physical plan by path, with auto-broadcast joins disabled."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def read_feeds_with_scan_counter(spark, data_dir):
    """Return the feeds and a function that reports how many times they have been scanned."""
    source = Feeds.read(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented = (
        df.mapInArrow(count_rows, df.schema) for df in (source.signal, source.price)
    )
    return Feeds(*instrumented), lambda: rows_read.value / source.lines.count()


@pytest.mark.parametrize(("long_days", "expected"), [(60, 3), (200, 4)])
def test_skewed_rows_are_materialized_only_when_cheaper_than_rescanning(
    spark, tmp_path, long_days, expected
):
    history, get_scan_count = read_feeds_with_scan_counter(
        spark, write_feeds(tmp_path, long_days)
    )
    history.features().rows.collect()
    assert get_scan_count() == expected


def test_refresh_matches_full_rebuild_on_skewed_and_edge_case_series(spark, data):
    expected = run_sql(feeds_sql.FEATURE_TABLE_REFRESH, data)
    assert_same_table(feeds.feature_table_refresh(spark, data), expected)


@pytest.mark.parametrize(("long_days", "heavy_scans"), [(16, 0), (60, 1 + 2)])
def test_refresh_does_not_recount_history(
    spark, tmp_path, monkeypatch, long_days, heavy_scans
):
    """The skewed series is materialized on initial load but not on rebuild, where it dominates."""
    data_dir = write_feeds(tmp_path, long_days)
    history, get_scan_count = read_feeds_with_scan_counter(spark, data_dir)
    monkeypatch.setattr(Feeds, "read", lambda *_: history)
    feeds.feature_table_refresh(spark, data_dir)
    assert get_scan_count() == 4 + heavy_scans


def test_small_incremental_load_can_push_series_over_skew_threshold(
    spark, tmp_path, monkeypatch
):
    profiles, original_take = [], SkewProfile.take

    def capture_profile(rows, keys):
        profiles.append(original_take(rows, keys))
        return profiles[-1]

    monkeypatch.setattr(SkewProfile, "take", capture_profile)
    feeds.feature_table_refresh(spark, write_feeds(tmp_path, long_days=52))
    assert [profile.heavy_rows for profile in profiles] == [0, 2 * (52 + 3)]


@pytest.mark.parametrize(
    ("start", "refreshed"), [("2000-01-01", True), ("2100-01-01", False)]
)
def test_refresh_handles_empty_initial_or_incremental_load(
    spark, data, start, refreshed
):
    actual = feeds.feature_table_refresh(spark, data, delivery_start=start).toArrow()
    expected = run_sql(feeds_sql.FEATURE_TABLE_REFRESH, data)
    assert_same_table(
        actual.drop_columns("refreshed"), expected.drop_columns("refreshed")
    )
    assert set(actual["refreshed"].to_pylist()) == {refreshed}


def test_report_reuses_features_and_counts(spark, data, tmp_path, written_plans):
    exploration.exploration_report(spark, data, f"{tmp_path}/out")
    # One join for non-skewed series and two for the skewed one: block summaries, then rows.
    assert sum("SortMergeJoin" in plan for plan in written_plans.values()) == 3
    assert "ReadSchema: struct<n_rows:bigint>" in written_plans[f"{tmp_path}/out/shape"]


def test_report_and_side_outputs_match_sql_on_skewed_and_edge_case_series(
    spark, data, tmp_path
):
    report_df = exploration.exploration_report(spark, data, tmp_path)
    assert_same_table(report_df, run_sql(exploration_sql.EXPLORATION_REPORT, data))
    expected = {
        "shape": run_sql(exploration_sql.TABLE_SHAPE, data),
        "head": run_sql(exploration_sql.FEATURE_HEAD, data).drop_columns("n_rows"),
        "target_histogram": run_sql(exploration_sql.TARGET_HISTOGRAM, data),
        "target_density": run_sql(exploration_sql.TARGET_DENSITY, data),
    }
    for name, expected_table in expected.items():
        assert_same_table(spark.read.parquet(f"{tmp_path}/{name}"), expected_table)


def test_report_writes_shape_table_for_empty_feeds(spark, no_data, tmp_path):
    assert exploration.exploration_report(spark, no_data, tmp_path).count() == 0
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/shape")) == [(0, 15)]


def test_grid_scans_features_once(spark, data, capsys):
    grid_df = exploration.feature_target_grid(spark, data)
    grid_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_same_table(grid_df, run_sql(exploration_sql.FEATURE_TARGET_GRID, data))


def test_grid_is_empty_for_empty_feeds(spark, no_data):
    assert exploration.feature_target_grid(spark, no_data).count() == 0
