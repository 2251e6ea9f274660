"""Test jobs on small inputs against hand-calculated results."""

import json
import math
from datetime import date, datetime

import pytest

from lagwood.plans import (
    archives,
    comparisons,
    exploration,
    features,
    feeds,
    serving,
)
from tests.support import assert_rows, write_table


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def lines(series_id, values, first_id=0):
    """Build one feed row per value, on consecutive days starting from 2024-01-01."""
    dates = [f"2024-01-{k + 1:02}" for k in range(len(values))]
    return [
        (first_id + k, series_id, dates[k], value, None)
        for k, value in enumerate(values)
    ]


def predictions(run_id, residuals, predict_fn=lambda row_idx: 0.0):
    outcomes = [
        (predict_fn(k) + residual, predict_fn(k))
        for k, residual in enumerate(residuals)
    ]
    return [(run_id, k, 1.0, None, 3.0, *outcome) for k, outcome in enumerate(outcomes)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return job(spark, str(tmp_path))

    return run_job


# Yields ten valid rows. The price changes by 1 in the eight training rows, then by 3 and by 5.
STEADY_THEN_RISING = {
    "signal_readings": lines(1, range(1, 16)),
    "price_quotes": lines(1, [*range(13), 15, 20]),
}
# Yields three valid rows, in which change_prev is 1, 2, 3 and the price changes by 1, 3, 2.
THREE_ROWS = {
    "signal_readings": lines(1, [1, 1, 1, 1, 2, 4, 7, 7]),
    "price_quotes": lines(1, [0, 0, 0, 0, 0, 1, 4, 6]),
}


def test_signal_gaps(run):
    readings = lines(1, [None, 2, None, math.nan, math.inf, None]) + lines(
        2, [None], first_id=9
    )
    assert_rows(
        run(features.signal_gaps, signal_readings=readings),
        [
            (0, 1, day(1), day(1), 1, "backward", 2.0),
            (2, 1, day(3), day(4), 2, "forward", 2.0),
            (5, 1, day(6), day(6), 1, "forward", math.inf),
            (9, 2, day(1), day(1), 1, "none", None),
        ],
    )


def test_alignment_coverage(run):
    readings = (
        lines(1, [1, 1, 1]) + lines(1, [None], first_id=5) + lines(2, [1], first_id=9)
    )
    date_texts = ["2024-01-01", "2024-01-01 00:00:00", " 2024-01-01", "2024-01-02"]
    date_texts += ["2024-01-03 00:00:01", "soon"]
    quotes = [(k, 1, text, 1.0, None) for k, text in enumerate(date_texts)]
    result_df = run(
        feeds.alignment_coverage, signal_readings=readings, price_quotes=quotes
    )
    assert_rows(
        result_df,
        [(1, 2, 1, 1, 2 * 3 + 1, day(1), day(2)), (2, 0, 1, 0, 0, None, None)],
    )


def test_time_sort(run):
    date_texts = ["2024-02-30", "2024-01-02", " 2024-01-03", "2024-01-02"]
    readings = [(k, 1, text, float(k), None) for k, text in enumerate(date_texts)]
    assert_rows(
        run(
            feeds.time_sort, signal_readings=readings, price_quotes=lines(1, [math.nan])
        ),
        [
            ("signal", 1, 1, 0, day(2), 1.0),
            ("signal", 3, 1, 1, day(2), 3.0),
            ("signal", 2, 1, 2, day(3), 2.0),
            ("signal", 0, 1, 3, None, 0.0),
            ("price", 0, 1, 0, day(1), None),
        ],
    )


def test_request_drift(run):
    def make_request(request_id, lag):
        body = {"data_lag1": lag, "data_change_prev_day": 3, "data_rolling_mean": 0}
        return request_id, day(1), json.dumps(body)

    scaler_params = [("lag_1", 1, 2), ("change_prev", 0, 1), ("rolling_mean", 4, 1)]
    result_df = run(
        serving.request_drift,
        score_requests=[
            make_request(1, 1),
            make_request(2, 9),
            make_request(2, 9),
            (3, day(2), "{}"),
        ],
        stored_models=[("base", True, scaler_params)],
    )
    expected = [
        ("lag_1", 2, 2, 2, 1),
        ("change_prev", 2, 3, 0, 0),
        ("rolling_mean", 2, -4, 0, 2),
    ]
    assert_rows(result_df, [(date(2024, 1, 1), *row) for row in expected])


def test_feature_target_grid(run):
    grid_df = run(exploration.feature_target_grid, **THREE_ROWS)
    expected_varying = [
        (0, 0, 1, 1.0, 1.0),
        (25, 49, 1, 2.0, 3.0),
        (49, 25, 1, 3.0, 2.0),
    ]
    assert_rows(
        grid_df.where("feature = 'change_prev'").drop("feature"), expected_varying
    )
    expected_constant = [
        (25, 0, 1, 1.0, 1.0),
        (25, 49, 1, 1.0, 3.0),
        (25, 25, 1, 1.0, 2.0),
    ]
    assert_rows(grid_df.where("feature = 'lag_5'").drop("feature"), expected_constant)


def test_signal_effect(run):
    result_df = run(exploration.signal_effect, **THREE_ROWS)
    assert_rows(result_df, [(1, 3, 0.5, 1.0, 0.5, 1 / math.sqrt(3))])


def test_baseline_metrics(run):
    expected_mse = {"zero": 17.0, "train_mean": 10.0, "previous": 4.0}
    expected = [
        (1, name, 2, mse, math.sqrt(mse), 1 - mse) for name, mse in expected_mse.items()
    ]
    assert_rows(run(comparisons.baseline_metrics, **STEADY_THEN_RISING), expected)


def test_stored_model_backtest(run):
    leaf = (None, None, None, None)
    nodes = [("exact", 0, 0, "lag_1", 0.25, 1, 2, 0), ("exact", 0, 1, *leaf, 3)]
    nodes += [("exact", 0, 2, *leaf, 5), ("flat", 0, 0, *leaf, math.log(5))]
    result_df = run(
        serving.stored_model_backtest,
        stored_models=[
            ("exact", False, [("lag_1", 13, 2)]),
            ("flat", True, [("lag_2", 0, 1)]),
        ],
        forest_nodes=[(*node, 1, 0) for node in nodes],
        **STEADY_THEN_RISING,
    )
    assert_rows(
        result_df, [("exact", 1, 2, 0.0, 0.0, 1.0), ("flat", 1, 2, 1.0, 1.0, 0.0)]
    )


def test_duplicate_metric_key_uses_last_value_even_with_nested_duplicates(run):
    docs = [
        '{"mse":1.5,"mse":{"a":1,"a":2},"r2":0.5}',
        '{"mse":{"a":1,"a":2},"mse":1.5,"features":["x"],"features":[{"a":1,"a":2}]}',
    ]
    result_df = run(
        archives.metrics_json_read,
        metric_files=[(k, k, "base", docs[k]) for k in (0, 1)],
    )
    expected = [("ok", None, 0.5, None), ("ok", 1.5, None, None)]
    assert_rows(result_df.select("status", "mse", "r2", "features"), expected)
