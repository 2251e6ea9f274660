"""Tests for forest training, persistence and scoring on data with known results."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from lagwood.columns import EXTENDED_FEATURES
from lagwood.models.boosting import BoostingSettings, fit_boosted_trees
from lagwood.models.errors import MissingModel
from lagwood.plans import serving
from lagwood.sources import registry
from lagwood.sources.registry import Registry
from tests.support import assert_same_table, to_sorted_tuples, write_table


def make_samples(spark, n_rows, target_fn, seed=0, series_id=1):
    """Generate independent random features (``lag_1`` is binary) and a target derived from them."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.normal(size=(n_rows, 10)), columns=[*EXTENDED_FEATURES, "noise"]
    )
    pdf = pdf.assign(
        series_id=series_id, row_idx=range(n_rows), lag_1=(pdf.lag_1 > 0).astype(float)
    )
    return spark.createDataFrame(pdf.assign(price_change=target_fn))


def step(rows):
    return 11 * rows.lag_1 - 3


def noisy(rows):
    return 4 * rows.change_prev + rows.noise


def r_squared(scored_df):
    return scored_df.selectExpr(
        "1 - avg(pow(price_change - predicted, 2)) / var_pop(price_change)"
    ).first()[0]


def test_boosting_is_independent_of_partitioning(spark):
    df = make_samples(spark, 40_000, noisy)
    settings = BoostingSettings(
        features=("lag_2", "change_prev", "rolling_mean"), n_trees=3
    )
    baseline_predictions, repartitioned_predictions = (
        fit_boosted_trees(train_df, settings)
        .transform(df)
        .select("row_idx", "predicted")
        for train_df in (df, df.repartition(5, "noise"))
    )
    assert_same_table(baseline_predictions, repartitioned_predictions)


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("other", "No model"), ("bare", "no scaler"), ("empty", "no forest")],
)
def test_registry_rejects_incomplete_models(spark, tmp_path, name, complaint):
    write_table(
        tmp_path,
        "stored_models",
        [("bare", True, []), ("empty", True, [("lag_1", 0, 1)])],
    )
    write_table(
        tmp_path, "forest_nodes", [("bare", 0, 0, None, None, None, None, 1.0, 1, 0.0)]
    )
    with pytest.raises(MissingModel, match=complaint):
        Registry(spark, str(tmp_path)).forest(name)


def test_tree_traversal_stops_at_and_reports_malformed_splits(spark, tmp_path, caplog):
    leaf = (None, None, None, None)
    nodes = [(0, 0, "lag_1", None, 1, 2, 2.0), (0, 1, *leaf, -9.0), (0, 2, *leaf, 9.0)]
    nodes += [(1, 0, "lag_1", 0.0, None, 1, 50.0), (1, 1, *leaf, 4.0)]
    write_table(tmp_path, "forest_nodes", [("base", *node, 1, 0.0) for node in nodes])
    write_table(tmp_path, "stored_models", [("base", False, [("lag_1", 0, 1)])])
    payload_template = (
        '{"data_lag1": %d, "data_change_prev_day": 0, "data_rolling_mean": 0}'
    )
    write_table(
        tmp_path, "score_requests", [(x, None, payload_template % x) for x in (0, 1)]
    )
    responses_df = serving.score_batch(spark, str(tmp_path), f"{tmp_path}/out")
    assert to_sorted_tuples(responses_df.select("request_id", "raw_prediction")) == [
        (0, 26),
        (1, 3),
    ]
    malformed_df = spark.read.parquet(f"{tmp_path}/out/damaged_splits").select(
        "tree_no", "lacks"
    )
    assert to_sorted_tuples(malformed_df) == [(0, ["threshold"]), (1, ["left_no"])]
    assert "2 splits of the forest lack" in caplog.text


def test_all_models_are_processed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(registry, "MODELS_AT_ONCE", 2)
    write_table(
        tmp_path,
        "stored_models",
        [(f"m{k}", False, [("lag_1", 0, 1)]) for k in range(5)],
    )
    leaves = [(f"m{k}", 0, 0, None, None, None, None, k, 1, 0.0) for k in range(5)]
    write_table(tmp_path, "forest_nodes", leaves)
    actual = serving.model_save_load(spark, str(tmp_path)).select(
        "model_name", "probe_value"
    )
    assert to_sorted_tuples(actual) == [(f"m{k}", k) for k in range(5)]
