"""End-to-end tests for the training jobs: held-out accuracy, invariants and saved outputs."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from lagwood.columns import BASE_FEATURES, EXTENDED_FEATURES, TARGET
from lagwood.models.errors import MissingModel, NoTrainingRows
from lagwood.models.forest import Forest
from lagwood.plans import comparisons, serving, serving_sql, training
from lagwood.plans.shared_sql import SAMPLES_CTES
from tests.support import assert_same_table, run_sql, write_table

ROW_KEY = ["series_id", "row_idx"]


def usable_rows(data_dir, features=BASE_FEATURES):
    """Return the train, test and excluded non-finite rows from the reference SQL."""
    samples = run_sql(f"WITH {SAMPLES_CTES} FROM samples", data_dir).to_pandas()
    is_finite = np.isfinite(samples[[*features, TARGET]]).all(axis=1)
    is_train = samples.split == "train"
    return (
        samples[is_finite & is_train],
        samples[is_finite & ~is_train],
        samples[~is_finite],
    )


@pytest.fixture(scope="module")
def linear_r2(spark, medium_data):
    r2 = comparisons.linear_baseline(spark, medium_data).first().r2
    assert r2 > 0.1
    return r2


def check_predictions(predictions_df, data_dir, features=BASE_FEATURES):
    """Assert that each test row has one valid prediction, and return the pooled R squared."""
    train, test, _ = usable_rows(data_dir, features)
    result = predictions_df.toPandas().sort_values(ROW_KEY)
    test = test.sort_values(ROW_KEY)
    assert np.allclose(
        result[[*ROW_KEY, *features, "actual"]], test[[*ROW_KEY, *features, TARGET]]
    )
    assert np.allclose(result.residual, result.actual - result.predicted)
    assert result.predicted.between(train[TARGET].min(), train[TARGET].max()).all()
    assert (result.groupby(list(features)).predicted.nunique() == 1).all()
    return 1 - np.mean(result.residual**2) / np.var(result.actual)


def test_served_predictions_match_saved_model(spark, odd_data, tmp_path):
    responses_df = training.train_then_serve(spark, odd_data, tmp_path / "out")
    model = Forest.load(spark, f"{tmp_path}/out/base/model")
    scaler_params = list(zip(model.features, model.scaler.means, model.scaler.scales))
    write_table(tmp_path, "stored_models", [("base", True, scaler_params)])
    write_table(
        tmp_path, "forest_nodes", [("base", *node) for node in model.nodes.collect()]
    )
    requests = pq.read_table(f"{odd_data}/score_requests.parquet")
    pq.write_table(requests, tmp_path / "score_requests.parquet")
    assert_same_table(responses_df, run_sql(serving_sql.SCORE_BATCH, tmp_path))


def test_serving_without_a_model_fails_before_any_output(spark, odd_data, tmp_path):
    with pytest.raises(MissingModel):
        serving.serve_saved_model(
            spark, odd_data, f"{tmp_path}/none", f"{tmp_path}/out"
        )
    assert not list(tmp_path.iterdir())


def test_averaging_trees_reduces_mse(spark, medium_data):
    train, test, _ = usable_rows(medium_data)
    trees = training.forest_fit(spark, medium_data).orderBy("tree_no").toPandas()
    assert list(trees.tree_no) == list(range(200))
    assert set(zip(trees.n_train, trees.n_test)) == {(len(train), len(test))}
    assert trees.depth.max() == 12 and (trees.n_nodes == 2 * trees.n_leaves - 1).all()
    assert trees.tree_mse.is_unique and trees.forest_mse[0] == trees.tree_mse[0]
    assert (trees.forest_mse <= trees.tree_mse.expanding().mean()).all()
    labels = np.sign(test[TARGET]) * np.log1p(test[TARGET].abs())
    assert trees.forest_mse[199] < np.var(labels)


def test_change_prev_has_highest_feature_importance(spark, medium_data):
    ranking = (
        training.fitted_feature_ranking(spark, medium_data)
        .orderBy("position")
        .toPandas()
    )
    assert tuple(ranking.feature) == EXTENDED_FEATURES
    assert (
        ranking.importance.sum() == pytest.approx(1) and (ranking.importance >= 0).all()
    )
    assert list(ranking["rank"]) == list(ranking.importance.rank(ascending=False))
    assert ranking.feature[ranking["rank"].idxmin()] == "change_prev"
    assert set(ranking.n_train) == {len(usable_rows(medium_data, EXTENDED_FEATURES)[0])}


def test_raw_and_transformed_targets_meet_r2_threshold(
    spark, medium_data, linear_r2, tmp_path
):
    train, test, _ = usable_rows(medium_data)
    metrics = training.target_transform_comparison(
        spark, medium_data, tmp_path
    ).collect()
    assert {row.target_transform for row in metrics} == {True, False}
    for row in metrics:
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.actual_variance == pytest.approx(np.var(test[TARGET]))
        assert row.r2 > 0.5 * linear_r2
        output_dir = tmp_path / ("signed_log" if row.target_transform else "raw_target")
        assert (
            Forest.load(spark, output_dir / "model").target_transform
            == row.target_transform
        )


def test_last_fold_matches_default_train_test_split(spark, medium_data, linear_r2):
    train, test, _ = usable_rows(medium_data)
    folds = (
        comparisons.forward_chaining_validation(spark, medium_data)
        .orderBy("fold")
        .collect()
    )
    assert [row.fold for row in folds] == [1, 2, 3, 4]
    assert [row.n_train + row.n_test for row in folds[:3]] == [
        row.n_train for row in folds[1:]
    ]
    assert (folds[3].n_train, folds[3].n_test) == (len(train), len(test))
    assert folds[3].r2 > 0.7 * linear_r2


def test_boosted_trees_accuracy_and_saved_outputs(
    spark, medium_data, linear_r2, tmp_path
):
    predictions_df = comparisons.boosted_trees(spark, medium_data, tmp_path)
    assert check_predictions(predictions_df, medium_data) > 0.7 * linear_r2
    model = PipelineModel.load(f"{tmp_path}/boosted/model")
    assert model.stages[0].getInputCols() == list(BASE_FEATURES)
    rescored_df = model.transform(predictions_df.drop("predicted")).select(
        predictions_df.columns
    )
    assert_same_table(rescored_df, predictions_df)
    assert {"r2", "n_trees", "max_depth", "step_size"} <= set(
        spark.read.json(f"{tmp_path}/boosted/metrics").columns
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_per_series_forests(spark, data, request, tmp_path):
    data_dir = request.getfixturevalue(data)
    train, test, non_finite = usable_rows(data_dir)
    stats = train.groupby("series_id")[TARGET].agg(["min", "max", "count"])
    result = training.per_series_forests(spark, data_dir, tmp_path).toPandas()
    result = result.join(stats, on="series_id")
    assert len(result) == test.series_id.isin(stats.index).sum()
    assert (result.n_train == result["count"]).all()
    assert result.predicted.between(result["min"] - 1e-9, result["max"] + 1e-9).all()
    assert data == "odd_data" or result.predicted.corr(result.actual) > 0.3

    untrained = spark.read.parquet(f"{tmp_path}/untrained_series").toPandas()
    assert set(untrained.series_id) == {*test.series_id, *non_finite.series_id} - set(
        stats.index
    )
    assert spark.read.parquet(f"{tmp_path}/models/trees").count() == 200 * len(stats)
    assert (
        spark.read.parquet(f"{tmp_path}/metrics").count() == result.series_id.nunique()
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_evaluate_extended,
        training.per_series_forests,
        comparisons.boosted_trees,
    ],
)
def test_model_is_independent_of_test_labels_and_row_order(
    spark, small_data, tmp_path, job
):
    sql = f"""
        WITH {SAMPLES_CTES},
        cuts AS (SELECT series_id, max(ts) AS cut FROM samples WHERE split = 'train' GROUP BY ALL)
        SELECT quote_id, series_id, date_text, if(ts > cut, price * 3, price) AS price, received_at
        FROM all_quotes LEFT JOIN cuts USING (series_id) ORDER BY hash(quote_id)"""
    pq.write_table(run_sql(sql, small_data), tmp_path / "price_quotes.parquet")
    shuffled = run_sql("FROM signal_readings ORDER BY hash(reading_id)", small_data)
    pq.write_table(shuffled, tmp_path / "signal_readings.parquet")
    merged = (
        job(spark, small_data)
        .toPandas()
        .merge(job(spark, tmp_path).toPandas(), on=ROW_KEY)
    )
    assert not np.allclose(merged.actual_x, merged.actual_y)
    assert np.allclose(merged.predicted_x, merged.predicted_y, rtol=1e-10, atol=1e-10)


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (training.train_evaluate, BASE_FEATURES),
        (training.train_evaluate_extended, EXTENDED_FEATURES),
        (comparisons.boosted_trees, BASE_FEATURES),
    ],
)
@pytest.mark.usefixtures("tiny_blocks")
def test_training_handles_edge_case_rows(spark, odd_data, job, features):
    assert np.isfinite(check_predictions(job(spark, odd_data), odd_data, features))


def test_training_with_insufficient_history(spark, tmp_path):
    def write_history(n_days):
        rows = [
            (k, 1, f"2024-01-0{k}", float(k * k), None) for k in range(1, n_days + 1)
        ]
        write_table(tmp_path / str(n_days), "signal_readings", rows)
        write_table(tmp_path / str(n_days), "price_quotes", rows)
        return str(tmp_path / str(n_days))

    one_row_dir = write_history(6)
    two_rows_dir = write_history(7)
    for job in (
        training.train_evaluate,
        comparisons.boosted_trees,
        comparisons.linear_baseline,
    ):
        with pytest.raises(NoTrainingRows):
            job(spark, one_row_dir)
    assert training.per_series_forests(spark, one_row_dir).count() == 0
    assert comparisons.forward_chaining_validation(spark, one_row_dir).count() == 0
    (fold,) = comparisons.forward_chaining_validation(spark, two_rows_dir).collect()
    assert tuple(fold) == (4, 1, 1, 0.0, pytest.approx(4.0), None)
    assert comparisons.boosted_trees(
        spark, two_rows_dir
    ).first().predicted == pytest.approx(11.0)
