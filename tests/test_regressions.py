"""Tests comparing least-squares, quantile and Huber regression with NumPy reference solutions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lagwood.columns import BASE_FEATURES, SERIES_KEYS, TARGET
from lagwood.models.errors import NoTrainingRows
from lagwood.models.linear import WhitenedDesign, fit_least_squares
from lagwood.models.quantile import fit_quantiles
from lagwood.models.robust import fit_huber_lines
from lagwood.operators.groups import Groups
from lagwood.plans import comparisons, exploration, features_sql, samples_sql
from tests.support import assert_rows, run_sql

QUANTILES = (0.05, 0.5, 0.95)


def make_training_df(spark, x, y):
    return spark.createDataFrame(
        pd.DataFrame(x, columns=BASE_FEATURES).assign(price_change=y)
    )


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def get_weights(model):
    return np.array([model.intercept, *model.coefficients.values()])


def pinball_loss(residuals, quantile):
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean(axis=-1)


def load_train_test_arrays(data_dir):
    pdf = run_sql(samples_sql.ASSEMBLE_FEATURES, data_dir).to_pandas()
    for split in ("train", "test"):
        split_pdf = pdf[pdf.split == split]
        yield with_intercept(np.stack(split_pdf.features)), split_pdf[TARGET].to_numpy()


def huber_loss(residuals, delta):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= delta, abs_error**2 / 2, delta * (abs_error - delta / 2)
    ).mean()


def assert_minimizes_huber_loss(fits, points):
    eligible_points = points.groupby("series_id").filter(
        lambda group: len(group) >= 3
        and group.x.nunique() > 1
        and group.y.nunique() > 1
    )
    assert sorted(row.series_id for row in fits) == sorted(
        set(eligible_points.series_id)
    )
    for row in fits:
        series_points = points[points.series_id == row.series_id]
        x = series_points.x.to_numpy()
        y = series_points.y.to_numpy()
        delta = 1.345 * y.std(ddof=1)
        residuals = np.zeros(len(y))
        for _ in range(500):
            sqrt_weights = np.sqrt(delta / np.maximum(np.abs(residuals), delta))
            design = with_intercept(x - x.mean())
            residuals = (
                y
                - design
                @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
            )
        assert (row.n, row.delta) == (len(y), pytest.approx(delta))
        recomputed_loss = huber_loss(y - row.intercept - row.slope * x, delta)
        assert row.loss == pytest.approx(recomputed_loss, rel=1e-7, abs=1e-12)
        assert row.loss <= huber_loss(residuals, delta) * (1 + 1e-7) + 1e-12


@pytest.mark.parametrize(
    "mixing",
    [
        np.eye(3),
        [[1, 0, 3], [0, 1, 0], [0, 0, 0]],
        [[1, 0, 0], [0, 0, 0], [0, 0, 1]],
        np.zeros((3, 3)),
    ],
    ids=["independent", "collinear", "one_constant", "all_constant"],
)
def test_least_squares_returns_minimum_norm_solution(spark, mixing):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 3)) @ mixing + 0.1
    y = x @ [1, -2, 0.5] + rng.normal(size=60)
    slopes = np.linalg.pinv(np.round(x - x.mean(axis=0), 14), rtol=1e-9) @ y
    model = fit_least_squares(
        WhitenedDesign.measure(make_training_df(spark, x, y), BASE_FEATURES)
    )
    assert get_weights(model) == pytest.approx(
        [y.mean() - slopes @ x.mean(axis=0), *slopes]
    )


def test_least_squares_ignores_floating_point_noise(spark):
    ramp = 1 + 0.1 * np.arange(61)
    x = np.column_stack([ramp[1:], np.diff(ramp), ramp[1:] - 0.2])
    y = np.random.default_rng(0).normal(size=60)
    half_slope = np.polyfit(ramp[1:], y, 1)[0] / 2
    model = fit_least_squares(
        WhitenedDesign.measure(make_training_df(spark, x, y), BASE_FEATURES)
    )
    assert get_weights(model)[1:] == pytest.approx(
        [half_slope, 0, half_slope], abs=1e-9
    )


def test_empty_training_set_raises(spark):
    with pytest.raises(NoTrainingRows):
        WhitenedDesign.measure(
            make_training_df(spark, np.ones((1, 3)), 1.0).where("false"), BASE_FEATURES
        )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_linear_baseline_matches_numpy(spark, data, request):
    data_dir = request.getfixturevalue(data)
    (x, y), (test_x, test_y) = load_train_test_arrays(data_dir)
    weights = np.linalg.lstsq(x, y)[0]
    mse = np.mean((test_y - test_x @ weights) ** 2)
    expected = (len(y), len(test_y), *weights, mse, 1 - mse / test_y.var())
    assert_rows(comparisons.linear_baseline(spark, data_dir), [expected], 1e-8)


@pytest.mark.parametrize("noise", ["heavy", "tied", "none", "constant"])
def test_quantile_fits_match_brute_force_optimum(spark, noise):
    rng = np.random.default_rng(5)
    x = rng.standard_t(2, size=(22, 3)) * [1000, 0.01, 1]
    y = {
        "heavy": x[:, 1] * 300 + rng.standard_cauchy(22),
        "tied": (rng.random(22) < 0.2).astype(float),
        "none": x @ [0.001, 20, 1] + 4,
        "constant": np.full(22, 0.1),
    }[noise]
    design = with_intercept(x)
    subsets = np.array(list(combinations(range(22), 4)))
    planes = np.linalg.solve(design[subsets], y[subsets, None])[..., 0]
    train_df = make_training_df(spark, x, y).coalesce(2)
    models = fit_quantiles(
        train_df, WhitenedDesign.measure(train_df, BASE_FEATURES), QUANTILES
    )
    for quantile, model in zip(QUANTILES, models):
        min_loss = pinball_loss(y - planes @ design.T, quantile).min()
        assert (
            pinball_loss(y - design @ get_weights(model), quantile)
            <= min_loss * 1.0002 + 1e-12
        )


def test_tail_quantile_metrics_match_reported_coefficients(spark, medium_data):
    (x, y), (test_x, test_y) = load_train_test_arrays(medium_data)
    actual = (
        comparisons.tail_quantile_regression(spark, medium_data)
        .orderBy("percent")
        .collect()
    )
    for quantile, (
        percent,
        n_train,
        n_test,
        *weights,
        train_loss,
        test_loss,
        coverage,
    ) in zip(QUANTILES, actual, strict=True):
        assert (percent, n_train, n_test) == (100 * quantile, len(y), len(test_y))
        assert train_loss == pytest.approx(pinball_loss(y - x @ weights, quantile))
        assert test_loss == pytest.approx(
            pinball_loss(test_y - test_x @ weights, quantile)
        )
        assert coverage == pytest.approx(np.mean(test_y <= test_x @ weights))

        refined_weights = np.array(weights)
        for _ in range(300):
            residuals = y - x @ refined_weights
            sample_weights = np.where(
                residuals > 0, quantile, 1 - quantile
            ) / np.maximum(np.abs(residuals), 1e-6)
            refined_weights = np.linalg.lstsq(
                x * np.sqrt(sample_weights)[:, None], y * np.sqrt(sample_weights)
            )[0]
        assert train_loss <= 1.0002 * pinball_loss(y - x @ refined_weights, quantile)


@pytest.mark.usefixtures("either_path")
def test_huber_fit_handles_outliers_and_degenerate_series(spark):
    rng = np.random.default_rng(2)
    series = [
        (rng.standard_cauchy(n), rng.standard_cauchy(n)) for n in [2, 3, 4, 9, 50] * 8
    ]
    series += [
        (np.arange(9.0), 2 * np.arange(9.0) + 1),
        (np.ones(9), np.arange(9.0)),
        (np.arange(9.0), np.ones(9)),
        (np.r_[np.zeros(30), 1, 1], np.r_[rng.normal(size=30), 900, -700]),
        (np.r_[np.zeros(30), 1, 1.01], np.r_[rng.normal(size=30), 900, -700]),
        (1e6 + rng.normal(size=40), 1e6 + rng.standard_cauchy(40)),
    ]
    points = pd.concat(
        pd.DataFrame(dict(series_id=k, x=x, y=y)) for k, (x, y) in enumerate(series)
    )
    fits_df = fit_huber_lines(
        Groups.of(spark.createDataFrame(points), SERIES_KEYS), "x", "y"
    )
    assert_minimizes_huber_loss(fits_df.collect(), points)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_robust_signal_effect_minimizes_huber_loss(spark, data, request):
    data_dir = request.getfixturevalue(data)
    features_pdf = run_sql(features_sql.FEATURE_TABLE, data_dir).to_pandas()
    points = features_pdf.rename(columns={"change_prev": "x", TARGET: "y"})
    fits = exploration.robust_signal_effect(spark, data_dir).collect()
    assert_minimizes_huber_loss(
        fits, points[np.isfinite(points.x) & np.isfinite(points.y)]
    )
