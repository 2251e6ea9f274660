"""DuckDB SQL equivalents of the diagnostic jobs for previous training runs."""

from lagwood.plans.shared_sql import (
    ERROR_METRIC_EXPRS,
    USABLE_PREDICTIONS_CTE,
    density,
    histogram,
    nan_to_null,
)

_NUMERIC_COLUMN_EXPRS = ", ".join(
    f"{nan_to_null(name)} AS {name}"
    for name in ("lag_1", "change_prev", "rolling_mean", "actual", "predicted")
)

PREDICTIONS_REVIEW = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id, run_id IN (SELECT run_id FROM holdout_predictions) AS found,
    count(residual) AS n, avg(residual) AS mean, stddev_samp(residual) AS std,
    min(residual) AS min, quantile_cont(residual, 0.25) AS q25,
    quantile_cont(residual, 0.5) AS median, quantile_cont(residual, 0.75) AS q75,
    max(residual) AS max
FROM (SELECT run_id FROM training_runs UNION SELECT run_id FROM holdout_predictions)
LEFT JOIN usable USING (run_id) GROUP BY run_id"""

PREDICTIONS_CSV_EXPORT = f"""
SELECT DISTINCT run_id, row_idx, {_NUMERIC_COLUMN_EXPRS}, {nan_to_null("actual - predicted")} AS residual
FROM holdout_predictions"""

METRICS_JSON_WRITE = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id, {ERROR_METRIC_EXPRS}, n_train + count(*) AS n_samples, features, target_transform
FROM usable JOIN training_runs USING (run_id)
GROUP BY run_id, n_train, features, target_transform"""

ACTUAL_VS_PREDICTED = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY actual, row_idx) - 1 AS position,
    row_idx, actual, predicted, residual
FROM usable"""

RESIDUAL_VS_PREDICTED = f"""
WITH {USABLE_PREDICTIONS_CTE} SELECT run_id, row_idx, predicted, residual FROM usable"""

RESIDUAL_SPREAD = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id, (10 * i // n)::INT AS band, count(*) AS n_rows, min(predicted) AS min_predicted,
    max(predicted) AS max_predicted, avg(residual) AS mean_residual,
    stddev_samp(residual) AS std_residual
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY predicted, row_idx) - 1 AS i,
        count(*) OVER (PARTITION BY run_id) AS n
    FROM usable
)
GROUP BY run_id, band"""

RESIDUAL_HISTOGRAM = (
    f"WITH {USABLE_PREDICTIONS_CTE} {histogram('usable', 'run_id', 'residual', 50)}"
)

RESIDUAL_DENSITY = (
    f"WITH {USABLE_PREDICTIONS_CTE} {density('usable', 'run_id', 'residual', 50)}"
)

RESIDUAL_TAILS = f"""
WITH {USABLE_PREDICTIONS_CTE},
centred AS (
    SELECT run_id, residual - avg(residual) OVER w AS d, stddev_samp(residual) OVER w AS s,
        count(*) OVER w >= 3 AND min(residual) OVER w < max(residual) OVER w AS defined
    FROM usable WINDOW w AS (PARTITION BY run_id)
)
SELECT run_id, target_transform, count(*) AS n,
    CASE WHEN defined THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
    CASE WHEN defined THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis,
    CASE WHEN defined THEN count(*) FILTER (abs(d) > 3 * s) END AS n_outliers
FROM centred LEFT JOIN training_runs USING (run_id) GROUP BY run_id, target_transform, defined"""

LARGEST_RESIDUALS = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY abs(residual) DESC, row_idx))::INT AS rank,
    row_idx, {_NUMERIC_COLUMN_EXPRS}, residual
FROM usable QUALIFY rank <= 5"""
