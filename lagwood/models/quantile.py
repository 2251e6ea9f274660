"""Linear quantile regression, for which Spark ML has no built-in loss.

The pinball loss is smoothed by replacing ``|e|`` with ``sqrt(e^2 + h^2)`` and minimised by
Newton's method as ``h`` shrinks. Each pass over the data aggregates the loss, gradient and Hessian
for several candidate steps of all quantiles at once, so it converges in about a dozen passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import TARGET
from lagwood.models.linear import WhitenedDesign, LinearModel

# A solver converges when its loss is within this fraction of a lower bound on the optimal loss.
TOLERANCE = 1e-4

# Multiples of the Hessian's upper bound added for each candidate step. The first step is short
# but never increases the loss; the last is the Newton step.
_DAMPING_FACTORS = (1.0, 0.1, 0.01, 1e-9)
_SHRINK_FACTOR = 4.0
_MAX_PASSES = 300


def pinball_loss(error: Column, quantile: Column | float) -> Column:
    """Return the pinball loss, whose mean is minimised at the given quantile."""
    return F.greatest(error * quantile, error * (quantile - 1))


def fit_quantiles(
    train_df: DataFrame, design: WhitenedDesign, quantiles: Sequence[float]
) -> list[LinearModel]:
    """Fit one model per quantile on the materialised rows that ``design`` was computed from."""
    initial_weights = design.least_squares
    stddev = design.target_deviation
    solvers = [
        _QuantileSolverState(q, initial_weights[None, :], stddev / 4, 1e-12 * stddev)
        for q in quantiles
    ]
    for _ in range(_MAX_PASSES):
        active = [solver for solver in solvers if solver.smoothing > 0]
        if not active:
            return [design.model(solver.trials[0]) for solver in solvers]
        for solver, means in zip(active, _evaluate(train_df, design, active)):
            solver.advance(means)
    raise RuntimeError(f"Quantile regression did not settle in {_MAX_PASSES} passes.")


@dataclass
class _QuantileSolverState:
    """The next candidate weights for one quantile. ``smoothing`` is zero once converged."""

    quantile: float
    trials: np.ndarray
    smoothing: float
    negligible: float

    def sums(
        self, design_matrix: np.ndarray, outer_products: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        """Compute partial sums over a batch, with one output row per candidate.

        Each row holds the smoothed loss, the exact loss, the dual value, the negative gradient,
        the Hessian and an upper bound on the Hessian.
        """
        asymmetry = self.quantile - 0.5
        error = y - self.trials @ design_matrix.T
        smooth_abs = np.sqrt(error * error + self.smoothing**2)
        weight = 0.5 / smooth_abs
        loss_derivative = asymmetry + error * weight
        linear_term = asymmetry * error.sum(axis=1)
        return np.column_stack(
            [
                linear_term + smooth_abs.sum(axis=1) / 2,
                linear_term + np.abs(error).sum(axis=1) / 2,
                (loss_derivative * error).sum(axis=1),
                loss_derivative @ design_matrix,
                (weight * np.square(self.smoothing / smooth_abs)) @ outer_products,
                weight @ outer_products,
            ]
        )

    def advance(self, means: np.ndarray) -> None:
        """Select the best candidate, then stop if converged or propose the next steps from it."""
        best_idx = np.argmin(means[:, 0])
        weights = self.trials[best_idx]
        n_params = self.trials.shape[1]
        (_, loss, dual), neg_gradient, hessians = np.split(
            means[best_idx], [3, 3 + n_params]
        )
        hessian, hessian_bound = hessians.reshape(2, n_params, n_params)
        steps = [
            np.linalg.solve(hessian + damping * hessian_bound, neg_gradient)
            for damping in _DAMPING_FACTORS
        ]
        newton_step = steps[-1]

        # When the gradient is zero, ``dual`` is a lower bound on the loss of any model.
        duality_gap = loss - dual
        stationarity_error = np.linalg.norm(neg_gradient) * np.linalg.norm(newton_step)
        if (
            loss <= self.negligible
            or duality_gap + stationarity_error <= TOLERANCE * loss
        ):
            self.trials, self.smoothing = weights[None, :], 0.0
            return
        if (
            neg_gradient @ newton_step < duality_gap
            and duality_gap > TOLERANCE * loss / 2
        ):
            self.smoothing /= _SHRINK_FACTOR
        self.trials = weights + np.array([*steps, newton_step / 3])


def _evaluate(
    train_df: DataFrame, design: WhitenedDesign, solvers: Sequence[_QuantileSolverState]
) -> list[np.ndarray]:
    """Average every solver's losses and derivatives over all rows in a single pass."""
    centre = design.centre
    whitening = design.whitening

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *x, y = (column.to_numpy() for column in batch.columns)
            design_matrix = np.insert(
                (np.column_stack(x) - centre) @ whitening, 0, 1.0, axis=1
            )
            outer_products = (
                design_matrix[:, :, None] * design_matrix[:, None, :]
            ).reshape(len(y), -1)
            sums = np.concatenate(
                [solver.sums(design_matrix, outer_products, y) for solver in solvers]
            )
            yield pa.record_batch(
                {"slot": np.arange(sums.size), "amount": sums.ravel()}
            )

    totals = (
        train_df.select(*design.features, TARGET)
        .mapInArrow(compute_partial_sums, "slot bigint, amount double")
        .groupBy("slot")
        .agg(F.sum("amount"))
        .collect()
    )
    end_offsets = np.cumsum([len(solver.trials) for solver in solvers])
    means = np.array([total for _, total in sorted(totals)]) / design.n_rows
    return np.split(means.reshape(end_offsets[-1], -1), end_offsets[:-1])
