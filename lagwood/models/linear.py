"""Linear models of the price change on unscaled features, and their least-squares fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import TARGET
from lagwood.models.errors import NoTrainingRows
from lagwood.operators.metrics import exact_mean

# A combination of standardised features is treated as constant below this standard deviation.
_COLLINEARITY_TOLERANCE = 1e-10
# A feature is treated as constant if its standard deviation is below this fraction of the largest
# feature magnitude, e.g. the first difference of a linearly increasing signal.
_ROUNDOFF_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an ``intercept`` and one coefficient per feature."""

    intercept: float
    coefficients: dict[str, float]

    @property
    def prediction(self) -> Column:
        """The prediction as a column expression."""
        terms = (F.col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))

    def as_columns(self) -> list[Column]:
        """Return ``intercept`` and ``coef_<feature>`` as literal columns."""
        coefs = {f"coef_{name}": weight for name, weight in self.coefficients.items()}
        return [
            F.lit(x).alias(name)
            for name, x in {"intercept": self.intercept, **coefs}.items()
        ]


@dataclass(frozen=True)
class WhitenedDesign:
    """A summary of the training data in whitened (uncorrelated, unit-variance) variables.

    The variables are ``(features - centre) @ whitening``. The matrix has no component along
    zero-variance directions, so it yields the minimum-norm coefficients among equivalent fits.
    ``least_squares`` holds the fitted intercept, followed by the weight of each whitened variable.
    """

    features: tuple[str, ...]
    n_rows: int
    centre: np.ndarray
    whitening: np.ndarray
    least_squares: np.ndarray
    target_deviation: float

    @classmethod
    def measure(cls, train_df: DataFrame, features: Sequence[str]) -> WhitenedDesign:
        """Compute the design from materialised, finite rows in two aggregations.

        A lag and the rolling mean are nearly collinear, so their covariances suffer catastrophic
        cancellation. The first pass finds the principal axes, and the second computes moments
        along them.
        """
        n_rows, centre, covariance = _compute_moments(
            train_df, [F.col(name) for name in features]
        )
        stddevs = np.sqrt(np.diag(covariance))
        magnitude = np.hypot(centre, stddevs).max() or 1.0
        scales = np.where(stddevs > _ROUNDOFF_TOLERANCE * magnitude, stddevs, magnitude)
        axes = (
            np.linalg.eigh(covariance / np.outer(scales, scales)).eigenvectors
            / scales[:, None]
        )

        centred = [F.col(name) - mean for name, mean in zip(features, centre.tolist())]
        rotated = [
            sum(x * loading for x, loading in zip(centred, axis))
            for axis in axes.T.tolist()
        ]
        _, means, covariance = _compute_moments(train_df, [*rotated, F.col(TARGET)])
        axes_cov = covariance[:-1, :-1]
        target_cov = covariance[:-1, -1]

        has_variance = np.sqrt(np.diag(axes_cov)) > _COLLINEARITY_TOLERANCE
        inv_cholesky = np.linalg.inv(
            np.linalg.cholesky(axes_cov[np.ix_(has_variance, has_variance)])
        )
        directions, (null_basis, _) = axes[
            :, has_variance
        ] @ inv_cholesky.T, np.linalg.qr(axes[:, ~has_variance])
        return cls(
            tuple(features),
            n_rows,
            centre,
            whitening=directions - null_basis @ (null_basis.T @ directions),
            least_squares=np.concatenate(
                [means[-1:], inv_cholesky @ target_cov[has_variance]]
            ),
            target_deviation=float(np.sqrt(covariance[-1, -1])),
        )

    def model(self, weights: np.ndarray) -> LinearModel:
        """Convert an intercept and weights in whitened space to a model on the raw features."""
        coefficients = self.whitening @ weights[1:]
        intercept = weights[0] - coefficients @ self.centre
        return LinearModel(
            float(intercept), dict(zip(self.features, coefficients.tolist()))
        )


def fit_least_squares(design: WhitenedDesign) -> LinearModel:
    """Return the least-squares model, using the minimum-norm solution if it is not unique."""
    return design.model(design.least_squares)


def _compute_moments(
    df: DataFrame, cols: Sequence[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, the means and the covariance matrix."""
    names = [f"v{index}" for index in range(len(cols))]
    n_rows, means, has_variance, covariance = (
        df.select(*cols)
        .toDF(*names)
        .agg(
            F.count("*"),
            F.array(*map(exact_mean, names)),
            F.array(*(F.min(name) < F.max(name) for name in names)),
            F.array(
                *(
                    F.array(*(F.covar_pop(*sorted([a, b])) for b in names))
                    for a in names
                )
            ),
        )
        .first()
    )
    if n_rows == 0:
        raise NoTrainingRows
    return n_rows, np.array(means), covariance * np.outer(has_variance, has_variance)
