"""Feature standardisation using the training set's mean and population standard deviation.

Spark ML's scaler divides by the sample standard deviation and maps a constant feature to zero
regardless of its values at inference time, so the statistics are aggregated here instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lagwood.models.errors import NoTrainingRows
from lagwood.operators.metrics import exact_mean, exact_variance


def scaler_inputs(features: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate scaler statistics as ``array<struct<feature, mean, scale>>``, in input order.

    A constant feature gets scale 1. If ``where`` is given, only matching rows are included.
    """

    def aggregate_feature(name: str) -> Column:
        x = F.col(name) if where is None else F.when(where, F.col(name))
        variance = exact_variance(x)
        return _scaler_entry(
            name, exact_mean(x), F.when(variance > 0, F.sqrt(variance)).otherwise(1.0)
        )

    return F.array(*map(aggregate_feature, features))


@dataclass(frozen=True)
class Scaler:
    """A model's features in input order, each with its mean and scale."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_inputs(cls, inputs: Sequence[Row]) -> Scaler:
        """Build a scaler from one collected value of :func:`scaler_inputs`."""
        return cls(
            *zip(*((entry.feature, entry.mean, entry.scale) for entry in inputs))
        )

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the mean and scale of finite ``features`` in one pass."""
        n_rows, inputs = train_df.agg(F.count("*"), scaler_inputs(features)).first()
        if n_rows == 0:
            raise NoTrainingRows
        return cls.from_inputs(inputs)

    def as_inputs(self) -> Column:
        """Return the scaler as a literal column with the same schema as :func:`scaler_inputs`."""
        return F.array(
            *(_scaler_entry(name, F.lit(m), F.lit(s)) for name, m, s in self._entries())
        )

    def scaled(self, prefix: str = "") -> dict[str, Column]:
        """Return the standardised feature columns, keyed by ``prefix`` plus the feature name."""
        return {prefix + name: (F.col(name) - m) / s for name, m, s in self._entries()}

    def _entries(self) -> Iterator[tuple[str, float, float]]:
        return zip(self.features, self.means, self.scales)


def _scaler_entry(name: str, mean: Column, scale: Column) -> Column:
    return F.struct(
        F.lit(name).alias("feature"), mean.alias("mean"), scale.alias("scale")
    )
