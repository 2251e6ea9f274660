"""Jobs that prepare model input: the train/test split, the scaler and the standardised matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import BASE_FEATURES, FEATURE_SETS, SERIES_KEYS, TARGET
from lagwood.functions.numeric import signed_log
from lagwood.models.scaler import Scaler, scaler_inputs
from lagwood.models.training import assemble
from lagwood.operators.groups import Groups
from lagwood.operators.sequences import Sequences
from lagwood.operators.splits import (
    is_test,
    is_train,
    is_usable,
    set_aside,
    split_by_time,
)
from lagwood.sources.feeds import Feeds
from lagwood.sources.outputs import Outputs


def split_features(spark: SparkSession, data_dir: str) -> Sequences:
    """Build the feature table from the raw feeds and split each series chronologically."""
    return split_by_time(Feeds.read(spark, data_dir).features())


@dataclass(frozen=True)
class Samples:
    """The feature table with its train/test split, materialised once for multi-pass training."""

    groups: Groups
    features: tuple[str, ...]

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        features: Sequence[str] = BASE_FEATURES,
        also: Sequence[str] = (),
    ) -> Samples:
        """Materialise the row keys, split, features, target and any extra columns in ``also``."""
        split = split_features(spark, data_dir)
        return cls(
            split.staged("row_idx", "split", *features, TARGET, *also), tuple(features)
        )

    @property
    def usable(self) -> Groups:
        """The rows whose features and target are finite."""
        return self.groups.where(is_usable(self.features))

    @property
    def train(self) -> DataFrame:
        """The usable training rows of all series."""
        return self.usable.rows.where(is_train())

    @property
    def test(self) -> DataFrame:
        """The usable test rows of all series."""
        return self.usable.rows.where(is_test())

    @property
    def set_aside(self) -> DataFrame:
        """The excluded rows, with the names of the columns that contain infinite values."""
        excluded_df = set_aside(self.groups.rows, self.features)
        return excluded_df.select(*SERIES_KEYS, "row_idx", "split", "infinite_columns")

    @cached_property
    def sizes(self) -> dict[str, Column]:
        """The usable row counts ``n_train`` and ``n_test`` as literal columns."""
        counts = self.usable.rows.agg(
            F.count_if(is_train()), F.count_if(is_test())
        ).first()
        return {
            name: F.lit(n).cast("bigint")
            for name, n in zip(("n_train", "n_test"), counts)
        }


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series' clean rows by time: the first 80% for training, the rest for testing."""
    return split_features(spark, data_dir).select("row_idx", "ts", "position", "split")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature's mean and scale on the training rows, for both feature sets at once."""
    scaler_exprs = [
        F.struct(
            F.lit(name).alias("feature_set"),
            F.count_if(name).alias("n"),
            scaler_inputs(features, where=F.col(name)).alias("inputs"),
        )
        for name, features in FEATURE_SETS.items()
    ]
    train_df = split_features(spark, data_dir).rows.where(is_train())
    return (
        train_df.withColumns(
            {name: is_usable(features) for name, features in FEATURE_SETS.items()}
        )
        .agg(F.array(*scaler_exprs).alias("scalers"))
        .select(F.inline("scalers"))
        .where(F.col("n") > 0)
        .select("feature_set", "n", F.posexplode("inputs").alias("position", "input"))
        .select(
            "feature_set", "input.feature", "position", "n", "input.mean", "input.scale"
        )
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Produce model-ready rows: standardised base features and the signed-log label.

    Writes rows containing infinite values to ``set_aside``.
    """
    samples = Samples.prepare(spark, data_dir)
    Outputs.open(spark, output_dir, "training_matrix").table(
        "set_aside", samples.set_aside
    )
    scaled_cols = Scaler.fit(samples.train, samples.features).scaled("scaled_")
    matrix = samples.usable.with_columns(**scaled_cols, label=signed_log(TARGET))
    return matrix.select("row_idx", "split", *scaled_cols, TARGET, "label")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble usable rows' base features into arrays in model order for external ML libraries."""
    usable_df = split_features(spark, data_dir).rows.where(is_usable(BASE_FEATURES))
    feature_array = vector_to_array(F.col("features")).alias("features")
    return assemble(usable_df, BASE_FEATURES).select(
        *SERIES_KEYS, "row_idx", "split", feature_array, TARGET
    )
