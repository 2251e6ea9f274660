"""Gradient-boosted trees from Spark ML, fitted on binned, pre-aggregated data.

Boosting scans its input once per level of every tree. Under squared error, the rows in a cell
(one combination of feature bins) are equivalent to their mean label weighted by the row count. The
training rows are therefore aggregated up front, and boosting scans only the bounded summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwood.columns import BASE_FEATURES, SERIES_KEYS, TARGET
from lagwood.functions.numeric import signed_log
from lagwood.models import cells
from lagwood.models.errors import NoTrainingRows
from lagwood.workspace import materialize

_SUMMARY_PARTITIONS = 4
_INVERSE_TRANSFORM_SQL = (
    "SELECT *, signum(prediction) * expm1(abs(prediction)) AS predicted FROM __THIS__"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters, fixed in advance to avoid test set leakage.

    Spark ML's effective learning rate is twice ``step_size``.
    """

    features: tuple[str, ...] = BASE_FEATURES
    n_trees: int = 20
    max_depth: int = 3
    step_size: float = 0.1
    min_leaf_share: float = 0.005
    seed: int = 42


def fit_boosted_trees(
    train_df: DataFrame,
    settings: BoostingSettings,
    key_cols: Sequence[str] = (*SERIES_KEYS, "row_idx"),
) -> PipelineModel:
    """Fit to the signed log of the target. The pipeline adds ``predicted`` in price units."""
    features = list(settings.features)
    n_rows = train_df.count()
    if n_rows == 0:
        raise NoTrainingRows
    label = signed_log(TARGET).alias("label")
    labelled_df = train_df.select(
        *features, label, cells.row_hash(key_cols, settings.seed)
    )
    bin_edges = cells.pooled_edges(labelled_df, features)
    binned_df = cells.with_cell(labelled_df, features, bin_edges)
    bucketizer = cells.bucketizer(features, bin_edges)
    bin_cols = {
        name: cells.bin_in_cell(index)
        for index, name in enumerate(bucketizer.getOutputCols())
    }
    cell_stats_df = binned_df.groupBy("cell").agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    summary_df = materialize(cell_stats_df.withColumns(bin_cols))
    # Spark ML's split sampling depends on partitioning and row order, so make both deterministic.
    sorted_df = summary_df.repartition(
        _SUMMARY_PARTITIONS, "cell"
    ).sortWithinPartitions("cell")

    regressor = GBTRegressor(
        weightCol="weight",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        minWeightFractionPerNode=settings.min_leaf_share,
        maxBins=cells.BINS,
        seed=settings.seed,
    )
    assembler = VectorAssembler(inputCols=list(bin_cols), outputCol="features")
    model = regressor.fit(assembler.transform(sorted_df))
    return PipelineModel(
        [bucketizer, assembler, model, SQLTransformer(statement=_INVERSE_TRANSFORM_SQL)]
    )
