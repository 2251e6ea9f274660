"""Persistence and inference for a random forest and its scaler."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lagwood.functions.numeric import all_finite, signed_log_inverse
from lagwood.functions.shaping import matching_column_names
from lagwood.models.errors import MissingInputs, MissingModel
from lagwood.models.scaler import Scaler
from lagwood.models.trees import LEAF, PredictionCache, Trees
from lagwood.workspace import exists

logger = logging.getLogger(__name__)

# A row goes left when its scaled feature is at most the threshold. Leaves have no feature,
# threshold or children. The last three columns summarise the training labels at the node.
NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, feature string, threshold double, left_no bigint, "
    "right_no bigint, node_value double, n_rows bigint, impurity double"
)
_SPLIT_COLUMNS = ("feature", "threshold", "left_no", "right_no")
_SCALER_SCHEMA = (
    "save_id string, target_transform boolean, "
    "inputs array<struct<feature string, mean double, scale double>>"
)

# About 150 MB as arrays. Two hundred full trees of depth 12 have 1.6 million nodes.
MAX_BROADCAST_NODES = 4_000_000


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as a ``nodes`` table, with the preprocessing for raw features.

    With ``target_transform`` the trees predict the signed log of the price change.

    Traversal stops at a malformed split (missing its feature, threshold or the required child)
    and returns that node's value, so every tree produces a prediction for every row.
    """

    scaler: Scaler
    target_transform: bool
    nodes: DataFrame

    @classmethod
    def from_parts(
        cls, metadata: Row | None, nodes_df: DataFrame, model_name: str
    ) -> Forest:
        """Build a forest from stored nodes and a row of ``inputs`` and ``target_transform``.

        Raises :class:`MissingModel` if either is missing, with ``model_name`` in the message.
        """
        if metadata is None or not metadata.inputs:
            raise MissingModel(f"{model_name} has no scaler.")
        if nodes_df.isEmpty():
            raise MissingModel(f"{model_name} has no forest.")
        return cls(
            Scaler.from_inputs(metadata.inputs), metadata.target_transform, nodes_df
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        """Load a model written by :meth:`save`, using only the files in ``folder``."""
        for artifact in ("forest", "scaler"):
            if not exists(spark, f"{folder}/{artifact}"):
                raise MissingModel(f"The model in {folder} has no {artifact}.")
        metadata = spark.read.json(f"{folder}/scaler", _SCALER_SCHEMA).first()
        nodes_df = spark.read.schema(f"{NODE_SCHEMA}, save_id string").parquet(
            f"{folder}/forest"
        )
        matching_df = nodes_df.where(
            F.col("save_id") == (metadata and metadata.save_id)
        ).drop("save_id")
        return cls.from_parts(metadata, matching_df, f"The model in {folder}")

    def save(self, folder: str) -> None:
        """Save the trees, scaler, feature order and transform flag, overwriting any earlier save.

        Both artifacts share a ``save_id``, so a partial write cannot be loaded as new trees with
        a stale scaler.
        """
        save_id = F.lit(uuid.uuid4().hex).alias("save_id")
        self.nodes.select("*", save_id).write.mode("overwrite").parquet(
            f"{folder}/forest"
        )
        self.record.select(save_id, "*").write.mode("overwrite").json(
            f"{folder}/scaler"
        )

    @property
    def record(self) -> DataFrame:
        """A single metadata row with the ``target_transform`` flag and the scaler's ``inputs``."""
        return self.nodes.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.target_transform).alias("target_transform"),
            self.scaler.as_inputs().alias("inputs"),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in input order."""
        return self.scaler.features

    @property
    def damaged_splits(self) -> DataFrame:
        """Nodes with a partially defined split, with the null columns listed in ``lacks``."""
        annotated_df = self.nodes.withColumn(
            "lacks", matching_column_names(F.isnull, _SPLIT_COLUMNS)
        )
        return annotated_df.where(F.size("lacks").between(1, len(_SPLIT_COLUMNS) - 1))

    @cached_property
    def trees(self) -> Broadcast:
        """The fields of :class:`Trees`, collected and broadcast once after a size check."""
        nodes_df = self.nodes.drop("n_rows", "impurity")
        n_nodes = nodes_df.count()
        if n_nodes > MAX_BROADCAST_NODES:
            raise ValueError(
                f"A forest of {n_nodes} nodes is too large to send to every task."
            )
        arrays = _nodes_to_trees(nodes_df.toArrow(), self.features)
        return self.nodes.sparkSession.sparkContext.broadcast(tuple(arrays))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``raw_prediction`` (the mean over all trees) and ``predicted`` (in price units).

        Both are null if any feature is not finite. Scoring does not require a shuffle.
        """
        if missing_cols := [name for name in self.features if name not in df.columns]:
            raise MissingInputs(f"The model also needs {', '.join(missing_cols)}.")
        broadcast_trees = self.trees
        cache = PredictionCache(Trees(*broadcast_trees.value), len(self.features))

        @F.arrow_udf("double")
        def predict_batch(*scaled_cols: pa.Array) -> pa.Array:
            x = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in scaled_cols]
            )
            return pa.array(
                cache.mean_prediction(Trees(*broadcast_trees.value), x),
                from_pandas=True,
            )

        raw_prediction = F.when(
            all_finite(self.features), predict_batch(*self.scaler.scaled().values())
        )
        inverse_transform = signed_log_inverse if self.target_transform else F.col
        return df.withColumn("raw_prediction", raw_prediction).withColumn(
            "predicted", inverse_transform("raw_prediction")
        )


def _nodes_to_trees(nodes: pa.Table, features: tuple[str, ...]) -> Trees:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    node_idx = np.arange(len(nodes))
    root_idx = node_idx - nodes["node_no"].to_numpy()
    feature = (
        pc.index_in(nodes["feature"], pa.array(features)).fill_null(LEAF).to_numpy()
    )
    threshold = nodes["threshold"].fill_null(np.nan).to_numpy()
    child_ids = np.stack(
        [nodes[name].fill_null(-1).to_numpy() for name in ("left_no", "right_no")]
    )

    has_field = np.vstack([feature != LEAF, ~np.isnan(threshold), child_ids >= 0])
    if n_malformed := np.sum(has_field.any(axis=0) & ~has_field.all(axis=0)):
        logger.warning(
            "%d splits of the forest lack a feature, a threshold or a child.",
            n_malformed,
        )

    is_terminal = (feature == LEAF) | np.isnan(threshold) | (child_ids < 0)
    children = np.where(is_terminal, node_idx, root_idx + child_ids).T
    return Trees(
        np.unique(root_idx),
        feature,
        threshold,
        children,
        nodes["node_value"].to_numpy(),
    )
