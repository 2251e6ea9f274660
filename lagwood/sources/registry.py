"""Registry of deployed models, stored in the ``stored_models`` and ``forest_nodes`` tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lagwood.models.errors import MissingModel
from lagwood.models.forest import Forest
from lagwood.models.scaler import Scaler
from lagwood.session import run_concurrently
from lagwood.sources.tables import read_table, table_path
from lagwood.workspace import exists, is_same_path

DEFAULT_MODEL = "base"
MODELS_AT_ONCE = 16


@dataclass(frozen=True)
class Registry:
    """Provides access to the models stored in a data directory."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def models(self) -> DataFrame:
        """One row per model, with its scaler and transform flag."""
        return read_table(self.spark, self.data_dir, "stored_models")

    @cached_property
    def nodes(self) -> DataFrame:
        """The tree nodes of all models."""
        return read_table(self.spark, self.data_dir, "forest_nodes")

    def scaler(self, name: str = DEFAULT_MODEL) -> Scaler:
        """Load only the scaler of a model."""
        return Scaler.from_inputs(self._record(name).inputs)

    def forest(self, name: str = DEFAULT_MODEL) -> Forest:
        """Load one model, failing if its trees or its scaler are missing."""
        model_nodes = self.nodes.where(F.col("model_name") == name).drop("model_name")
        return Forest.from_parts(self._record(name), model_nodes, f"Model '{name}'")

    def batches(self) -> Iterator[dict[str, Forest]]:
        """Yield all models, keyed by name, in batches of up to ``MODELS_AT_ONCE``."""
        if self.models.isEmpty():
            raise MissingModel("No model is deployed.")
        rows = self.models.select("model_name").toLocalIterator()
        for names in batched((row.model_name for row in rows), MODELS_AT_ONCE):
            forests = run_concurrently(
                self.spark, (partial(self.forest, name) for name in names)
            )
            yield dict(zip(names, forests))

    def publish(self, name: str, forest: Forest, target_dir: str) -> Registry:
        """Copy both tables to ``target_dir``, upserting model ``name``, and return the new registry.

        An interrupted publish leaves the model absent, never with mismatched metadata and nodes.
        """
        if is_same_path(self.spark, self.data_dir, target_dir):
            raise ValueError(
                "Publish to another folder; the deployed tables are never rewritten."
            )
        is_other_model = F.col("model_name") != name
        name_col = F.lit(name).alias("model_name")
        models = self.models.where(is_other_model)
        nodes = self.nodes.where(is_other_model)
        for table, df in [
            ("stored_models", models),
            ("forest_nodes", nodes.unionByName(forest.nodes.select(name_col, "*"))),
            ("stored_models", models.unionByName(forest.record.select(name_col, "*"))),
        ]:
            df.write.mode("overwrite").parquet(table_path(target_dir, table))
        return Registry(self.spark, target_dir)

    def _record(self, name: str) -> Row:
        record = self.models.where(F.col("model_name") == name).first()
        if record is None:
            raise MissingModel(f"No model named '{name}' is deployed.")
        return record


def load_model(
    spark: SparkSession, data_dir: str, model_name: str, model_dir: str | None
) -> Forest:
    """Load the model for a job.

    ``model_dir`` points to either a model saved by a training job or published model tables.
    If it is not set, ``model_name`` is looked up in ``data_dir``.
    """
    if model_dir and not exists(spark, table_path(model_dir, "stored_models")):
        return Forest.load(spark, model_dir)
    return Registry(spark, model_dir or data_dir).forest(model_name)
