"""Read and write job outputs. Each output is a named subfolder that is overwritten on rerun."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagwood.session import run_concurrently
from lagwood.workspace import exists, new_folder_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Writes job outputs and reads them back so that downstream steps avoid recomputation."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, job_name: str) -> Outputs:
        """Return a writer for ``folder``, defaulting to a new run folder in the shared folder."""
        folder = str(folder).rstrip("/") if folder else new_folder_path(spark, job_name)
        logger.info("%s writes to %s", job_name, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> Outputs:
        """Return a writer for a subfolder of related outputs."""
        return Outputs(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs_by_name: DataFrame) -> list[DataFrame]:
        """Write independent Parquet tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.table, *item) for item in dfs_by_name.items())
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files, each with a header."""
        df.write.mode("overwrite").csv(self.path(name), header=True)
        return read_csv(self.spark, self.path(name), df.schema)

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON record per row, including null fields."""
        df.write.mode("overwrite").json(self.path(name), ignoreNullFields=False)
        return read_json(self.spark, self.path(name), df.schema)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV output. All columns are strings unless ``schema`` is given.

    Fails on malformed rows or a header that does not match the schema.
    """
    _require_folder(spark, folder)
    return spark.read.csv(
        folder, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read JSON output, failing on malformed records."""
    _require_folder(spark, folder)
    return spark.read.json(folder, schema, mode="FAILFAST")


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not exists(spark, folder):
        raise FileNotFoundError(
            f"There is no {folder}; run the job that writes it first."
        )
