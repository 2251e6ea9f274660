"""Corpus tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagwood.sources.tables import conform_to_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)),
        SCHEMAS[table_name],
        table_name,
    )
