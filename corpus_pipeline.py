"""Build a mixed and sharded training corpus from raw documents.

Each stage consumes the output of the previous one. Results are materialized as Parquet between
stages, so an executor failure recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lagwood.llm.corpus import read_corpus
from lagwood.llm.decontamination import drop_contaminated
from lagwood.llm.jaccard_join import drop_near_duplicates
from lagwood.llm.language_id import fit_language_model, filter_by_language
from lagwood.llm.mixing import mix_sources
from lagwood.llm.queries import SHARD_WEIGHTS, SOURCE_WEIGHTS, is_held_out
from lagwood.llm.sharding import assign_shards, write_shards
from lagwood.session import create_session, repartition_small_scan
from lagwood.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and drop documents that clearly match no labelled language."""
    return filter_by_language(
        repartition_small_scan(docs), fit_language_model(docs.where(~is_held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, n=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so that its share of words matches its weight."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output-dir", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
