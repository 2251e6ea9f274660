"""Reports that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.llm.corpus import read_corpus
from lagwood.llm.decontamination import find_contamination
from lagwood.llm.jaccard_join import jaccard_components
from lagwood.llm.language_id import fit_language_model, identify_language
from lagwood.llm.line_dedup import build_line_index, drop_repeated_lines
from lagwood.llm.mixing import mix_sources
from lagwood.llm.secret_scan import DETECTORS, find_secrets, text_key
from lagwood.llm.sharding import assign_shards, shard_of
from lagwood.llm.token_counts import count_tokens
from lagwood.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from lagwood.session import repartition_small_scan

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_WEIGHTS = (1.0,) * 16
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong findings, and list all findings as ``kind:start:end``.

    ``base_sha256`` is the hash of the list of strong findings. Each row gets the findings for its
    own text, even if its id is duplicated or null.
    """
    docs = read_corpus(spark, data_dir)
    kind_no = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    finding = F.struct("start", kind_no.alias("kind_no"), "kind", "weak", label)
    join_key = F.struct("doc_id", "text_key").alias("document")
    doc_findings = (
        find_secrets(docs).groupBy(join_key).agg(F.collect_list(finding).alias("found"))
    )
    doc_keys = docs.withColumn("text_key", text_key()).select("doc_id", join_key)
    findings = F.sort_array(F.coalesce("found", F.array()))

    def count_findings(kind: str) -> Column:
        matching = F.filter(findings, lambda x: x["kind"] == kind)
        return F.size(matching).cast("bigint").alias(f"n_{kind}")

    strong_findings = F.filter(findings, lambda x: ~x["weak"])
    return doc_keys.join(doc_findings, "document", "left").select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS if not detector.weak),
        _sha256(F.array_join(strong_findings["label"], ",")).alias("base_sha256"),
        F.array_join(findings["label"], ",").alias("spans"),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 5, 2 and 1, and report usage per document."""
    return mix_sources(read_corpus(spark, data_dir), SOURCE_WEIGHTS).usage()


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by a matching rule, falling back to the character models."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES).drop("url")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, and predict the language of every document."""
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(docs.where(~is_held_out()))
    predictions = identify_language(
        repartition_small_scan(docs.select("doc_id", "text")), model
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents by id to 16 equal-weight shards, and show the result of adding a 17th."""
    manifest = read_corpus(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_of(F.col("doc_id"), [*SHARD_WEIGHTS, 1.0])
    return assign_shards(manifest, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(
        _read_texts(spark, data_dir).withColumn("n_bytes", _n_bytes()), path
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir), n=4, percent=85).drop(
        "text_hash"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the matched item ids."""
    matches = find_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and hash the remaining text."""
    docs = _read_texts(spark, data_dir)
    deduplicated = drop_repeated_lines(docs, build_line_index(docs))
    text_hash = _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_hash)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir).select("doc_id", "text"))


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
