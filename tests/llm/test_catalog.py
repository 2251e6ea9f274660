"""Tests for assigning row identifiers and fetching rows by identifier."""

from collections import Counter

from pyspark.sql import functions as F

from lagwood.llm.catalog import Catalog
from lagwood.session import temporary_settings


def largest_partition_fraction(df, partition_col) -> float:
    sizes = [
        n
        for _, n in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_duplicate_rows_are_cataloged_and_fetched_without_skew(spark):
    docs = spark.range(150_100).selectExpr(
        "least(id, 100) AS doc_id", "'the same' AS text"
    )
    catalog = Catalog.of(docs, doc_id=F.col("doc_id"))
    assert largest_partition_fraction(catalog.entries, F.input_file_name()) < 1 / 3

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        fetched_df = catalog.fetch(catalog.entries).withColumn(
            "task", F.spark_partition_id()
        )
        actual = fetched_df.select("row.doc_id", "copy", "task").toArrow().to_pydict()
    expected = [(doc_id, 0) for doc_id in range(100)] + [
        (100, copy) for copy in range(150_000)
    ]
    assert sorted(zip(actual["doc_id"], actual["copy"])) == expected
    assert max(Counter(actual["task"]).values()) < len(expected) / 3


def test_distinguishes_rows_with_same_string_representation(spark):
    docs = spark.sql("""
        SELECT *, map('k', a) AS tags FROM VALUES
            ('a, b', 'c', NULL), ('a', 'b, c', NULL),
            ('null', 'c', NULL), (NULL, 'c', NULL), ('c', NULL, NULL),
            ('c', NULL, TIMESTAMP_NTZ '2020-01-01 00:00:00.000001'),
            ('c', NULL, TIMESTAMP_NTZ '2020-01-01 00:00:00.000002'),
            (NULL, NULL, NULL)
        AS given(a, copy, seen)
    """)
    catalog = Catalog.of(docs)
    assert [entry.copy for entry in catalog.entries.collect()] == [0] * 8
    fetched_df = catalog.fetch(catalog.entries).select("row.*")
    assert sorted(map(str, fetched_df.collect())) == sorted(map(str, docs.collect()))
