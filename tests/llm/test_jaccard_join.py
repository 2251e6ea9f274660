"""Tests for the Jaccard join and connected components against a brute-force reference."""

import random
from collections import Counter

import pytest

from lagwood.llm import jaccard_join, shingles
from lagwood.llm.components import connected_components
from lagwood.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard_clusters(texts, n, percent):
    shingle_sets = [shingle_set(text, n) for text in texts]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {
        i: (len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    }


def make_skewed_corpus():
    """Build a corpus in which a third of the texts are near-duplicates of one document.

    The rest include duplicates, a chain of overlapping texts, boilerplate and edge cases.
    """
    rng = random.Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = random_text(rng.randrange(50), 1)
        return " ".join(words)

    chain_words = random_text(2, 400).split()
    long_text = random_text(4, 3_000)
    texts = [
        replace_random_words(random_text(1, 150), rng.randrange(5)) for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{random_text(3, 90)} {random_text(100 + n % 45, 1 + n % 30)}"
        for n in range(70)
    ]
    texts += [
        replace_random_words(random_text(200 + n // 3, 20 + n), 1) for n in range(40)
    ]
    # Texts with a shared prefix that match directly, only transitively, or not at all.
    for seed, n_suffix_words in [(5, 2), (6, 15), (7, 16)]:
        texts += [
            f"{random_text(seed, 100)} {random_text(300 * seed + n % 4, n_suffix_words)}"
            for n in range(5)
        ]
    texts.append(random_text(6, 100))
    texts += [
        long_text,
        replace_random_words(long_text, 40),
        "One  two",
        "one\ttwo\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "percent", "group_shingles"), [(4, 85, 1 << 18), (5, 80, 5000), (1, 50, 1200)]
)
def test_components_and_link_counts_match_brute_force(
    spark, n, percent, group_shingles
):
    texts = make_skewed_corpus()
    docs = documents(spark, texts)
    rows_by_id = collect_by_id(
        jaccard_components(docs, n=n, percent=percent, group_shingles=group_shingles)
    )
    assert {
        i: row[1:4] for i, row in rows_by_id.items()
    } == brute_force_jaccard_clusters(texts, n, percent)


def test_skipping_already_connected_groups_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CROWDED_GROUPS", 1)
    texts = make_skewed_corpus()
    components_df = jaccard_components(
        documents(spark, texts), group_shingles=2000, count_links=False
    )
    assert "n_links" not in components_df.columns
    expected = {
        i: stats[:2] for i, stats in brute_force_jaccard_clusters(texts, 5, 80).items()
    }
    assert {i: row[1:3] for i, row in collect_by_id(components_df).items()} == expected


def test_near_duplicate_cluster_needs_about_one_comparison_per_group(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = jaccard_join._links

    def spy_on_links(groups, pairs, percent):
        comparison_counts.append(
            pairs.join(groups.select("family").toDF("asker"), "asker").count()
        )
        return original_links(groups, pairs, percent)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    texts = [
        f"{random_text(n % 40, 3)} {random_text(99, 200)} {random_text(50 + n // 40, 3)}"
        for n in range(1600)
    ]
    docs = documents(spark, texts)
    rows = jaccard_components(
        docs, group_shingles=16 * 512, count_links=False
    ).collect()
    assert [row.component_id for row in rows] == [0] * len(texts)
    assert sum(comparison_counts) <= 2 * len(texts) / 16


def test_similarity_threshold_is_inclusive(spark):
    words_a = random_text(0, 103).split()
    words_b = random_text(1, 103).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:88], words_b, words_b[:87])
    ]
    rows_by_id = collect_by_id(
        jaccard_components(documents(spark, texts), n=4, percent=85)
    )
    assert [rows_by_id[n].component_id for n in range(4)] == [0, 0, 2, 3]


def test_shared_shingle_counts_match_reference_with_many_small_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_SORT_SIZE", 300)
    texts = make_skewed_corpus()
    shingle_sets = [shingle_set(text, 3) for text in texts]
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets for shingle in doc_shingles
    )
    expected = Counter(
        i
        for i, doc_shingles in enumerate(shingle_sets)
        for shingle in doc_shingles
        if doc_freq[shingle] > 1
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        actual = shingles.count_shared_shingles(
            documents(spark, texts).repartition(8), 3, 3000
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(actual) == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(5, 45)]
        + [(900, n) for n in range(100, 400)]
        + [(7, 7)]
    )
    component_ids = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert component_ids == dict.fromkeys(range(5, 46), 5) | dict.fromkeys(
        [900, *range(100, 400)], 100
    )


def test_dedup_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = random_text(0, 100)
    rows = [
        (3, text),
        (3, text),
        (3, "shorter"),
        (4, f"{text} more"),
        (5, None),
        (6, None),
    ]
    docs = with_clashing_columns(table(spark, [*rows, (None, text)]))
    deduped_rows = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row[:2] for row in deduped_rows] == [
        (None, text),
        (3, text),
        (5, None),
        (6, None),
    ]
    assert all(map(keeps_clashing_columns, deduped_rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
