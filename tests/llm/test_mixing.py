"""Tests for mixing data sources according to target weights."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lagwood.llm.mixing import mix_sources, permute, shard_counts, allocate_targets
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    keeps_clashing_columns,
    table,
    with_clashing_columns,
)

SOURCE_DOCUMENTS_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))
SMALL_BLOCKS = {"block_words": 16, "blocks_per_shard": 20}


def numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}.{position}" for position in range(n_words))


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["B"] * 2 + ["a"] * 40 + ["é"] * 30 + [None] * 20
    rows = [
        (n, numbered_words(n, 5 + 37 * n % 90), source)
        for n, source in enumerate(sources)
    ]
    return table(
        spark, [*rows, (100, None, "a"), (101, " \n", "empty")], SOURCE_DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def mixture(corpus):
    return mix_sources(corpus, (5, 2, 1), **SMALL_BLOCKS)


def test_allocation_above_cap_is_redistributed():
    assert allocate_targets([30, 90, 3000, 3000], [5, 2, 1, 0], 400) == [30, 90, 280, 0]
    assert allocate_targets([1000, 1000], [3, 1], 400) == [300, 100]
    assert allocate_targets([0, 10], [1, 1], 400) == [0, 10]


@given(st.integers(1, 3000), st.integers(0, 2**63))
def test_index_permutation_is_bijective(size, key):
    shuffled = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(shuffled) == list(range(size))
    assert size < 500 or abs(np.corrcoef(shuffled, np.arange(size))[0, 1]) < 0.3


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 10_050, 0, 1])
    offsets, counts = map(
        np.array, zip(*(shard_counts(quotas, s, 500, 0) for s in range(201)))
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        counts[:-1].sum(axis=1) == 500
    ).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.7 < counts[:-1, 0].std() / np.sqrt(500 * 0.6 * 0.4) < 2


def test_every_source_meets_its_target(mixture):
    rows = mixture.usage().collect()
    targets = {row.source: row.target for row in rows}
    assert len(rows) == 94
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["B"] == 3 * (5 + 42) and targets["empty"] == 0
    assert targets["é"] / 5 == pytest.approx(targets["a"] / 2) == targets[None] / 2
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = target / max(source_rows[0].source_size, 1)
        assert all(
            epochs // 1 * r.size <= r.taken <= np.ceil(epochs) * r.size
            for r in source_rows
        )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mixture):
    blocks = mixture.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    texts = [row.text for row in mixture.documents().collect()]
    assert block_word_counts == Counter(" ".join(texts).split())
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        {r.doc_id: r.taken for r in mixture.usage().collect()}
    )
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(len(block.words) for block in blocks) == 16
    assert sum(len(block.words) < 16 for block in blocks) <= 4 * 3


def test_manifest_depends_on_seed_but_not_partitioning(corpus, mixture):
    def collect_manifest(plan):
        return sorted(
            plan.manifest.select("shard", "slot", "doc_id", "first_word").collect()
        )

    expected = collect_manifest(mixture)
    assert (
        collect_manifest(mix_sources(corpus.repartition(5), (5, 2, 1), **SMALL_BLOCKS))
        == expected
    )
    assert (
        collect_manifest(mix_sources(corpus, (5, 2, 1), seed=1, **SMALL_BLOCKS))
        != expected
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_extra_columns(spark):
    long_text = numbered_words(2, 30_000)
    rows = [(1, "a b", "x")] * 3 + [
        (None, "c", "x"),
        (2, long_text, "x"),
        (3, "d", "unwanted"),
    ]
    docs = with_clashing_columns(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    mixed_rows = (
        mix_sources(docs, {"x": 1}, total_words=2 * 30_007).documents().collect()
    )
    assert Counter(row.text for row in mixed_rows) == {"a b": 6, "c": 2, long_text: 2}
    assert all(map(keeps_clashing_columns, mixed_rows))


def test_mixture_includes_every_copy_of_heavily_duplicated_row(spark):
    docs = table(
        spark, [(1, "a b", "x")] * 9000 + [(2, "c", "x")], SOURCE_DOCUMENTS_SCHEMA
    )
    mixed_df = mix_sources(docs, {"x": 1}, total_words=2 * 18_001).documents()
    assert dict(mixed_df.groupBy("text").count().collect()) == {"a b": 18_000, "c": 2}


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(table(spark, [], SOURCE_DOCUMENTS_SCHEMA), (5, 2, 1))
    assert mixture.usage().count() == mixture.documents().count() == 0
