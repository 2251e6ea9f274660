"""Tests for line deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lagwood.llm.line_dedup import build_line_index, drop_repeated_lines
from lagwood.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    get_physical_plan,
    random_text,
    table,
    with_clashing_columns,
)

SHARDED_LOOKUP_OPTIONS = {"broadcast_bytes": 0, "probes_per_task": 100}


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_doc_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [1, 2, 63, 1000, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(n_keys))
    assert perfect_hash.slots(keys + 1).max() < n_keys
    assert 64 * len(perfect_hash.words) <= 4 * n_keys + 512


@pytest.mark.parametrize(
    "probing", [{}, SHARDED_LOOKUP_OPTIONS], ids=["in_place", "at_shards"]
)
def test_line_dedup_matches_reference(spark, probing):
    rng = random.Random(0)
    hot_line = random_text(0, 10)
    line_pool = [random_text(seed, 4 + seed % 6) for seed in range(1, 200)]
    line_pool += ["é" * 39, "é" * 40, "É" * 40, ""] * 2

    def generate_text():
        lines = [hot_line, *rng.choices(line_pool, k=6)]
        return "\n".join(
            rng.choice([line, line, line.title(), f"\t{line} \r"]) for line in lines
        )

    rows = [(doc_id, generate_text()) for doc_id in range(150)]
    rows += [
        *rows[:3] * 5,
        (4, generate_text()),
        (None, generate_text()),
        (None, generate_text()),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 200)
    rows += [
        (160, f"{hot_line}\n" * 3000),
        (999, f"{hot_line}\n{hot_line}"),
        (161, hot_line),
    ]
    docs = with_clashing_columns(table(spark, rows))
    index = build_line_index(docs, keys_per_shard=25)
    deduped_rows = drop_repeated_lines(docs, index, **probing).collect()
    assert index.n_shards > 3 and all(map(keeps_clashing_columns, deduped_rows))
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in deduped_rows
    )
    assert actual == Counter(reference_line_dedup(rows))


def test_index_is_reusable_across_thresholds_without_shuffle(spark):
    docs = documents(spark, [random_text(0, 10)] * 4)
    index = build_line_index(docs)
    for min_documents, expected in {4: [1, 1, 1, 0], 5: [0, 0, 0, 0]}.items():
        deduped_df = drop_repeated_lines(docs, index, min_documents=min_documents)
        assert [row.n_dropped for row in deduped_df.collect()] == expected
        assert "Exchange" not in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert drop_repeated_lines(docs, build_line_index(docs)).count() == 0
