"""Tests for Merkle tree fingerprints and version diffs."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from lagwood.llm.fingerprints import diff_versions, merkle_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_clashing_columns,
)

VERSIONS_SCHEMA = pa.schema({"old": pa.string(), "new": pa.string()})


def collect_differences(spark, pairs):
    diff_df = table(spark, pairs, VERSIONS_SCHEMA).withColumn(
        "found", diff_versions("old", "new")
    )
    return {(row.old, row.new): row.found for row in diff_df.collect()}


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "ab",
        "a\n\nb",
        "A\nb",
        "line\n" * 20_000,
    ]
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts * 2]))
    rows = docs.select("text", merkle_tree("text")["root"].alias("root")).collect()
    assert len({(row.text or "", row.root) for row in rows}) == len(texts) - 1
    assert len({row.root for row in rows}) == len(texts) - 1


def test_diff_locates_edited_spans(spark):
    lines = [f"😀 {random_text(seed, 8)}" for seed in range(200)]
    old = "\n".join(lines)
    new = "\n".join([*lines[:3], "inserted", *lines[3:100], "changed", *lines[102:]])
    diff = collect_differences(spark, [(old, new)])[old, new]
    assert [old[start:end] for start, end in diff.removed] == [
        "\n".join(lines[100:102])
    ]
    assert [new[start:end] for start, end in diff.added] == ["inserted", "changed"]

    trees = table(spark, [(old, new)], VERSIONS_SCHEMA).select(
        merkle_tree("old"), merkle_tree("new")
    )
    old_hashes, new_hashes = (
        {section.hash for section in tree.sections} for tree in trees.first()
    )
    assert len(old_hashes) > 30 and len(old_hashes - new_hashes) <= 5
    assert (
        trees.toDF("old", "new").select(diff_versions("old", "new")).first()[0] == diff
    )


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    rng = random.Random(0)
    paragraphs = ["", "a", "bb", "ccc é", "dddd", " ", "ffffffff"]
    texts = [
        "\n".join(rng.choices(paragraphs, k=rng.randint(1, 15))) for _ in range(400)
    ]
    pairs = [*zip(texts[::2], texts[1::2]), (None, ""), (None, "a"), ("a\nb", "b\na")]
    for (old, new), diff in collect_differences(spark, pairs).items():
        old_counts, new_counts = (
            Counter((text or "").split("\n")) for text in (old, new)
        )
        common, total = (
            sum(map(len, c.elements()))
            for c in (old_counts & new_counts, old_counts + new_counts)
        )
        expected = 1 if (old or "") == new else 2 * common / max(total, 1)
        assert diff.likeness == pytest.approx(expected)


def test_diff_of_long_paragraph_reports_only_edited_sentences(spark):
    sentences = [
        random_text(seed, 8) + ("! ", "。", "... ", "? ")[seed % 4]
        for seed in range(100)
    ]
    old = "".join(sentences)
    new = "".join([*sentences[:40], "Changed. ", *sentences[42:]])
    diff = collect_differences(spark, [(old, new)])[old, new]
    removed_text = "".join(sentences[40:42])
    assert [old[start:end] for start, end in diff.removed] == [removed_text]
    assert [new[start:end] for start, end in diff.added] == ["Changed. "]
    assert diff.likeness == pytest.approx(
        2 * (len(old) - len(removed_text)) / len(old + new)
    )


def test_leaves_cover_every_character(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a😀.!。 \r\n\u2028", k=size)) for size in range(200)]
    for text, tree in (
        documents(spark, texts).select("text", merkle_tree("text")).collect()
    ):
        paragraphs = [
            paragraph.sentences
            for section in tree.sections
            for paragraph in section.paragraphs
        ]
        lines = [
            "".join(text[leaf.start : leaf.end] for leaf in leaves)
            for leaves in paragraphs
        ]
        assert "\n".join(lines) == text


def test_empty_input_returns_no_rows(spark):
    assert (
        documents(spark, [])
        .select(merkle_tree("text"), diff_versions("text", "text"))
        .collect()
        == []
    )
