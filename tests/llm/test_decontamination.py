"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lagwood.llm import decontamination
from lagwood.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from lagwood.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    get_physical_plan,
    random_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("broadcast_chars", [1 << 24, 400])
def test_matches_reference_regardless_of_broadcast_size(spark, broadcast_chars):
    long_items = [random_text(seed, 25) for seed in range(3)]
    items = [
        *zip((2, 10, 9), long_items),
        (7, long_items[0]),
        (7, "Élan, vital!"),
        (None, "no id"),
    ]
    items += [(5, None), (6, "?!"), (8, "x"), (11, "la " * 14)]
    rng = random.Random(0)

    def sample_fragment():
        words = rng.choice(
            [text for _, text in items if text] + [random_text(9, 300)]
        ).split()
        start = rng.randrange(len(words))
        return rng.choice([" ", ",\n"]).join(
            words[start // 3 : start + rng.randrange(16)]
        )

    texts = [" ".join(sample_fragment() for _ in range(3)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "Élan", "VITAL", "élan vital"]
    texts.append(f"{random_text(8, 90_000)} {long_items[1].upper()}")
    docs = documents(spark, texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    rows_by_id = collect_by_id(
        find_contamination(docs, benchmark, broadcast_chars=broadcast_chars)
    )
    for row in (rows_by_id[doc_id] for doc_id in range(len(texts))):
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text, items)
        for word_start, word_end, char_start, char_end in row.spans:
            assert (
                tokenize_words(row.text[char_start:char_end])
                == tokenize_words(row.text)[word_start:word_end]
            )


def test_rejects_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = decontamination._build_ngram_index(
        [SimpleNamespace(item_id="1", text="c d")], 13
    )
    words = TokenizedTexts([b"a b c", b"d c d"], decontamination._NORMALIZATION_TABLE)
    assert decontamination._find_verified_matches(words, index) == (
        {1: [(1, 3)]},
        {1: {"1"}},
    )


def test_removes_documents_or_spans_without_shuffle(spark):
    benchmark = table(spark, [(1, "needle")], ITEMS_SCHEMA)
    texts = [
        "needle" + " hay" * 19,
        "needle" + " hay" * 20,
        "é NEEDLE, needle; 😀 needle",
        None,
    ]
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts * 2]))
    clean_df = drop_contaminated(docs, benchmark)
    assert [row.text for row in clean_df.collect()] == [texts[1], None] * 2
    assert keeps_clashing_columns(
        clean_df.first()
    ) and "Exchange" not in get_physical_plan(clean_df)
    redacted_rows = remove_contaminated_spans(
        find_contamination(docs, benchmark)
    ).collect()
    assert [row.text for row in redacted_rows] == [
        " hay" * 19,
        " hay" * 20,
        "é ; 😀 ",
        None,
    ] * 2


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
