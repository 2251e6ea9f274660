"""Tests for URL filtering with rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lagwood.llm import frames
from lagwood.llm.queries import URL_RULES
from lagwood.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, score_addresses
from tests.llm.corpora import (
    collect_by_id,
    keeps_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def test_rules_handle_edge_case_urls_duplicate_rows_and_extra_columns(spark):
    cases = {
        "https://A.Example.COM/fr/x?q=/en/#z": (
            "a.example.com",
            "/fr/x",
            "com/",
            ALLOW,
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
        "http://x.www.example.com/en/a": (
            "x.www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", ALLOW),
        "ftp://a.net/es/ü😀\n://b": ("a.net", "/es/ü😀\n://b", "net/es/", BLOCK),
        "http://a.net/ES/": ("a.net", "/ES/", None),
        "http://example.com?x=/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, None),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages = with_clashing_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_rows = classify_urls(pages, URL_RULES).collect()
    assert len(classified_rows) == 2 * len(cases) == 2 * len(set(classified_rows))
    for row in classified_rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.verdict in (ALLOW, BLOCK) and keeps_clashing_columns(row)


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_log_ratios_match_reference_witten_bell_model(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    labels = [ALLOW, BLOCK, None]
    rows = [
        (random_text(seed, 2, "abcé😀"[: 3 + seed % 3]), labels[seed % 3])
        for seed in range(90)
    ]
    labelled_df = spark.createDataFrame(
        dict(rows).items(), "address string, label string"
    )
    training_rows = labelled_df.where("pmod(xxhash64(address), 5) != 0").collect()

    def iter_char_contexts(address):
        padded = f"\x02\x02{address}\x03"
        for i in range(2, len(padded)):
            yield padded[i], [padded[i - length : i] for length in range(3)]

    next_char_counts = defaultdict(Counter)
    for address, label in training_rows:
        for char, contexts in iter_char_contexts(address):
            for context in contexts:
                next_char_counts[label, context][char] += 1

    def log_probability(label, char, contexts):
        p = 1 / 256
        for counts in filter(
            None, (next_char_counts[label, context] for context in contexts)
        ):
            p = (counts[char] + len(counts) * p) / (counts.total() + len(counts))
        return math.log(p)

    scored_rows = score_addresses(labelled_df, order=2).collect()
    assert len(scored_rows) == len(dict(rows))
    for address, log_ratio, _ in scored_rows:
        total = sum(
            log_probability(BLOCK, *pair) - log_probability(ALLOW, *pair)
            for pair in iter_char_contexts(address)
        )
        assert log_ratio == pytest.approx(total / (len(address) + 1), abs=1e-8)


def test_unmatched_urls_are_classified_by_character_model(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["news", "science", "docs", "wiki"],
        BLOCK: ["casino", "pills", "win7", "bet"],
    }

    def generate_url(verdict, domain):
        return f"https://{'-'.join(rng.sample(topics[verdict], 2))}.{domain}/{rng.randrange(999)}"

    expected = [ALLOW, BLOCK] * 200
    urls = [
        generate_url(v, "example.org" if n >= 300 else f"{v}.example")
        for n, v in enumerate(expected)
    ]
    rules = [Rule(verdict, f"{verdict}.example") for verdict in topics]
    rows_by_id = collect_by_id(
        classify_urls(table(spark, enumerate(urls), PAGES_SCHEMA), rules), "page_id"
    )
    assert all(
        rows_by_id[n].rule is None and rows_by_id[n].verdict == expected[n]
        for n in range(300, 400)
    )


def test_allows_urls_without_rules_and_handles_empty_input(spark):
    pages = table(spark, [(1, "http://example.org/")], PAGES_SCHEMA)
    assert classify_urls(pages, []).select(
        "verdict", "block_probability"
    ).collect() == [(ALLOW, 0.5)]
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).count() == 0
