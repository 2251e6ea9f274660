"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from lagwood.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, with_clashing_columns

ACCESS_ID = "AKIA" + "MADEUP0000MADEUP"
BARE_KEY = "MadeUp0Key1" * 4
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_high_confidence_spans(text):
    return {
        (kind, match.start(), match.start(group), match.end())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    }


def test_high_confidence_findings_match_regex_reference(spark):
    fragments = [
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "abcdef",
        "0123456789ab",
        "AKIA",
        "A1B2C3D4",
        "\n",
        "\n\n",
        "😀",
        "é",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefgh",
        "😀token=abcdef " * 5_000,
        "f" * 100_000,
    ]
    findings = find_secrets(documents(spark, texts)).where("NOT weak").collect()
    assert sorted(
        (r.doc_id, r.kind, r.start, r.value_start, r.end) for r in findings
    ) == sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_high_confidence_spans(text)
    )
    assert {row.kind for row in findings} == set(HIGH_CONFIDENCE_PATTERNS)


def test_low_confidence_findings_require_nearby_complementary_match(spark):
    cases = {
        f"see {BARE_KEY} here": [],
        f"{ACCESS_ID} {BARE_KEY}": ["access", "key"],
        f"{ACCESS_ID}{' ' * 200}{BARE_KEY}": ["access", "key"],
        f"{ACCESS_ID}{' ' * 201}{BARE_KEY}": ["access"],
        f"{ACCESS_ID}\n\n{BARE_KEY}": ["access"],
        f"{ACCESS_ID}\n[other]\n{BARE_KEY}": ["access"],
        "user = nobody\nhost = db.example.com": [],
        "user = nobody\npwd = abc\nhost = db.example.com:5432": [
            "user",
            "passcode",
            "host",
        ],
        "pwd = abc and pin: 1234": [],
        "a compass: north of 192.0.2.1": [],
        "token = abcdefgh for 192.0.2.1": ["assign", "address"],
        "postgres://nobody:madeup@db.example.com/x": ["url", "userinfo"],
    }
    findings = find_secrets(documents(spark, cases)).orderBy("start").collect()
    for doc_id, (text, expected_kinds) in enumerate(cases.items()):
        assert [
            row.kind for row in findings if row.doc_id == doc_id
        ] == expected_kinds, text
    passcode = next(row for row in findings if row.kind == "passcode")
    assert passcode.linked_roles == ["endpoint", "identifier"]
    assert list(cases)[passcode.doc_id][passcode.value_start : passcode.end] == "abc"


def test_long_indentation_does_not_stall_scan(spark):
    text = f"token=abcdef\n{' ' * 1_000_000}{ACCESS_ID}"
    findings_df = (
        find_secrets(documents(spark, [text])).orderBy("start").select("kind", "end")
    )
    assert findings_df.collect() == [("assign", 12), ("access", len(text))]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "token=abcdef")] * 2 + [(1, "  token=abcdef"), (None, "secret:abcdef")]
    findings_df = find_secrets(with_clashing_columns(table(spark, rows))).orderBy(
        "doc_id", "start"
    )
    spans = findings_df.select("doc_id", "start", "end").collect()
    assert spans == [(None, 0, 13), (1, 0, 12), (1, 2, 14)]


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(documents(spark, [])).count() == 0
