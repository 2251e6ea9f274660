"""End-to-end tests for the corpus pipeline with injected bad records."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lagwood.workspace import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    random_text,
    table,
    with_clashing_columns,
)

CORPUS_SCHEMA = pa.schema(
    [
        *DOCUMENTS_SCHEMA,
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
QUESTION = random_text(1000, 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(CORPUS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_its_target_records(spark, data_dir):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(30)} | {
        30: random_text(30, 20_000)
    }
    bad_texts = {
        40: None,
        41: "",
        42: "1234 !",
        50: clean_texts[1],
        51: f"{clean_texts[2]} more words",
    }
    bad_texts[60] = f"{random_text(60, 100)} {QUESTION.upper()}"
    rows = [
        (n, text, "xx", "abc"[n % 3], None)
        for n, text in (clean_texts | bad_texts).items()
    ]
    rows += [rows[0], (None, random_text(70, 50), None, None, None)]
    docs = with_clashing_columns(table(spark, rows, CORPUS_SCHEMA))
    rows_by_stage = {}
    columns = docs.columns
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(run_stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()

    ids_by_stage = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["language_id"] == Counter([*clean_texts, 0, None, 50, 51, 60])
    assert ids_by_stage["near_duplicates"] == Counter([*clean_texts, None, 60])
    assert ids_by_stage["decontamination"] == Counter([*clean_texts, None])
    words_per_source = Counter()
    for row in rows_by_stage["mixing"]:
        words_per_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    # Two sources are capped at three epochs; the others split the remaining 19,900 words 5:1.
    assert words_per_source == {"a": 16_583, "b": 3 * 2_000, "c": 3_317, None: 3 * 50}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert len({(row.shard, row.slot) for row in rows_by_stage["sharding"]}) == len(
        rows_by_stage["sharding"]
    )


def test_empty_corpus_returns_output_columns_and_no_rows(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert (
        result.columns == [*CORPUS_SCHEMA.names, "shard", "slot"]
        and result.count() == 0
    )
