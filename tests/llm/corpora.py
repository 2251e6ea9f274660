"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names the operators use for intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "record",
    "found",
    "result",
    "size",
    "shard",
    "slice",
    "offset",
    "place",
    "copy",
    "count",
    "epoch",
    "address",
    "text_hash",
    "doc_key",
    "stretches",
    "dropped",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c\n",
    "x",
    "12345 !!!",
    "Ünïcödé İSTANBUL ǅ ß \u212a 漢字 😀 \u00a0 \u2028 \x85 e\u0301",
    "nul\x00inside and\x1funit separator",
    "w" * 70_000,
]


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def table(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, texts):
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def with_clashing_columns(df):
    """Add each column in ``CLASHING_COLUMNS``, with its own name as the value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def keeps_clashing_columns(row, but=()) -> bool:
    """Return whether a row preserves the :func:`with_clashing_columns` values, except ``but``."""
    return all(row[name] == name for name in CLASHING_COLUMNS if name not in but)


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
