"""Test helpers for building input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TIME = pa.timestamp("us")
_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_SCALER = pa.list_(pa.struct({"feature": _TEXT, "mean": _NUMBER, "scale": _NUMBER}))

TABLES = {
    "signal_readings": dict(
        reading_id=_ID,
        series_id=_ID,
        date_text=_TEXT,
        data_value=_NUMBER,
        received_at=_TIME,
    ),
    "price_quotes": dict(
        quote_id=_ID, series_id=_ID, date_text=_TEXT, price=_NUMBER, received_at=_TIME
    ),
    "upload_files": dict(file_id=_ID, upload_id=_ID, kind=_TEXT, content=_TEXT),
    "score_requests": dict(request_id=_ID, received_at=_TIME, payload=_TEXT),
    "training_runs": dict(
        run_id=_ID, n_train=_ID, features=pa.list_(_TEXT), target_transform=pa.bool_()
    ),
    "holdout_predictions": dict(run_id=_ID, row_idx=_ID)
    | dict.fromkeys(
        ["lag_1", "change_prev", "rolling_mean", "actual", "predicted"], _NUMBER
    ),
    "metric_files": dict(file_id=_ID, archive_id=_ID, feature_set=_TEXT, content=_TEXT),
    "stored_models": dict(
        model_name=_TEXT, target_transform=pa.bool_(), inputs=_SCALER
    ),
    "forest_nodes": dict(model_name=_TEXT, tree_no=_ID, node_no=_ID, feature=_TEXT)
    | dict(threshold=_NUMBER, left_no=_ID, right_no=_ID)
    | dict(node_value=_NUMBER, n_rows=_ID, impurity=_NUMBER),
    "events": dict(event_id=_ID, ts=_TIME, value=_NUMBER),
    "lineitem": dict(l_shipdate=_TIME, l_quantity=_NUMBER),
    "orders": dict(o_orderdate=_TIME, o_totalprice=_NUMBER),
}


def write_table(folder, name, rows):
    """Write tuples to a Parquet file using the schema of the named input table."""
    records = [dict(zip(TABLES[name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(TABLES[name]))
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(folder, f"{name}.parquet"))


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or scalar values and a DDL schema."""
    column_names = [field.name for field in StructType.fromDDL(schema)]
    records = [
        dict(zip(column_names, row if isinstance(row, tuple) else [row]))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(table, schema)


def evaluate(spark, column_fn, rows, schema="x double"):
    """Apply a column function to the rows and return the results in input order."""
    df = make_df(spark, rows, schema).coalesce(1)
    return [
        row[0] for row in df.select(column_fn(*(df[c] for c in df.columns))).collect()
    ]


def to_sorted_tuples(result):
    """Return a DataFrame or an Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that a result matches the expected tuples within tolerance, ignoring row order."""
    actual_rows = to_sorted_tuples(result)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"\n  found {row}\n wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(result, expected):
    """Assert that two DataFrames or Arrow tables have the same column names, types and rows."""
    actual_table, expected_table = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (result, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert [_normalize_type(t) for t in actual_table.schema.types] == [
        _normalize_type(t) for t in expected_table.schema.types
    ]
    assert_rows(actual_table, to_sorted_tuples(expected_table))


def _normalize_type(data_type):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [
        (i, str(v))
        for i, v in enumerate(row)
        if v is not None and not isinstance(v, float)
    ]
    return exact_values, [f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row]


def _is_close(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
