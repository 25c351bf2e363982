"""Test helpers for writing small input tables, running SQL statements, and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rainshed.sources.tables import SCHEMAS
from rainshed.sql_statements import load_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    SCHEMAS["dataset_collections"]["collection_metadata"]: pa.struct(
        {
            "coverage_start": pa.string(),
            "coverage_end": pa.string(),
            "child_datasets": pa.list_(pa.string()),
        }
    ),
}


def add_rows(data_dir, name: str, rows) -> str:
    """Append rows, given as tuples, to an input table as a new Parquet file. Return the data directory."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_statement(name: str, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(load_statement(name)))


def run_statement_as_pandas(name: str, data_dir) -> pd.DataFrame:
    """Run a SQL statement and return the result as a pandas DataFrame sorted by timestamp."""
    return run_statement(name, data_dir).sort_by("ts").to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that a Spark DataFrame matches an Arrow table or a list of tuples, ignoring row order."""
    actual = actual.toArrow()
    if isinstance(expected, list):
        columns = list(zip(*expected, strict=True)) or [[]] * actual.num_columns
        typed_columns = zip(columns, actual.schema.types, strict=True)
        arrays = [
            pa.array(values, dtype, from_pandas=True) for values, dtype in typed_columns
        ]
        expected = pa.table(arrays, names=actual.column_names)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                actual.field(field.name),
                expected.field(field.name),
                field.name,
                tolerance,
            )
    elif pa.types.is_floating(actual.type):
        rtol = max(tolerance, 1e-6) if actual.type == pa.float32() else tolerance
        np.testing.assert_allclose(
            actual, expected, rtol=rtol, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
