"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].drop_null(),
                expected[name].drop_null(),
                1e-9,
                tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual[name].drop_null(), expected[name].drop_null(), err_msg=name
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(
            name, table[name].cast(pa.float32(), safe=False)
        )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
