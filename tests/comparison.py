"""Comparing a query's result with a DuckDB statement over the same dataset."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The statement's result, with each Parquet table of the folder as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Same names, types and rows in any order; doubles may differ in their last digits."""
    actual = result.toArrow()
    assert _get_schema_fields(actual) == _get_schema_fields(expected)
    assert actual.num_rows == expected.num_rows
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in doubles]
    order = [(name, "ascending") for name in (*exact, *doubles)]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in exact:
        if not actual[name].equals(expected[name]):
            assert (
                actual.select(exact).to_pylist() == expected.select(exact).to_pylist()
            )
    for name in doubles:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def _get_schema_fields(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
