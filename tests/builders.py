"""Helpers for building small test DataFrames and collecting results as plain Python values."""

from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tidebook.columns import column
from tidebook.sources.staging import StagedWrite

MONEY = "decimal(24,2)"
RESPONSES_SCHEMA = (
    "response_id bigint, fund int, requested_date date, http_status int, body string,"
    " received_at timestamp_ntz"
)


def create_df(spark, schema, *rows):
    """Create a DataFrame with a DDL schema, casting from strings and null-padding short rows."""
    fields = StructType.fromDDL(schema).fields
    records = [
        {
            field.name: str(value)
            for field, value in zip(fields, row)
            if value is not None
        }
        for row in rows
    ]
    table = pa.Table.from_pylist(
        records, pa.schema({field.name: pa.string() for field in fields})
    )
    return spark.createDataFrame(table).select(
        *(column(f.name).cast(f.dataType) for f in fields)
    )


def values(df, *column_names):
    """Collect the given columns (default: all) as sorted tuples with ISO dates and floats."""
    selected_df = df.select(*map(column, column_names)) if column_names else df
    rows = [tuple(map(_decimal_to_float, row)) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_landing_file(folder, name, df):
    """Write the DataFrame to a landing folder as a single Parquet file."""
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(df.toArrow(), Path(folder) / f"{name}.parquet")


def read_all_files(folder):
    """Read a folder recursively and return each file's bytes, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def crash_before_commit(table_name):
    """Inject a failure between staging and committing the table's files, and assert it raises."""
    original_commit = StagedWrite.commit

    def commit_or_fail(write):
        if f"/_{table_name}.writes/" in write.path:
            raise OSError("the job was stopped")
        original_commit(write)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StagedWrite, "commit", commit_or_fail)
        with pytest.raises(Exception, match="the job was stopped"):
            yield


def _decimal_to_float(value):
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value
