"""Column names and roles shared by all tables.

A *series* is one portfolio, account or fund, identified by its ``keys`` columns; with no keys the
whole table is one series. A *wide* table has a row per series and date, a reported ``total`` and
any number of component columns. A *long* table has a row per series, date and category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidebook.errors import SchemaError

Keys = Sequence[str]

DATE = "as_of_date"
TOTAL = "total"
CATEGORY = "category"
AMOUNT = "amount"
REQUESTED_DATE = "requested_date"
RESPONSE_ID = "response_id"
LINE_ID = "line_id"
LOADED_AT = "loaded_at"
ORIGIN = "_origin"
YEAR = "as_of_year"
BUCKET = "key_bucket"

AMOUNT_TYPE = "decimal(24,2)"

WIDE_REQUIRED = (DATE, TOTAL)
LONG_REQUIRED = (DATE, CATEGORY, AMOUNT)

# Ingestion metadata and partition columns, which are never treated as amounts.
METADATA_COLUMNS = (LINE_ID, LOADED_AT, ORIGIN, YEAR, BUCKET)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def amount_columns(wide_df: DataFrame, keys: Keys = ()) -> list[str]:
    """Return the component and total column names in schema order."""
    names = [
        name for name in wide_df.columns if name not in (*keys, DATE, *METADATA_COLUMNS)
    ]
    require_no_name_conflicts(names, METADATA_COLUMNS)
    return names


def component_columns(wide_df: DataFrame, keys: Keys = ()) -> list[str]:
    """Return the amount column names, excluding the total, in schema order."""
    return [name for name in amount_columns(wide_df, keys) if name.lower() != TOTAL]


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``SchemaError`` if a required column is missing (case-sensitive). Reads no data."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"required columns {missing} are absent; found {df.columns}")


def require_no_name_conflicts(
    amount_names: Sequence[str], reserved_names: Sequence[str]
) -> None:
    """Raise ``SchemaError`` if an amount column name collides with a reserved output column."""
    conflicts = [name for name in amount_names if name.lower() in reserved_names]
    if conflicts:
        raise SchemaError(
            f"the names {conflicts} are reserved; rename these columns or drop them"
        )


def require_same_columns(actual: Sequence[str], expected: Sequence[str]) -> None:
    """Raise ``SchemaError`` on missing, extra or duplicate columns. Column order is ignored."""
    if sorted(actual) != sorted(expected):
        missing = [name for name in expected if name not in actual]
        extra = [
            name for name in actual if name not in expected or actual.count(name) > 1
        ]
        raise SchemaError(
            f"the batch does not fit the table: missing {missing}, extra {extra}"
        )
