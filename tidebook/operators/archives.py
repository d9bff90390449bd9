"""Parsing of archives that store one small CSV file per row, each with its own header.

Input rows have ``file_id``, ``content`` and ``layout`` columns; any layout but ``'long'`` is wide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tidebook.columns import AMOUNT, CATEGORY, DATE, LONG_REQUIRED, WIDE_REQUIRED, Keys
from tidebook.functions.cells import parse_amount, parse_date
from tidebook.functions.csv_text import cell, parse_csv
from tidebook.functions.names import is_total, to_literal_array

MISSING_COLUMNS = "missing_columns"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into ``header`` and ``records``, and set ``reason`` for rejected files."""
    has_duplicate_columns = size(array_distinct("header")) < size("header")
    reason = coalesce(
        "defect",
        when(size(_missing_columns()) > 0, MISSING_COLUMNS).when(
            has_duplicate_columns, "repeated_columns"
        ),
    )
    parsed_df = files_df.select("*", parse_csv(col("content"))).drop("content")
    return parsed_df.withColumn("reason", reason)


def extract_file_entries(parsed_df: DataFrame, keys: Keys = ()) -> DataFrame:
    """Extract the amounts of all valid files into one typed long table, with source positions."""
    header, record = col("header"), col("_record")
    date_pos, category_pos, amount_pos = (
        array_position(header, name).cast("int") for name in LONG_REQUIRED
    )
    non_date_positions = array_remove(sequence(lit(1), size(header)), date_pos)
    valid_df = parsed_df.where(col("reason").isNull()).withColumns(
        {
            "_date_no": date_pos,
            "_category_no": category_pos,
            "_amount_nos": when(_is_long_layout(), array(amount_pos)).otherwise(
                non_date_positions
            ),
        }
    )
    column_no = col("column_no")
    category = when(_is_long_layout(), cell(record, col("_category_no")))
    return (
        valid_df.select("*", posexplode("records").alias("_row", "_record"))
        .withColumn(DATE, parse_date(cell(record, col("_date_no"))))
        .withColumn("column_no", explode("_amount_nos"))
        .select(
            "file_id",
            (col("_row") + 1).alias("row_no"),
            column_no,
            *keys,
            DATE,
            category.otherwise(get(header, column_no - 1)).alias(CATEGORY),
            parse_amount(get(record, column_no - 1)).alias(AMOUNT),
        )
    )


def get_rejected_files(parsed_df: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the files that :func:`extract_file_entries` skips, with the rejection reason."""
    return parsed_df.where(col("reason").isNotNull()).select(
        "file_id", *keys, "layout", "reason"
    )


def profile_files(parsed_df: DataFrame) -> DataFrame:
    """Report each file's required-column status, row count and ``|``-delimited column names."""
    components = F.filter(
        "header", lambda name: ~_is_long_layout() & (name != DATE) & ~is_total(name)
    )
    status = when(size(_missing_columns()) > 0, MISSING_COLUMNS).otherwise("ok")
    profile = {
        "n_rows": size("records").cast("long"),
        "column_names": array_join("header", "|"),
        MISSING_COLUMNS: array_join(_missing_columns(), "|"),
        "components": array_join(components, "|"),
    }
    return parsed_df.select(
        "file_id",
        coalesce("defect", status).alias("status"),
        *(
            when(col("defect").isNull(), value).alias(name)
            for name, value in profile.items()
        ),
    )


def _is_long_layout() -> Column:
    return col("layout").eqNullSafe("long")


def _missing_columns() -> Column:
    required = when(_is_long_layout(), to_literal_array(LONG_REQUIRED)).otherwise(
        to_literal_array(WIDE_REQUIRED)
    )
    return array_except(required, "header")
