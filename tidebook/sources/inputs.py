"""Read externally produced data without assuming its column types are correct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, struct, to_json, xxhash64

from tidebook.columns import DATE, LINE_ID, Keys, require_columns
from tidebook.errors import SchemaError
from tidebook.operators.dedupe import drop_null_dates
from tidebook.operators.shape import typed_date
from tidebook.sources.files import (
    FILE_COLUMN,
    with_file_order_line_id,
    list_input_files,
    read_csv_as_text,
)
from tidebook.sources.table import Table

Input = DataFrame | str


def read_input(spark: SparkSession, source: Input) -> DataFrame:
    """Read a table, Parquet or CSV (as strings) from a path, or return a DataFrame unchanged."""
    return source if isinstance(source, DataFrame) else _read_path(spark, source)[0]


def read_in_order(spark: SparkSession, source: Input) -> DataFrame:
    """Like :func:`read_input`, but sort file input lacking ``line_id`` by file name and position."""
    if isinstance(source, DataFrame):
        return source
    df, file_format = _read_path(spark, source)
    if LINE_ID in df.columns:
        return df
    return with_file_order_line_id(df, file_format).orderBy(LINE_ID).drop(LINE_ID)


def read_with_arrival_order(
    spark: SparkSession, source: Input, keys: Keys = ()
) -> DataFrame:
    """Read wide-format data like :func:`read_input`, with a ``line_id`` for arrival order.

    For files without that column, it is derived from file name and row position. A DataFrame
    without it is unordered, and is rejected if it has conflicting rows for a series and date.
    """
    df = (
        source
        if isinstance(source, DataFrame)
        else with_file_order_line_id(*_read_path(spark, source))
    )
    if LINE_ID not in df.columns:
        df = df.withColumn(LINE_ID, xxhash64(to_json(struct("*"))))
        _require_no_conflicts(df, keys)
    return df.withColumn(LINE_ID, col(LINE_ID).cast("long"))


def read_archive(spark: SparkSession, source: Input, layout: str = "wide") -> DataFrame:
    """Read a directory of small CSV files as one row per file, or return a DataFrame unchanged."""
    if isinstance(source, DataFrame):
        return source
    text_df = spark.read.text(str(source), wholetext=True, recursiveFileLookup=True)
    files_df = text_df.select(
        input_file_name().alias(FILE_COLUMN), col("value").alias("content")
    )
    # Spark lists zero-byte files but returns no rows for them.
    empty_files_df = list_input_files(text_df).join(files_df, FILE_COLUMN, "left_anti")
    archive_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
    return archive_df.select(
        col(FILE_COLUMN).alias("file_id"), "content", lit(layout).alias("layout")
    )


def _read_path(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    table = Table(spark, path)
    if table.is_own():
        return table.read_as_text(), table.layout.file_format
    parquet_files_df = spark.read.load(
        table.path, "binaryFile", pathGlobFilter="*.parquet"
    )
    if parquet_files_df.select("path").isEmpty():
        return read_csv_as_text(spark, table.path), "csv"
    return spark.read.parquet(table.path), "parquet"


def _require_no_conflicts(df: DataFrame, keys: Keys) -> None:
    require_columns(df, (*keys, DATE))
    grouped = drop_null_dates(df.withColumn(DATE, typed_date(df, DATE))).groupBy(
        *keys, DATE
    )
    conflicts_df = grouped.agg(
        (F.min(LINE_ID) != F.max(LINE_ID)).alias("_differs")
    ).where("_differs")
    if conflict := conflicts_df.drop("_differs").first():
        raise SchemaError(
            f"rows disagree about {conflict.asDict()}, and no {LINE_ID!r} orders them"
        )
