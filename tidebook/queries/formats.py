"""Queries that read, convert and reshape tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tidebook.columns import AMOUNT, CATEGORY, DATE, LINE_ID, LOADED_AT
from tidebook.functions.amounts import null_to_zero
from tidebook.operators import shape
from tidebook.operators.hot_groups import with_position
from tidebook.plans import exports, loading, upkeep
from tidebook.queries.dataset import (
    COMPONENTS,
    KEYS,
    create_holdings_store,
    format_for_display,
    table,
)
from tidebook.session import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived wide and long CSV files into one long table, using each file's header."""
    files_df = table(spark, data_dir, "csv_files")
    folder = new_scratch_path(spark, "archive")
    return format_for_display(
        exports.load_archive(spark, files_df, folder, KEYS).read()
    )


def csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows to a CSV table, then append the incoming rows by column name."""
    path = new_scratch_path(spark, "wide-csv")
    for batch_no, name in enumerate(("holdings_wide", "wide_incoming"), start=1):
        batch_df = _read_without_loaded_at(spark, data_dir, name).select(
            lit(batch_no).alias("batch_no"), "*"
        )
        csv_table = exports.append_csv(spark, batch_df, path)
    return format_for_display(csv_table.read())


def consolidate_csv_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived amounts into a plain CSV store and deduplicate it in line order."""
    files_df = table(spark, data_dir, "csv_files")
    folder = new_scratch_path(spark, "archive")
    store = exports.append_archive(spark, files_df, f"{folder}/store", folder, KEYS)
    compacted_df = upkeep.compact(spark, store.path, (*KEYS, DATE, CATEGORY)).read()
    numbered_df = with_position(compacted_df, KEYS, (DATE, CATEGORY))
    return format_for_display(numbered_df, *KEYS, "position", DATE, CATEGORY, AMOUNT)


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the four exports after a merge and compute control totals from the output files."""
    store_dir = create_holdings_store(spark, data_dir).folder
    export_dir = new_scratch_path(spark, "exports")
    exports.export_store(spark, store_dir, export_dir)
    loading.merge_incoming(spark, store_dir, table(spark, data_dir, "wide_incoming"))
    control_totals = (
        _compute_control_totals(spark, export_dir, name)
        for name in exports.export_store(spark, store_dir, export_dir)
    )
    return format_for_display(reduce(DataFrame.union, control_totals))


def parquet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``wide_text`` to a typed Parquet table."""
    wide_df = table(spark, data_dir, "wide_text")
    path = new_scratch_path(spark, "wide-parquet")
    return format_for_display(exports.convert_wide(spark, wide_df, path, KEYS).read())


def parquet_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``long_text`` to a typed Parquet table with total rows flagged."""
    long_df = table(spark, data_dir, "long_text")
    path = new_scratch_path(spark, "long-parquet")
    return format_for_display(exports.convert_long(spark, long_df, path).read())


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the dates and amounts in ``wide_text``; invalid values become null."""
    return format_for_display(
        shape.coerce_wide(table(spark, data_dir, "wide_text"), KEYS)
    )


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``wide_text`` for analysis, setting invalid amounts to 0 and numbering rows by date."""
    wide_df = shape.load_leniently(table(spark, data_dir, "wide_text"), KEYS)
    return format_for_display(with_position(wide_df, KEYS, (DATE, LINE_ID)))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored wide rows by date within each portfolio, with null dates last."""
    return format_for_display(
        with_position(
            _read_without_loaded_at(spark, data_dir, "holdings_wide"),
            KEYS,
            (DATE, LINE_ID),
        )
    )


def sort_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``long_text`` and number its rows by date, then category, within each portfolio."""
    long_df = shape.coerce_long(table(spark, data_dir, "long_text"))
    return format_for_display(with_position(long_df, KEYS, (DATE, CATEGORY, LINE_ID)))


def select_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the identifier and component columns from the wide holdings."""
    wide_df = table(spark, data_dir, "holdings_wide")
    return format_for_display(shape.select_components(wide_df, KEYS, keep=[LINE_ID]))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide holdings to one row per category, including the total."""
    return format_for_display(
        shape.wide_to_long(
            table(spark, data_dir, "holdings_wide"), KEYS, keep=[LINE_ID]
        )
    )


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long holdings to the wide format used by charts, summing unmapped categories."""
    return format_for_display(
        shape.long_to_wide(table(spark, data_dir, "holdings_long"), COMPONENTS, KEYS)
    )


def split_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the total rows in the long holdings, matching the category case-insensitively."""
    return format_for_display(
        shape.flag_totals(_read_without_loaded_at(spark, data_dir, "holdings_long"))
    )


def append_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and incoming wide rows by column name."""
    history_df = _read_without_loaded_at(spark, data_dir, "holdings_wide")
    return format_for_display(
        shape.append_by_name(
            history_df, _read_without_loaded_at(spark, data_dir, "wide_incoming")
        )
    )


def _compute_control_totals(spark: SparkSession, folder: str, name: str) -> DataFrame:
    layout, file_format = name.split("_")
    export_df = spark.read.load(f"{folder}/{name}", file_format, header=True)
    long_df = shape.coerce_long(
        shape.wide_to_long(export_df, KEYS) if layout == "wide" else export_df
    )
    key_columns = (col(key).cast("long").alias(key) for key in KEYS)
    return long_df.groupBy(lit(name).alias("export"), *key_columns, CATEGORY).agg(
        count("*").alias("n_rows"),
        count_if(isnull(AMOUNT)).alias("n_null"),
        F.max(DATE).alias("last_date"),
        null_to_zero(F.sum(AMOUNT)).alias("amount_sum"),
    )


def _read_without_loaded_at(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name).drop(LOADED_AT)
