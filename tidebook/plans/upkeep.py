"""Maintenance jobs that compact tables and refresh derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.columns import DATE, LINE_ID, Keys, column
from tidebook.operators.dedupe import (
    keep_first_range_partitioned,
    get_available_key_columns,
)
from tidebook.operators.revisions import (
    get_first_totals,
    build_trend_table,
    compute_trend_updates,
    build_version_history,
)
from tidebook.operators.shape import coerce_wide
from tidebook.session import materialize
from tidebook.settings import DEFAULT_CHART_SETTINGS
from tidebook.sources.files import with_file_order_line_id
from tidebook.sources.inputs import Input, read_with_arrival_order
from tidebook.sources.layout import Layout, partition_by_bucket, partition_by_year
from tidebook.sources.table import Table


def compact(
    spark: SparkSession, path: str, key_cols: Sequence[str] | None = None
) -> Table:
    """Compact a table in place into a few sorted files, keeping the first row per key.

    Rows are ranked by ``line_id``, or by file name and position in the file if that column is
    absent. ``key_cols`` defaults to the table's key, and columns not in the table are ignored. The
    existing data stays current until the rewrite completes.
    """
    table = Table(spark, path)
    df, layout = table.read(), table.layout
    key_cols = get_available_key_columns(
        df, layout.key if key_cols is None else key_cols
    )
    numbered_df = with_file_order_line_id(df, layout.file_format).withColumn(
        LINE_ID, col(LINE_ID).cast("long")
    )
    can_partition_by_year = (
        layout.file_format == "parquet"
        and DATE in key_cols
        and (DATE, "date") in df.dtypes
    )
    partitions = layout.partitions or (
        partition_by_year() if can_partition_by_year else {}
    )
    deduped_df = keep_first_range_partitioned(numbered_df, key_cols, partitions).select(
        *map(column, df.columns)
    )
    compacted_table = Table(
        spark, path, Layout(key_cols, partitions, layout.file_format)
    )
    return compacted_table.replace(deduped_df, in_ranges=True)


def write_version_history(
    spark: SparkSession, deliveries: Input, path: str, keys: Keys = ()
) -> Table:
    """Write each week's versions and their validity intervals from a log of wide deliveries."""
    versions = build_version_history(
        coerce_wide(read_with_arrival_order(spark, deliveries, keys), keys), keys
    )
    return Table(
        spark, path, Layout((*keys, DATE, "version_no"), partition_by_year())
    ).replace(versions)


def get_trend_table(spark: SparkSession, path: str, keys: Keys = ()) -> Table:
    """Return the weekly trend table, partitioned for incremental updates."""
    return Table(
        spark,
        path,
        Layout((*keys, DATE), partition_by_year() | partition_by_bucket(spark, keys)),
    )


def write_trend(
    spark: SparkSession,
    history: Input,
    path: str,
    keys: Keys = (),
    window: int = DEFAULT_CHART_SETTINGS.window,
) -> Table:
    """Write the weekly trend for the full history. Use :func:`refresh_trend` for later updates."""
    totals = get_first_totals(
        coerce_wide(read_with_arrival_order(spark, history, keys), keys), keys
    )
    return get_trend_table(spark, path, keys).replace(
        build_trend_table(totals, keys, window)
    )


def refresh_trend(
    spark: SparkSession,
    incoming: Input,
    path: str,
    keys: Keys = (),
    window: int = DEFAULT_CHART_SETTINGS.window,
) -> DataFrame:
    """Upsert and return only the trend rows affected by new or late-arriving weeks.

    ``window`` must match the value used to write the table.
    """
    table = get_trend_table(spark, path, keys)
    totals = get_first_totals(
        coerce_wide(read_with_arrival_order(spark, incoming, keys), keys), keys
    )
    updates = materialize(
        compute_trend_updates(table.read(), materialize(totals), keys, window)
    )
    table.upsert(updates.drop("action"))
    return updates
