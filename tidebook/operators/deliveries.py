"""Feed delivery metrics: point-in-time snapshots, ingestion lag and stale data detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, median, year

from tidebook.columns import DATE, LOADED_AT, TOTAL, YEAR, Keys, amount_columns
from tidebook.operators.dedupe import drop_null_dates, deduplicate_snapshots, keep_last
from tidebook.operators.periods import with_run_start
from tidebook.operators.revisions import amounts_struct


def get_snapshots_as_of(
    wide: DataFrame, as_of_date: date, keys: Keys = ()
) -> DataFrame:
    """Return the latest snapshot per series and week loaded strictly before ``as_of_date``."""
    return keep_last(
        drop_null_dates(wide).where(col(LOADED_AT) < as_of_date), (*keys, DATE)
    )


def compute_delivery_lag(
    wide: DataFrame, keys: Keys = (), due_days: int = 7
) -> DataFrame:
    """Summarize the lag in days from snapshot date to first load, per series and year.

    A snapshot is overdue if its lag exceeds ``due_days``. The default is one week, because an
    incremental update may skip a snapshot once the next one is available.
    """
    lag_days = datediff(LOADED_AT, DATE)
    return (
        deduplicate_snapshots(wide, keys)
        .groupBy(*keys, year(DATE).alias(YEAR))
        .agg(
            count("*").alias("n_weeks"),
            count_if(lag_days > due_days).alias("n_overdue"),
            median(lag_days).alias("median_days"),
            F.max(lag_days).alias("max_days"),
        )
    )


def find_stale_periods(
    wide: DataFrame, keys: Keys = (), min_rows: int = 4
) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive snapshots with identical amounts.

    This detects a source that resends an old report under new dates, which validation rules miss.
    """
    snapshots_df = deduplicate_snapshots(wide, keys)
    return (
        with_run_start(snapshots_df, amounts_struct(amount_columns(wide, keys)), keys)
        .groupBy(*keys, "start_date")
        .agg(
            F.max(DATE).alias("end_date"),
            count("*").alias("n_rows"),
            F.max(TOTAL).alias(TOTAL),
        )
        .where(col("n_rows") >= min_rows)
    )
