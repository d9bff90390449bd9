"""Piecewise linear segmentation of a series, to detect trend changes or downsample a chart.

Each series is collected into one array, which is safe because it has at most one row per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    inline,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from tidebook.columns import DATE, TOTAL, Keys
from tidebook.models.scans import segment_batch, downsample_batch
from tidebook.operators.trends import weekly_change


def find_trend_segments(
    series: DataFrame, keys: Keys = (), min_size: int = 13, min_gain_percent: int = 10
) -> DataFrame:
    """Find segments with a stable mean change, using only rows with a positive total.

    A segment is split at the point that minimizes its squared error, provided both sides have at
    least ``min_size`` changes and the error falls by more than ``min_gain_percent``.
    """
    segment_udf = pandas_udf(
        lambda changes: segment_batch(changes, min_size, min_gain_percent), "array<int>"
    )
    changes_df = (
        series.where(col(TOTAL) > 0)
        .withColumn("change", weekly_change(keys))
        .where(col("change").isNotNull())
    )
    rows = col("_rows")
    bounds = col("_bounds")
    segment = col("_segment")
    segments = transform(
        F.slice(bounds, 2, size(bounds)),
        lambda end, index: F.slice(rows, bounds[index] + 1, end - bounds[index]),
    )
    first = segment[0]
    last = element_at(segment, -1)
    net_change = last[TOTAL] - first[TOTAL] + first["change"]
    return (
        _collect_series_arrays(changes_df, keys, TOTAL, "change")
        .withColumn("_bounds", segment_udf(_to_cents(rows["change"])))
        .select(*keys, posexplode(segments).alias("_index", "_segment"))
        .select(
            *keys,
            (col("_index") + 1).alias("segment_no"),
            first[DATE].alias("start_date"),
            last[DATE].alias("end_date"),
            size(segment).cast("long").alias("n_changes"),
            (net_change.cast("double") / size(segment)).alias("mean_change"),
        )
    )


def downsample(series: DataFrame, keys: Keys = (), error_percent: int = 1) -> DataFrame:
    """Downsample each series, keeping the total within ``error_percent`` of the chart's height."""
    downsample_udf = pandas_udf(
        lambda days, totals: downsample_batch(days, totals, error_percent), "array<int>"
    )
    rows = col("_rows")
    vertices = downsample_udf(transform(rows[DATE], unix_date), _to_cents(rows[TOTAL]))
    return (
        _collect_series_arrays(series, keys, TOTAL)
        .withColumn("_corners", vertices)
        .select(*keys, inline(transform("_corners", lambda index: rows[index])))
    )


def _collect_series_arrays(
    series: DataFrame, keys: Keys, *value_columns: str
) -> DataFrame:
    rows = sort_array(collect_list(struct(DATE, *value_columns)))
    return series.groupBy(*keys).agg(rows.alias("_rows")).where(size("_rows") > 0)


def _to_cents(amounts: Column) -> Column:
    return transform(amounts, lambda amount: (amount * 100).cast("decimal(38,0)"))
