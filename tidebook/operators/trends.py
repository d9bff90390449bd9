"""Week-over-week change, its rolling mean, and cumulative change from a baseline.

A *series* must have one row per key and date and no null amounts, as returned by
``shape.prepare_chart_series``. Weekly changes compare consecutive rows, so a change after a gap
spans several weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from tidebook.columns import AMOUNT, CATEGORY, DATE, TOTAL, Keys, column
from tidebook.functions.amounts import null_to_zero
from tidebook.functions.dates import weekly_dates
from tidebook.operators.dedupe import deduplicate_entries
from tidebook.operators.periods import (
    date_window,
    filter_since_anchor,
    cumulative_window,
    filter_trailing_years,
    full_series_window,
)
from tidebook.session import estimate_partition_count
from tidebook.settings import DEFAULT_CHART_SETTINGS, ChartSettings

# Per-series window and years overrides outside this range fall back to the defaults.
_SETTING_RANGE = (1, 1000)


def weekly_change(keys: Keys = (), value_col: str = TOTAL) -> Column:
    """Return the change from the previous row, or null for the first row."""
    return column(value_col) - lag(column(value_col)).over(date_window(keys))


def rolling_sum_and_count(
    keys: Keys = (), window: int = DEFAULT_CHART_SETTINGS.window, value_col: str = TOTAL
) -> tuple[Column, Column]:
    """Return the exact sum and count of the changes in the last ``window`` rows.

    Consecutive changes sum to the current value minus the starting value, so the cost does not
    depend on the window size.
    """
    value = column(value_col)
    start_value = coalesce(
        lag(value, window).over(date_window(keys)),
        first(value).over(cumulative_window(keys)),
    )
    return value - start_value, least(
        row_number().over(date_window(keys)) - 1, lit(window)
    )


def mean_from_sum(change_sum: Column, n_changes: Column) -> Column:
    """Compute the mean change from a sum and count, or null if the count is zero."""
    return try_divide(change_sum.cast("double"), n_changes)


def rolling_change(
    keys: Keys = (), window: int = DEFAULT_CHART_SETTINGS.window, value_col: str = TOTAL
) -> Column:
    """Return the mean change over the last ``window`` rows, or null for the first row."""
    return mean_from_sum(*rolling_sum_and_count(keys, window, value_col))


def change_from_first(keys: Keys = (), value_col: str = TOTAL) -> Column:
    """Return the change from the first value in the series."""
    return column(value_col) - first(column(value_col)).over(cumulative_window(keys))


def change_since_baseline(
    keys: Keys = (),
    anchor: Column | date = DEFAULT_CHART_SETTINGS.anchor,
    value_col: str = TOTAL,
) -> Column:
    """Return the change from the baseline, or null for rows before it.

    The baseline is the first row on or after ``anchor``, falling back to the series' first row.
    """
    value = column(value_col)
    baseline = first(when(col(DATE) >= anchor, value), ignorenulls=True).over(
        cumulative_window(keys)
    )
    ends_before_anchor = F.max(DATE).over(full_series_window(keys)) < anchor
    return when(ends_before_anchor, change_from_first(keys, value_col)).otherwise(
        value - baseline
    )


def with_trend(
    series: DataFrame,
    keys: Keys = (),
    window: int = DEFAULT_CHART_SETTINGS.window,
    value_col: str = TOTAL,
) -> DataFrame:
    """Add ``weekly_change`` and ``rolling_change``."""
    return series.withColumns(
        {
            "weekly_change": weekly_change(keys, value_col),
            "rolling_change": rolling_change(keys, window, value_col),
        }
    )


def weekly_trend(
    series: DataFrame, keys: Keys = (), window: int = DEFAULT_CHART_SETTINGS.window
) -> DataFrame:
    """Return the total, weekly change and rolling mean change over the full history."""
    return with_trend(series.select(*keys, DATE, TOTAL), keys, window)


def cumulative_change(
    series: DataFrame, keys: Keys = (), anchor: date = DEFAULT_CHART_SETTINGS.anchor
) -> DataFrame:
    """Return the change in total since the baseline. ``anchor_date`` is the actual baseline date."""
    return filter_since_anchor(series, keys, anchor).select(
        *keys,
        DATE,
        first(DATE).over(cumulative_window(keys)).alias("anchor_date"),
        change_from_first(keys).alias("cumulative_change"),
    )


def category_trend(
    long: DataFrame, keys: Keys = (), settings: ChartSettings = DEFAULT_CHART_SETTINGS
) -> DataFrame:
    """Compute weekly, rolling and cumulative change per category from a long-format delivery log."""
    series_keys = (*keys, CATEGORY)
    series = deduplicate_entries(long, keys).withColumn(
        AMOUNT, null_to_zero(col(AMOUNT))
    )
    return series.repartition(estimate_partition_count(long), *series_keys).select(
        *series_keys,
        DATE,
        AMOUNT,
        weekly_change(series_keys, AMOUNT).alias("weekly_change"),
        rolling_change(series_keys, settings.window, AMOUNT).alias("rolling_change"),
        change_since_baseline(series_keys, settings.anchor, AMOUNT).alias(
            "cumulative_change"
        ),
    )


def compute_configured_trend(
    series: DataFrame,
    portfolios: DataFrame,
    keys: Keys,
    defaults: ChartSettings = DEFAULT_CHART_SETTINGS,
) -> DataFrame:
    """Compute each series' recent trend using its ``anchor_date``, ``roll_weeks`` and ``zoom_years``."""
    overrides = portfolios.select(*keys, "anchor_date", "roll_weeks", "zoom_years")
    anchor = coalesce("anchor_date", lit(defaults.anchor))
    rows = series.join(overrides, list(keys), "left").select(
        *keys,
        DATE,
        TOTAL,
        weekly_change(keys).alias("weekly_change"),
        change_since_baseline(keys, anchor).alias("cumulative_change"),
        change_from_first(keys).alias("_from_first"),
        (row_number().over(date_window(keys)) - 1).alias("_n_changes"),
        _setting_or_default("roll_weeks", defaults.window).alias("_window"),
        _setting_or_default("zoom_years", defaults.years).alias("_years"),
    )
    # lag() requires a constant offset, so partition by row index modulo the window size to make
    # rows one window apart adjacent.
    lag_window = Window.partitionBy(*keys, col("_n_changes") % col("_window")).orderBy(
        DATE
    )
    rolling_sum = coalesce(col(TOTAL) - lag(TOTAL).over(lag_window), "_from_first")
    trend = rows.withColumn(
        "rolling_change", mean_from_sum(rolling_sum, least("_n_changes", "_window"))
    )
    return filter_trailing_years(trend, keys, col("_years")).select(
        *keys, DATE, TOTAL, "weekly_change", "rolling_change", "cumulative_change"
    )


def compute_combined_trend(
    series: DataFrame, keys: Keys, window: int = DEFAULT_CHART_SETTINGS.window
) -> DataFrame:
    """Compute the trend of all series summed per Wednesday, forward-filling gaps in each series.

    The final window is unpartitioned, but its input has only one row per week.
    """
    day_before_next = date_sub(lead(DATE).over(date_window(keys)), 1)
    validity_intervals = series.select(
        TOTAL,
        col(DATE).alias("_reported"),
        coalesce(day_before_next, date_add(DATE, 6)).alias("_valid_to"),
    )
    weekly_totals = (
        validity_intervals.withColumn(
            DATE, explode(weekly_dates(col("_reported"), col("_valid_to")))
        )
        .groupBy(DATE)
        .agg(
            count("*").alias("n_portfolios"),
            count_if(datediff(DATE, "_reported") >= 7).alias("n_carried"),
            F.sum(TOTAL).alias(TOTAL),
        )
    )
    return with_trend(weekly_totals, window=window)


def _setting_or_default(name: str, default: int) -> Column:
    return (
        when(col(name).between(*_SETTING_RANGE), col(name))
        .otherwise(default)
        .cast("int")
    )
