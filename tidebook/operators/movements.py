"""Time series change analysis: period summaries, trend runs, outliers and largest changes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from tidebook.columns import AMOUNT, CATEGORY, DATE, TOTAL, YEAR, Keys, amount_columns
from tidebook.functions.dates import week_start
from tidebook.functions.names import is_total
from tidebook.operators.dedupe import deduplicate_entries
from tidebook.operators.periods import with_run_start
from tidebook.operators.shape import unpivot_amounts
from tidebook.operators.trends import rolling_sum_and_count, weekly_change
from tidebook.session import estimate_partition_count
from tidebook.settings import DEFAULT_CHART_SETTINGS

GRAINS = ("month", "quarter", "year")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_CHANGE = "weekly_change"


def period_end_summary(
    series: DataFrame, keys: Keys = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the closing, min, max and mean total and the change in close per calendar period."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(DATE, grain).alias("period_start"))
        for grain in grains
    ]
    # Repartition by series so the aggregation and the following window share one shuffle.
    partitioned_df = series.repartition(*keys) if keys else series
    summary_df = (
        partitioned_df.select(*keys, DATE, TOTAL, inline(array(*periods)))
        .groupBy(*keys, "grain", "period_start")
        .agg(
            count("*").alias("n_rows"),
            F.max(DATE).alias("close_date"),
            max_by(TOTAL, DATE).alias("close_total"),
            F.min(TOTAL).alias("min_total"),
            F.max(TOTAL).alias("max_total"),
            (F.sum(TOTAL).cast("double") / count("*")).alias("mean_total"),
        )
    )
    previous_close = lag("close_total").over(
        Window.partitionBy(*keys, "grain").orderBy("period_start")
    )
    return summary_df.withColumn("net_change", col("close_total") - previous_close)


def outlier_weeks(series: DataFrame, keys: Keys = (), threshold: int = 5) -> DataFrame:
    """Find changes more than ``threshold`` median absolute deviations from their series' median."""
    change = col(_CHANGE)
    changes_df = series.select(*keys, DATE, weekly_change(keys).alias(_CHANGE))
    median_df = _with_median(
        changes_df.where(change.isNotNull()), "median_change", change, keys
    )
    abs_deviation = F.abs(change - col("median_change"))
    deviation_df = _with_median(median_df, "median_deviation", abs_deviation, keys)
    return deviation_df.where(abs_deviation > col("median_deviation") * threshold)


def trend_runs(
    series: DataFrame, keys: Keys = (), window: int = DEFAULT_CHART_SETTINGS.window
) -> DataFrame:
    """Group consecutive rows into runs of positive, negative or zero rolling change."""
    rolling_change, _ = rolling_sum_and_count(keys, window)
    direction = (
        when(rolling_change > 0, "up")
        .when(rolling_change < 0, "down")
        .otherwise("flat")
    )
    changes_df = series.select(
        *keys, DATE, weekly_change(keys).alias(_CHANGE), direction.alias("direction")
    )
    return (
        with_run_start(
            changes_df.where(col(_CHANGE).isNotNull()), col("direction"), keys
        )
        .groupBy(*keys, "start_date", "direction")
        .agg(
            F.max(DATE).alias("end_date"),
            count("*").alias("n_rows"),
            F.sum(_CHANGE).alias("net_change"),
        )
        .select(*keys, "start_date", "end_date", "direction", "n_rows", "net_change")
    )


def largest_moves(long: DataFrame, keys: Keys = (), top: int = 10) -> DataFrame:
    """Return each week's largest component changes by magnitude across all series in a long table.

    Spark applies the per-week limit within each task before the final shuffle.
    """
    series_keys = (*keys, CATEGORY)
    entries_df = deduplicate_entries(long.where(~is_total(col(CATEGORY))), keys)
    non_null_df = entries_df.where(col(AMOUNT).isNotNull())
    changes_df = non_null_df.repartition(
        estimate_partition_count(long), *series_keys
    ).select(
        week_start(col(DATE)).alias("week_start"),
        *series_keys,
        DATE,
        weekly_change(series_keys, AMOUNT).alias(_CHANGE),
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.abs(_CHANGE).desc(), *series_keys, DATE
    )
    return (
        changes_df.where(col(_CHANGE) != 0)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top)
        .select("week_start", "rank", *series_keys, DATE, _CHANGE)
    )


def compute_change_quantiles(
    series: DataFrame,
    keys: Keys = (),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute approximate quantiles of weekly changes across series, per year and amount column.

    The quantiles come from mergeable sketches with a relative rank error of at most
    ``1 / accuracy``.
    """
    amount_cols = amount_columns(series, keys)
    changes_df = series.select(
        year(DATE).alias(YEAR),
        *(weekly_change(keys, name).cast("double").alias(name) for name in amount_cols),
    )
    quantile_values = percentile_approx(
        AMOUNT, [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated_df = (
        unpivot_amounts(changes_df, [YEAR], amount_cols)
        .where(col(AMOUNT).isNotNull())
        .groupBy(YEAR, CATEGORY)
        .agg(count("*").alias("n_changes"), quantile_values.alias("_values"))
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "_values"))
    return aggregated_df.select("*", quantiles.alias("percent", "value")).select(
        YEAR, CATEGORY, "percent", "n_changes", "value"
    )


def _with_median(
    df: DataFrame, output_col: str, value: Column, keys: Keys
) -> DataFrame:
    """Add each series' median using decimal arithmetic; Spark's ``median`` rounds to a double."""
    value_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The offset is 0 at the middle row for odd counts, and -1 and 1 at the middle rows for even.
    middle_offset = (
        2 * row_number().over(value_window) - count("*").over(full_window) - 1
    )
    middle_value = when(F.abs(middle_offset) <= 1, col("_value"))
    median = (
        F.min("_middle").over(full_window) + F.max("_middle").over(full_window)
    ) * Decimal("0.5")
    ranked_df = df.withColumn("_value", value).withColumn("_middle", middle_value)
    return ranked_df.withColumn(output_col, median).drop("_value", "_middle")
