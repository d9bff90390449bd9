"""Time series trend queries for totals and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.columns import DATE, TOTAL
from tidebook.operators import movements, trends
from tidebook.operators.shape import roll_up_weekly
from tidebook.queries.dataset import KEYS, load_holdings, format_for_display, table

ORDER_PRIORITIES = {
    "urgent": "1-URGENT",
    "high": "2-HIGH",
    "medium": "3-MEDIUM",
    "not_specified": "4-NOT SPECIFIED",
    "low": "5-LOW",
}


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's total, weekly change and four-week rolling mean of that change."""
    return format_for_display(trends.weekly_trend(load_holdings(spark, data_dir), KEYS))


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each portfolio's total since its previous snapshot."""
    change_col = trends.weekly_change(KEYS).alias("weekly_change")
    return format_for_display(
        load_holdings(spark, data_dir).select(*KEYS, DATE, change_col)
    )


def rolling_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of the last four changes in each portfolio's total."""
    rolling_mean_col = trends.rolling_change(KEYS).alias("rolling_change")
    return load_holdings(spark, data_dir).select(*KEYS, DATE, rolling_mean_col)


def change_from_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each portfolio's total since its first snapshot."""
    change_col = trends.change_from_first(KEYS).alias("change_from_first")
    return format_for_display(
        load_holdings(spark, data_dir).select(*KEYS, DATE, TOTAL, change_col)
    )


def cumulative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's change in total since its first snapshot on or after the anchor date."""
    return format_for_display(
        trends.cumulative_change(load_holdings(spark, data_dir), KEYS)
    )


def configured_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's trend using its own anchor date, rolling window and lookback years."""
    portfolios_df = table(spark, data_dir, "portfolios")
    return format_for_display(
        trends.compute_configured_trend(
            load_holdings(spark, data_dir), portfolios_df, KEYS
        )
    )


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly, rolling and cumulative change per portfolio and category."""
    return format_for_display(
        trends.category_trend(table(spark, data_dir, "holdings_long"), KEYS)
    )


def combined_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all portfolios into one weekly series, forward-filling gaps so they don't look like sales."""
    return format_for_display(
        trends.compute_combined_trend(load_holdings(spark, data_dir), KEYS)
    )


def orders_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order values by week and priority and compute the trend of their total."""
    priority_col = col("o_orderpriority")
    component_conditions = {
        name: priority_col == code for name, code in ORDER_PRIORITIES.items()
    }
    orders_df = table(spark, data_dir, "orders")
    weekly_df = roll_up_weekly(
        orders_df, "o_orderdate", "o_totalprice", component_conditions
    )
    return format_for_display(trends.with_trend(weekly_df))


def period_end_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, quarterly and yearly closing totals and net changes."""
    return format_for_display(
        movements.period_end_summary(load_holdings(spark, data_dir), KEYS)
    )


def outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks whose change is an outlier for their portfolio."""
    return format_for_display(
        movements.outlier_weeks(load_holdings(spark, data_dir), KEYS)
    )


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's periods of sustained growth or decline."""
    return format_for_display(
        movements.trend_runs(load_holdings(spark, data_dir), KEYS)
    )


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten changes by magnitude across all portfolios and categories."""
    return format_for_display(
        movements.largest_moves(table(spark, data_dir, "holdings_long"), KEYS)
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly change size per year and category, for setting alert thresholds."""
    return movements.compute_change_quantiles(load_holdings(spark, data_dir), KEYS)
