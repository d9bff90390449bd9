"""Queries that return chart-ready datasets."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.columns import DATE, TOTAL
from tidebook.operators import charts, composition, periods
from tidebook.plans.weekly import write_charts
from tidebook.queries.dataset import KEYS, load_holdings, format_for_display, table
from tidebook.session import new_scratch_path


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for all five dashboard charts from the unvalidated wide text."""
    wide_df = table(spark, data_dir, "wide_text")
    return write_charts(
        spark, wide_df, new_scratch_path(spark, "charts"), KEYS
    ).points.read()


def chart_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display order, label, date range and marker for each dashboard chart line."""
    wide_df = table(spark, data_dir, "wide_text")
    return write_charts(
        spark, wide_df, new_scratch_path(spark, "charts"), KEYS
    ).annotations.read()


def composition_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component amounts and legend labels for each portfolio's last five years."""
    return format_for_display(
        composition.composition_levels(load_holdings(spark, data_dir), KEYS)
    )


def composition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's share of the reported total for each portfolio's last five years."""
    return composition.composition_shares(load_holdings(spark, data_dir), KEYS)


def stacked_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's lower and upper bounds in the stacked level and share charts."""
    return format_for_display(
        composition.stacked_bands(load_holdings(spark, data_dir), KEYS)
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-year composition of portfolios with too many categories for a wide table."""
    return format_for_display(
        composition.compute_category_shares(
            table(spark, data_dir, "holdings_long"), KEYS
        )
    )


def change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's contribution to the portfolio's change since the anchor date."""
    return format_for_display(
        composition.compute_change_attribution(load_holdings(spark, data_dir), KEYS)
    )


def total_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's totals for the five years ending at its latest snapshot."""
    return format_for_display(
        periods.filter_trailing_years(load_holdings(spark, data_dir), KEYS),
        *KEYS,
        DATE,
        TOTAL
    )


def trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full snapshots for each portfolio's last five years."""
    return format_for_display(
        periods.filter_trailing_years(load_holdings(spark, data_dir), KEYS)
    )


def since_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's snapshots on or after the anchor date, or all if it closed earlier."""
    return format_for_display(
        periods.filter_since_anchor(load_holdings(spark, data_dir), KEYS)
    )


def range_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's totals for the six-month, one-year, two-year and full date ranges."""
    presets_df = periods.explode_range_presets(load_holdings(spark, data_dir), KEYS)
    return format_for_display(presets_df, *KEYS, "preset", DATE, "range_start", TOTAL)


def anchor_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers that fall within the date ranges of each portfolio's charts."""
    markers = table(spark, data_dir, "chart_markers")
    return charts.get_visible_markers(
        table(spark, data_dir, "holdings_wide"), markers, KEYS
    )


def marker_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each portfolio's total in the quarters before and after each marker."""
    markers = table(spark, data_dir, "chart_markers")
    return format_for_display(
        charts.marker_impact(load_holdings(spark, data_dir), markers, KEYS)
    )
