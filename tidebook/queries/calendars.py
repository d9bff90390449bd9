"""Calendar queries for expected, stored, pending and missing weeks."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.columns import DATE
from tidebook.operators import periods
from tidebook.queries.dataset import KEYS, PORTFOLIO, TODAY, YEAR_START, table
from tidebook.sources.fetch import with_urls


def weekly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's reporting dates, numbered from 1."""
    return periods.weekly_calendar(table(spark, data_dir, "portfolios"), TODAY, KEYS)


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests and URLs for a year-to-date backfill."""
    portfolios = table(spark, data_dir, "portfolios")
    return with_urls(periods.build_active_requests(portfolios, YEAR_START, TODAY, KEYS))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored portfolio's latest date, from which the next incremental update resumes."""
    return periods.get_high_water_mark(table(spark, data_dir, "holdings_wide"), KEYS)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored date range for every listed portfolio, including those with no data."""
    bounds = periods.date_bounds(table(spark, data_dir, "holdings_wide"), KEYS)
    portfolio_ids = table(spark, data_dir, "portfolios").select(PORTFOLIO)
    return portfolio_ids.join(bounds, PORTFOLIO, "left").fillna({"n_dates": 0})


def pending_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Wednesdays still to be fetched after each portfolio's high-water mark."""
    portfolios = table(spark, data_dir, "portfolios")
    return periods.find_pending_weeks(
        table(spark, data_dir, "holdings_wide"), TODAY, KEYS, portfolios
    )


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected weeks with no row, distinguishing holidays and moved reports from true gaps."""
    portfolios = table(spark, data_dir, "portfolios")
    missing_df = periods.find_missing_weeks(
        table(spark, data_dir, "holdings_wide"), KEYS, portfolios
    )
    flagged_df = periods.flag_holidays(
        missing_df, table(spark, data_dir, "market_holidays")
    )
    return flagged_df.select(*KEYS, DATE, "is_holiday", "is_moved", "previous_date")
