"""Queries that fit statistical models to the wide holdings."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.models import anomalies, clusters, forecast, segments
from tidebook.operators.dedupe import deduplicate_snapshots
from tidebook.queries.dataset import (
    KEYS,
    YEAR_START,
    load_holdings,
    format_for_display,
    table,
)


def trend_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each portfolio's history at trend change points to find candidate anchor dates."""
    return segments.find_trend_segments(load_holdings(spark, data_dir), KEYS)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each portfolio's totals, keeping the error within 1% of the chart height."""
    return format_for_display(segments.downsample(load_holdings(spark, data_dir), KEYS))


def composition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the portfolios into five clusters by their latest holdings composition."""
    return clusters.cluster_compositions(load_holdings(spark, data_dir), KEYS)


def change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the current year's totals one step ahead with a model trained on prior years."""
    return format_for_display(
        forecast.forecast_totals(load_holdings(spark, data_dir), YEAR_START, KEYS)
    )


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each portfolio's components and total one year ahead from five-year linear trends."""
    snapshots_df = deduplicate_snapshots(table(spark, data_dir, "holdings_wide"), KEYS)
    return forecast.project_trends(snapshots_df, KEYS)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's anomaly score from its change, composition and reconciliation gap."""
    return anomalies.score_snapshots(load_holdings(spark, data_dir), KEYS)
