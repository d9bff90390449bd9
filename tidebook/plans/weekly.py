"""The weekly pipeline and its downstream stages: exports, validation and chart data.

Every stage after the update is rebuilt from the store alone, so the pipeline can be restarted after
any stage.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from tidebook.columns import DATE, ORIGIN, TOTAL, Keys, amount_columns
from tidebook.operators.charts import build_chart_annotations, build_chart_points
from tidebook.operators.findings import compute_verdicts
from tidebook.operators.joins import join_null_safe
from tidebook.operators.shape import prepare_chart_series, load_leniently
from tidebook.operators.trends import change_since_baseline, with_trend
from tidebook.plans.exports import export_store
from tidebook.plans.ingest import update
from tidebook.plans.validation import validate_long, validate_wide
from tidebook.session import estimate_partition_count, run_concurrently
from tidebook.settings import (
    DEFAULT_CHART_SETTINGS,
    DEFAULT_RETRY_POLICY,
    DEFAULT_TOLERANCE,
    ChartSettings,
    RetryPolicy,
    Tolerance,
)
from tidebook.sources.fetch import SnapshotSource
from tidebook.sources.inputs import Input, read_with_arrival_order
from tidebook.sources.layout import Layout
from tidebook.sources.store import ORIGIN_FETCHED, Store
from tidebook.sources.table import Table

_CHART_LAYOUT = Layout(partitions={"chart": "report"})
_METRIC_COLUMNS = (TOTAL, "weekly_change", "rolling_change", "cumulative_change")

# Each amount expands to two labelled points, which a task buffers while sorting by chart.
_POINT_EXPANSION_FACTOR = 4


class ChartTables(NamedTuple):
    """Chart output tables: points partitioned by chart, and one annotation row per plotted line."""

    points: Table
    annotations: Table


def write_charts(
    spark: SparkSession,
    wide: Input,
    folder: str,
    keys: Keys = (),
    settings: ChartSettings = DEFAULT_CHART_SETTINGS,
) -> ChartTables:
    """Overwrite the five chart datasets and their annotations from one lenient load of wide rows."""
    wide_df = read_with_arrival_order(spark, wide, keys)
    series = _repartition_by_series(prepare_chart_series(wide_df, keys), wide_df, keys)
    return _replace_charts(series, folder, keys, settings)


def refresh_outputs(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    run_date: date,
    portfolios: DataFrame | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> dict[str, Table]:
    """Update the store, then rewrite its four exports, even if no new weeks were loaded."""
    update(spark, folder, source, run_date, portfolios, policy)
    return export_store(spark, folder)


def run_weekly_pipeline(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    run_date: date,
    portfolios: DataFrame | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    settings: ChartSettings = DEFAULT_CHART_SETTINGS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Update and export the store, validate the exports, and write chart data.

    Returns each series' latest state, which is also written to ``summary``. The validation verdict
    is informational and does not fail the pipeline.
    """
    exports = refresh_outputs(spark, folder, source, run_date, portfolios, policy)
    store = Store.open(spark, folder)
    keys, wide_df = store.keys, store.wide.read()
    series = _repartition_by_series(load_leniently(wide_df, keys), wide_df, keys)

    def validate_exports() -> DataFrame:
        wide_findings = validate_wide(
            spark, exports["wide_csv"].path, f"{folder}/checks", keys, tolerance
        )
        long_findings = validate_long(
            spark, exports["long_csv"].path, f"{folder}/checks", keys
        )
        return wide_findings.unionByName(long_findings, allowMissingColumns=True)

    findings, _ = run_concurrently(
        spark,
        validate_exports,
        lambda: _replace_charts(series, f"{folder}/charts", keys, settings),
    )
    latest_df = join_null_safe(
        _get_latest_metrics(series, keys, settings),
        compute_verdicts(findings, keys),
        keys,
    )
    summary = latest_df.select(
        *keys, "n_rows", "n_fetched", "last_date", "verdict", *_METRIC_COLUMNS
    )
    return Table(spark, f"{folder}/summary").replace(summary).read()


def _repartition_by_series(
    series: DataFrame, source: DataFrame, keys: Keys
) -> DataFrame:
    """Repartition by series key, sizing partitions from ``source`` so chart points fit in memory."""
    return (
        series.repartition(
            estimate_partition_count(source, _POINT_EXPANSION_FACTOR), *keys
        )
        if keys
        else series
    )


def _replace_charts(
    series: DataFrame, folder: str, keys: Keys, settings: ChartSettings
) -> ChartTables:
    spark = series.sparkSession
    points_table = Table(spark, f"{folder}/points", _CHART_LAYOUT)
    points_table.replace(build_chart_points(series, keys, settings))
    annotations = build_chart_annotations(
        points_table.read(), amount_columns(series, keys), keys, settings
    )
    return ChartTables(
        points_table, Table(spark, f"{folder}/annotations").replace(annotations)
    )


def _get_latest_metrics(
    series: DataFrame, keys: Keys, settings: ChartSettings
) -> DataFrame:
    trend = with_trend(series, keys, settings.window)
    return (
        trend.withColumn(
            "cumulative_change", change_since_baseline(keys, settings.anchor)
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(col(ORIGIN) == ORIGIN_FETCHED).alias("n_fetched"),
            F.max(DATE).alias("last_date"),
            *(max_by(name, DATE).alias(name) for name in _METRIC_COLUMNS),
        )
    )
