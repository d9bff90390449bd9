"""Streaming jobs that use a dataset table as their landing zone and stop once it is processed."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.columns import (
    AMOUNT,
    AMOUNT_TYPE,
    CATEGORY,
    DATE,
    LINE_ID,
    ORIGIN,
    RESPONSE_ID,
    TOTAL,
)
from tidebook.queries.dataset import (
    AMOUNTS,
    KEYS,
    create_holdings_store,
    format_for_display,
)
from tidebook.session import new_scratch_path
from tidebook.sources.store import Store
from tidebook.sources.table import Table
from tidebook.streaming import ingest, monitors, views
from tidebook.streaming.landing import LandingZone

_LINE = "line_id bigint, portfolio_id bigint"
_WIDE = ", ".join(
    [_LINE, "as_of_date date", *(f"{name} {AMOUNT_TYPE}" for name in AMOUNTS)]
)

LANDING_SCHEMAS = {
    "fetch_responses": (
        "response_id bigint, portfolio_id bigint, requested_date date,"
        " received_at timestamp_ntz, http_status int, body string"
    ),
    "holdings_wide": _WIDE,
    "wide_incoming": _WIDE,
    "holdings_long": f"{_LINE}, as_of_date date, category string, amount {AMOUNT_TYPE}",
    "wide_text": ", ".join([_LINE, *(f"{name} string" for name in (DATE, *AMOUNTS))]),
}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into an empty store and return its wide table."""
    store_dir = new_scratch_path(spark, "store")
    landing_zone = _build_landing_zone(data_dir, "fetch_responses")
    ingest.ingest_responses(
        spark, landing_zone, store_dir, AMOUNTS, KEYS
    ).awaitTermination()
    wide_df = Store.open(spark, store_dir).wide.read()
    return format_for_display(
        wide_df.drop(ORIGIN).withColumnRenamed(LINE_ID, RESPONSE_ID)
    )


def stream_refresh_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming rows into the existing store and return its long table."""
    store = create_holdings_store(spark, data_dir)
    ingest.ingest_rows(
        spark, _build_landing_zone(data_dir, "wide_incoming"), store.folder
    ).awaitTermination()
    return format_for_display(store.long.read(), *KEYS, DATE, CATEGORY, AMOUNT, ORIGIN)


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide rows into the weekly trend view and return its final state."""
    output_dir = new_scratch_path(spark, "trend")
    landing_zone = _build_landing_zone(data_dir, "holdings_wide")
    views.maintain_trend_view(spark, landing_zone, output_dir, KEYS).awaitTermination()
    trend_df = Table(spark, f"{output_dir}/trend").read()
    return format_for_display(
        trend_df, *KEYS, DATE, TOTAL, "weekly_change", "rolling_change"
    )


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest amount per portfolio and category; late-arriving rows never overwrite it."""
    output_dir = new_scratch_path(spark, "latest")
    landing_zone = _build_landing_zone(data_dir, "holdings_long")
    views.maintain_latest_view(spark, landing_zone, output_dir, KEYS).awaitTermination()
    latest_df = Table(spark, f"{output_dir}/latest").read()
    return format_for_display(
        latest_df, *KEYS, CATEGORY, DATE, AMOUNT, "n_rows", "n_late"
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw wide table and return running failure and warning counts per portfolio."""
    output_dir = new_scratch_path(spark, "quality")
    landing_zone = _build_landing_zone(data_dir, "wide_text")
    monitors.monitor_quality(spark, landing_zone, output_dir, KEYS).awaitTermination()
    return format_for_display(Table(spark, f"{output_dir}/rule_counts").read())


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the source's responses, timeouts, HTTP errors and unusable payloads."""
    output_dir = new_scratch_path(spark, "health")
    landing_zone = _build_landing_zone(data_dir, "fetch_responses")
    monitors.monitor_source(spark, landing_zone, output_dir, AMOUNTS).awaitTermination()
    return Table(spark, f"{output_dir}/daily_health").read()


def _build_landing_zone(data_dir: str, table_name: str) -> LandingZone:
    # Use a glob so the path can be either a single file or a directory.
    return LandingZone(
        f"{data_dir}/{{{table_name}.parquet}}", LANDING_SCHEMAS[table_name]
    )
