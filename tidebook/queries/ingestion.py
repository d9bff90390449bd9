"""Queries that run the ingestion jobs against the logged responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidebook.columns import LINE_ID, ORIGIN, REQUESTED_DATE, RESPONSE_ID
from tidebook.plans import ingest, migration, weekly
from tidebook.queries.dataset import (
    AMOUNTS,
    KEYS,
    TODAY,
    YEAR_START,
    create_holdings_store,
    format_for_display,
    recorded_source,
    table,
)
from tidebook.session import new_scratch_path
from tidebook.sources.recorded import LatestRecordedSource
from tidebook.sources.store import ORIGIN_FETCHED, Store

# Maps column name variants sent by the source to the store's column names.
_RENAMES = {
    "notes_&_bonds": "notes_bonds",
    "m.b.s.": "mbs",
    "other__assets": "other_assets",
    "total_(usd)": "total",
}


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current year for every portfolio into a new store, skipping failed weeks."""
    return format_for_display(
        _backfill_current_year(
            spark, data_dir, new_scratch_path(spark, "store")
        ).snapshots()
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks skipped by the current-year backfill, with reasons from the audit log."""
    store = _backfill_current_year(spark, data_dir, new_scratch_path(spark, "store"))
    return ingest.get_unresolved_skips(store).select(*KEYS, REQUESTED_DATE, "reason")


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current year's missing weeks into the existing store and return its rows."""
    store = _backfill_current_year(
        spark, data_dir, create_holdings_store(spark, data_dir).folder
    )
    return format_for_display(store.wide.read().drop(LINE_ID))


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the weeks after each portfolio's latest date and return the updated store's rows."""
    folder = create_holdings_store(spark, data_dir).folder
    store = ingest.update(spark, folder, recorded_source(spark, data_dir), TODAY)
    return format_for_display(store.wide.read().drop(LINE_ID))


def refresh_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the store, rewrite all four exports and return the long Parquet export."""
    folder = create_holdings_store(spark, data_dir).folder
    exports = weekly.refresh_outputs(
        spark, folder, recorded_source(spark, data_dir), TODAY
    )
    return format_for_display(exports["long_parquet"].read())


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline and return each portfolio's validation status and latest metrics."""
    folder = create_holdings_store(spark, data_dir).folder
    summary_df = weekly.run_weekly_pipeline(
        spark, folder, recorded_source(spark, data_dir), TODAY
    )
    return format_for_display(summary_df.withColumnRenamed("n_fetched", "n_added"))


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the current year, reload it from the latest responses and return the changes."""
    folder = create_holdings_store(spark, data_dir).folder
    source = LatestRecordedSource(table(spark, data_dir, "fetch_responses"))
    portfolios_df = table(spark, data_dir, "portfolios").select(*KEYS)
    changes_df = ingest.rebuild(
        spark, folder, source, YEAR_START, TODAY, portfolios_df, accept_losses=True
    )
    return format_for_display(changes_df)


def gap_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch the store's missing weeks with retries and report whether each gap was filled."""
    folder = create_holdings_store(spark, data_dir).folder
    return format_for_display(
        ingest.refetch_gaps(spark, folder, recorded_source(spark, data_dir))
    )


def migrate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``floaters`` column to the store and load the weeks rejected for schema drift."""
    folder = create_holdings_store(spark, data_dir).folder
    responses_df = table(spark, data_dir, "fetch_responses")
    migrated_df = migration.migrate_schema(
        spark, folder, responses_df, ["floaters"], _RENAMES
    ).wide.read()
    response_id = when(col(ORIGIN) == ORIGIN_FETCHED, col(LINE_ID))
    return format_for_display(
        migrated_df.withColumn(RESPONSE_ID, response_id).drop(ORIGIN, LINE_ID)
    )


def _backfill_current_year(spark: SparkSession, data_dir: str, folder: str) -> Store:
    portfolios_df = table(spark, data_dir, "portfolios").select(*KEYS)
    source = recorded_source(spark, data_dir)
    return ingest.backfill(
        spark, folder, source, YEAR_START, TODAY, portfolios_df, AMOUNTS
    )
