"""Table maintenance queries: merging, compacting and versioning stored rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number, when

from tidebook.columns import CATEGORY, DATE, LINE_ID, LOADED_AT, ORIGIN, TOTAL
from tidebook.operators import deliveries
from tidebook.operators.dedupe import keep_first
from tidebook.operators.hot_groups import with_position
from tidebook.operators.revisions import find_discarded_revisions
from tidebook.operators.rules import WARNING_RULES, prepare_wide_checks
from tidebook.operators.shape import coerce_wide
from tidebook.plans import loading, upkeep
from tidebook.queries.dataset import (
    KEYS,
    YEAR_START,
    create_holdings_store,
    format_for_display,
    table,
)
from tidebook.session import new_scratch_path
from tidebook.sources.store import ORIGIN_INCOMING, ORIGIN_REVISED
from tidebook.sources.table import Table


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate wide rows by portfolio and date, keeping the first and dropping later revisions."""
    wide_df = table(spark, data_dir, "holdings_wide").drop(LOADED_AT)
    return format_for_display(keep_first(wide_df, (*KEYS, DATE)))


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the wide table in place and number each portfolio's rows by date."""
    date_window = Window.partitionBy(*KEYS).orderBy(asc_nulls_last(DATE))
    position_col = row_number().over(date_window).cast("long")
    return format_for_display(
        _compact_and_read(spark, data_dir, "holdings_wide").withColumn(
            "position", position_col
        )
    )


def compact_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the long table in place and number each portfolio's rows by date and category."""
    compacted_df = _compact_and_read(spark, data_dir, "holdings_long")
    return format_for_display(with_position(compacted_df, KEYS, (DATE, CATEGORY)))


def merge_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new and late-arriving weeks into the store and return its wide table."""
    store_dir = create_holdings_store(spark, data_dir).folder
    store = loading.merge_incoming(
        spark, store_dir, table(spark, data_dir, "wide_incoming")
    )
    return format_for_display(store.wide.read().drop(LINE_ID))


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each week's latest incoming row and return all stored rows with their merge action."""
    store_dir = create_holdings_store(spark, data_dir).folder
    store = loading.upsert_revisions(
        spark, store_dir, table(spark, data_dir, "wide_incoming")
    )
    origin_col = col(ORIGIN)
    action_col = when(origin_col == ORIGIN_INCOMING, "inserted").when(
        origin_col == ORIGIN_REVISED, "updated"
    )
    upserted_df = store.wide.read().withColumn(
        "action", action_col.otherwise("unchanged")
    )
    return format_for_display(upserted_df.drop(ORIGIN, LINE_ID))


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw wide rows into a typed store and report whether each was loaded or quarantined."""
    wide_df = table(spark, data_dir, "wide_text")
    store_dir = new_scratch_path(spark, "store")
    store = loading.quarantine_load(spark, store_dir, wide_df, KEYS)
    common_cols = (LINE_ID, *KEYS, DATE, TOTAL)
    checks = prepare_wide_checks(store.wide.read(), KEYS)
    loaded_df = checks.rows.select(
        *common_cols,
        lit("loaded").alias("outcome"),
        checks.breaks(*WARNING_RULES).alias("has_warning")
    )
    quarantined_df = (
        store.audit(loading.QUARANTINE)
        .read()
        .select(*common_cols, col("reason").alias("outcome"))
    )
    typed_quarantined_df = coerce_wide(quarantined_df, (*KEYS, "outcome"))
    return format_for_display(
        loaded_df.unionByName(typed_quarantined_df, allowMissingColumns=True)
    )


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions discarded by keep-first deduplication."""
    return format_for_display(
        find_discarded_revisions(table(spark, data_dir, "holdings_wide"), KEYS)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each weekly snapshot."""
    wide_df = table(spark, data_dir, "holdings_wide")
    history_path = new_scratch_path(spark, "versions")
    return format_for_display(
        upkeep.write_version_history(spark, wide_df, history_path, KEYS).read()
    )


def figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each weekly snapshot as of the start of the year."""
    wide_df = table(spark, data_dir, "holdings_wide")
    return format_for_display(deliveries.get_snapshots_as_of(wide_df, YEAR_START, KEYS))


def incremental_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a trend table, refresh it with incoming weeks and return the inserted or updated rows."""
    trend_path = new_scratch_path(spark, "trend")
    upkeep.write_trend(spark, table(spark, data_dir, "holdings_wide"), trend_path, KEYS)
    updates_df = upkeep.refresh_trend(
        spark, table(spark, data_dir, "wide_incoming"), trend_path, KEYS
    )
    return format_for_display(
        updates_df, *KEYS, DATE, TOTAL, "weekly_change", "rolling_change", "action"
    )


def _compact_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scratch_table = Table(spark, new_scratch_path(spark, name))
    scratch_table.append(table(spark, data_dir, name))
    return (
        upkeep.compact(spark, scratch_table.path, (*KEYS, DATE, CATEGORY))
        .read()
        .drop(LOADED_AT)
    )
