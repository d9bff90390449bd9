"""Jobs that load delivered batches into the store.

All jobs are idempotent, match columns by name, and reject a batch with extra or missing columns
before writing anything. Rows without a valid date are written to ``audit/undated_rows``, or to the
quarantine table if the job uses one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tidebook.columns import (
    METADATA_COLUMNS,
    DATE,
    LINE_ID,
    Keys,
    amount_columns,
    column,
    require_same_columns,
)
from tidebook.operators.dedupe import (
    drop_null_dates,
    deduplicate_snapshots,
    keep_first_range_partitioned,
    keep_last,
)
from tidebook.operators.revisions import amounts_struct
from tidebook.operators.rules import (
    DATES,
    FAILURE_RULES,
    NEGATIVE_TOTAL,
    NUMERIC,
    prepare_wide_checks,
)
from tidebook.operators.shape import coerce_wide, typed_date
from tidebook.session import materialize, run_concurrently
from tidebook.sources.inputs import Input, read_with_arrival_order
from tidebook.sources.layout import Layout
from tidebook.sources.store import ORIGIN_STORED, ORIGIN_INCOMING, ORIGIN_REVISED, Store

UNDATED_ROWS = "undated_rows"
QUARANTINE = "quarantine"

_QUARANTINE_REASONS = {
    DATES: "bad_date",
    NUMERIC: "not_numeric",
    NEGATIVE_TOTAL: NEGATIVE_TOTAL,
}


def import_history(
    spark: SparkSession, folder: str, history: Input, keys: Keys = ()
) -> Store:
    """Create or extend a store from a wide table, keeping the first row per series and valid date."""
    store = Store(spark, folder, keys)
    _load_batch(store, history, lambda df: _add_first_rows(store, df, ORIGIN_STORED))
    return store


def merge_incoming(spark: SparkSession, folder: str, incoming: Input) -> Store:
    """Insert missing weeks, including late-arriving ones. Existing rows are never modified."""
    store = Store.open(spark, folder)
    _load_batch(store, incoming, lambda df: _add_first_rows(store, df, ORIGIN_INCOMING))
    return store


def upsert_revisions(spark: SparkSession, folder: str, incoming: Input) -> Store:
    """Upsert the latest delivered row for each series and week.

    Only partitions containing new or changed rows are rewritten.
    """
    store = Store.open(spark, folder)
    _load_batch(store, incoming, lambda df: _upsert_last_rows(store, df))
    return store


def quarantine_load(
    spark: SparkSession, folder: str, unchecked: Input, keys: Keys = ()
) -> Store:
    """Load valid rows and quarantine the rest, so one bad row does not fail a whole series.

    Rows that violate a failure rule are written to ``audit/quarantine`` with their raw values and a
    ``reason``. A row whose date was already loaded from another line is a ``'duplicate'``.
    """
    store = Store(spark, folder, keys)
    raw_df = _validate_batch_schema(
        store, read_with_arrival_order(spark, unchecked, keys)
    )
    checks = prepare_wide_checks(raw_df, keys)
    amount_cols = amount_columns(raw_df, keys)
    valid_df = checks.rows.where(~checks.breaks(*FAILURE_RULES))
    loaded_df = materialize(
        store.as_rows(
            deduplicate_snapshots(valid_df, keys), amount_cols, ORIGIN_INCOMING
        )
    )
    is_new_store = not store.wide.exists()
    store.add(store.wide.absent(loaded_df))
    if not is_new_store:
        # A line counts as loaded only if the store has an exact match, from this or an earlier run.
        loaded_df = loaded_df.join(
            store.wide.matching(loaded_df), loaded_df.columns, "left_semi"
        )

    rejected_df = raw_df.join(loaded_df, [LINE_ID, *keys], "left_anti").withColumn(
        "_text", struct("*")
    )
    rejected_checks = prepare_wide_checks(rejected_df, (*keys, "_text"))
    reason = coalesce(
        rejected_checks.first_broken(_QUARANTINE_REASONS), lit("duplicate")
    )
    _write_audit_rows(
        store,
        QUARANTINE,
        rejected_checks.rows.select("_text.*", reason.alias("reason")),
    )
    return store


def _validate_batch_schema(store: Store, batch_df: DataFrame) -> DataFrame:
    if store.wide.exists():
        require_same_columns(amount_columns(batch_df, store.keys), store.amounts())
    return batch_df


def _load_batch(
    store: Store, source: Input, write_fn: Callable[[DataFrame], None]
) -> None:
    """Pass typed rows with valid dates to ``write_fn`` while writing the rest to the audit table."""
    batch_df = _validate_batch_schema(
        store, read_with_arrival_order(store.spark, source, store.keys)
    )
    dated_df = drop_null_dates(coerce_wide(batch_df, store.keys))
    undated_df = batch_df.where(typed_date(batch_df, DATE).isNull())
    run_concurrently(
        store.spark,
        lambda: write_fn(dated_df),
        lambda: _write_audit_rows(store, UNDATED_ROWS, undated_df),
    )


def _add_first_rows(store: Store, df: DataFrame, origin: str) -> None:
    amount_cols = amount_columns(df, store.keys)
    if store.wide.exists():
        deduped_df = store.as_rows(
            deduplicate_snapshots(df, store.keys), amount_cols, origin
        )
        store.add(store.wide.absent(materialize(deduped_df)))
    else:
        layout = store.wide.layout
        deduped_df = keep_first_range_partitioned(df, layout.key, layout.partitions)
        store.replace(store.as_rows(deduped_df, amount_cols, origin), in_ranges=True)


def _upsert_last_rows(store: Store, df: DataFrame) -> None:
    key_cols = [*store.keys, DATE]
    amount_cols = store.amounts()
    latest_df = materialize(keep_last(df, key_cols))
    existing_df = store.wide.matching(latest_df).select(
        *key_cols, amounts_struct(amount_cols).alias("_stored")
    )
    changed_df = latest_df.join(existing_df, key_cols, "left").where(
        ~amounts_struct(amount_cols).eqNullSafe(col("_stored"))
    )
    origin = when(col("_stored").isNull(), ORIGIN_INCOMING).otherwise(ORIGIN_REVISED)
    store.upsert(materialize(store.as_rows(changed_df, amount_cols, origin)))


def _write_audit_rows(store: Store, table_name: str, df: DataFrame) -> None:
    """Write audit values as strings. Line IDs repeat across batches, so the whole row is the key."""
    value_cols = df.drop(*store.keys, *METADATA_COLUMNS).columns
    string_cols = [column(name).cast("string") for name in value_cols]
    audit_df = df.select(*store.keys, LINE_ID, *string_cols).distinct()
    store.audit(table_name, Layout(audit_df.columns)).add_new(audit_df)
