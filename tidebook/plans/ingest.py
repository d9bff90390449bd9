"""Jobs that ingest snapshots from a source into the store.

Each job derives what is missing from the stored rows alone and updates the store in one atomic
write, so an interrupted run is safe to rerun. Weeks with fetch failures or schema drift are
recorded in ``audit/skipped_weeks`` before any other write, and the remaining weeks still load.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_remove, col, desc, when

from tidebook.columns import DATE, REQUESTED_DATE, RESPONSE_ID, TOTAL
from tidebook.errors import EmptyStoreError, SchemaError, SourceOutageError
from tidebook.operators.dedupe import keep_first
from tidebook.operators.payloads import (
    header_names,
    payload_rows,
    assign_request_date,
    assign_request_date_if_missing,
)
from tidebook.operators.periods import (
    find_missing_weeks,
    find_pending_weeks,
    build_weekly_requests,
)
from tidebook.operators.revisions import compare_snapshots
from tidebook.session import materialize, run_concurrently, repartition_for_fanout
from tidebook.settings import DEFAULT_RETRY_POLICY, RetryPolicy
from tidebook.sources.fetch import SnapshotSource
from tidebook.sources.layout import Layout, partition_by_year
from tidebook.sources.store import ORIGIN_FETCHED, Store
from tidebook.sources.table import Table

SKIPPED_WEEKS = "skipped_weeks"
REBUILD_CHANGES = "rebuild_changes"


def backfill(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    start_date: date,
    end_date: date,
    series: DataFrame | None = None,
    amount_cols: Sequence[str] | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> Store:
    """Load the missing Wednesdays in the date range, creating the store if needed.

    ``series`` holds the key columns of the series to load; if omitted, a single series is assumed.
    A new store uses ``amount_cols``, inferred by default from the source's most common header. The
    first row of each payload is stored under the requested date. Existing rows are never modified.
    """
    store = Store(spark, folder, () if series is None else series.columns)
    requests = _build_requests(store, series, start_date, end_date)
    is_resuming = store.has_rows()
    if is_resuming:
        amount_cols = store.amounts()
        existing_df = store.between(start_date, end_date).withColumnRenamed(
            DATE, REQUESTED_DATE
        )
        requests = requests.join(existing_df, requests.columns, "left_anti")
    payloads = source.fetch(requests, policy)
    if amount_cols is None:
        amount_cols = _infer_amount_columns(payloads)
    if TOTAL not in amount_cols:
        raise SchemaError(
            f"a store needs a {TOTAL!r} column, but would get {list(amount_cols)}"
        )
    write_fn = store.add if is_resuming else store.replace
    write_fn(
        _get_accepted_rows(
            store, _first_row_per_request(store, payloads, amount_cols), amount_cols
        )
    )
    return store


def update(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    run_date: date,
    portfolios: DataFrame | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> Store:
    """Incrementally load the Wednesdays after each series' high-water mark, up to the run date.

    Rows keep their reported date. On duplicate keys, an existing row takes precedence, followed by
    the earliest request and payload row. If ``portfolios`` is given, a series is not requested past
    its ``end_date``.
    """
    store = Store.open(spark, folder)
    if not store.has_rows():
        raise EmptyStoreError(
            f"the store at {folder} has no row to continue from; backfill first"
        )
    amount_cols = store.amounts()
    pending_df = find_pending_weeks(store.wide.read(), run_date, store.keys, portfolios)
    requests = materialize(pending_df.select(*store.keys, REQUESTED_DATE))
    if requests.isEmpty():
        return store

    df = payload_rows(
        source.fetch(requests, policy), amount_cols, [*requests.columns, RESPONSE_ID]
    )
    df = _record_skips(store, assign_request_date_if_missing(df)).where(
        col("reason").isNull()
    )
    deduped_df = keep_first(
        store.wide.absent(df), (*store.keys, DATE), (REQUESTED_DATE, "row_no")
    )
    store.add(_get_accepted_rows(store, deduped_df, amount_cols))
    return store


def rebuild(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    start_date: date,
    end_date: date,
    series: DataFrame | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    accept_losses: bool = False,
) -> DataFrame:
    """Overwrite all rows in the date range with current source data and return a change report.

    Use this to pick up revisions, since other fetch jobs never modify existing rows. ``series``
    selects the series to request and defaults to all stored series. Weeks that are not refetched
    are deleted; if a source failure is the cause, the job fails with the store unchanged unless
    ``accept_losses`` is set. The report is also written to ``audit/rebuild_changes``.
    """
    store = Store.open(spark, folder)
    amount_cols = store.amounts()
    if series is None and store.keys:
        series = store.wide.read().select(*store.keys)
    payloads = source.fetch(
        _build_requests(store, series, start_date, end_date), policy
    )
    df = _first_row_per_request(store, payloads, amount_cols)
    if not accept_losses and (
        n_lost := store.wide.matching(df.dropna(subset="reason")).count()
    ):
        raise SourceOutageError(
            f"the source failed for {n_lost} stored weeks, which would be lost"
        )
    accepted_df = _get_accepted_rows(store, df, amount_cols)
    changes = compare_snapshots(
        store.between(start_date, end_date), accepted_df, store.keys
    )
    report = store.audit(REBUILD_CHANGES).replace(changes)
    store.replace_range(accepted_df, start_date, end_date)
    return report.read()


def refetch_gaps(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Refetch the weeks missing within each series, which incremental updates never revisit.

    A week reported on a different day does not count as a gap. Returns the status of each gap.
    """
    store = Store.open(spark, folder)
    amount_cols = store.amounts()
    gaps = find_missing_weeks(store.wide.read(), store.keys).where(~col("is_moved"))
    requests = materialize(gaps.select(*store.keys, col(DATE).alias(REQUESTED_DATE)))
    df = _first_row_per_request(
        store, source.refetch(requests, amount_cols, policy), amount_cols, ["n_rounds"]
    )
    store.add(_get_accepted_rows(store, df, amount_cols))
    is_filled = col("reason").isNull()
    return df.select(
        *store.keys,
        DATE,
        when(is_filled, "filled").otherwise("open").alias("status"),
        "n_rounds",
        when(is_filled, col(RESPONSE_ID)).alias(RESPONSE_ID),
        TOTAL,
    )


def land_payloads(
    spark: SparkSession,
    folder: str,
    source: SnapshotSource,
    requests: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Write raw payloads to ``payloads`` and failed requests to ``skipped_requests``.

    Requests that have already landed are never refetched. Returns the outcomes of all runs so far.
    """
    layout = Layout(requests.columns, partition_by_year(REQUESTED_DATE))
    landing_table = Table(spark, f"{folder}/payloads", layout)
    skipped_table = Table(spark, f"{folder}/skipped_requests", layout)
    payloads = source.fetch(landing_table.absent(requests.distinct()), policy)
    outcomes = materialize(payloads.drop("header", "records"))
    is_success = col("error").isNull()
    run_concurrently(
        spark,
        lambda: landing_table.append(outcomes.where(is_success)),
        lambda: skipped_table.upsert(outcomes.where(~is_success).drop("body")),
    )
    return (
        landing_table.read()
        .drop("body")
        .unionByName(landing_table.absent(skipped_table.read()))
    )


def get_unresolved_skips(store: Store) -> DataFrame:
    """Return audit records for skipped weeks and rows, excluding weeks that were loaded later."""
    skipped_df = store.audit(SKIPPED_WEEKS).read()
    is_week_skip = col("row_no") == 0
    missing_df = store.wide.absent(
        skipped_df.where(is_week_skip).withColumn(DATE, col(REQUESTED_DATE))
    )
    return missing_df.drop(DATE).unionByName(skipped_df.where(~is_week_skip))


def _build_requests(
    store: Store, series: DataFrame | None, start_date: date, end_date: date
) -> DataFrame:
    distinct_series = (
        series.select(*store.keys).distinct() if store.keys else store.spark.range(1)
    )
    return build_weekly_requests(
        repartition_for_fanout(distinct_series, store.keys),
        start_date,
        end_date,
        store.keys,
    )


def _infer_amount_columns(payloads: DataFrame) -> list[str]:
    amount_names = array_remove(array_distinct(header_names()), DATE).alias("names")
    header_counts = payloads.where(col("error").isNull()).groupBy(amount_names).count()
    most_common = header_counts.orderBy(desc("count"), "names").first()
    return most_common.names if most_common else [TOTAL]


def _first_row_per_request(
    store: Store,
    payloads: DataFrame,
    amount_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each request's first payload row under the requested date, or its skip reason."""
    df = payload_rows(
        payloads, amount_cols, [*store.keys, REQUESTED_DATE, RESPONSE_ID, *extra_cols]
    )
    return _record_skips(store, assign_request_date(df).where(col("row_no") <= 1))


def _record_skips(store: Store, df: DataFrame) -> DataFrame:
    """Upsert rows that have a ``reason`` into the audit table and return the materialized input."""
    df = materialize(df)
    key_cols = (*store.keys, REQUESTED_DATE, "row_no")
    skipped_df = df.where(col("reason").isNotNull()).select(*key_cols, "reason")
    audit_table = store.audit(
        SKIPPED_WEEKS, Layout(key_cols, partition_by_year(REQUESTED_DATE))
    )
    if audit_table.exists():
        # Closed series produce the same failures on every run, so avoid rewriting unchanged records.
        skipped_df = materialize(skipped_df.subtract(audit_table.beside(skipped_df)))
    audit_table.upsert(skipped_df)
    return df


def _get_accepted_rows(
    store: Store, df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    return store.as_rows(
        df.where(col("reason").isNull()), amount_cols, ORIGIN_FETCHED, RESPONSE_ID
    )
