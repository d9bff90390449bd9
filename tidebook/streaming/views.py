"""Streaming jobs that incrementally maintain derived tables, handling out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidebook.columns import AMOUNT, CATEGORY, DATE, LINE_ID, TOTAL, Keys
from tidebook.operators.dedupe import drop_null_dates
from tidebook.operators.hot_groups import SaltedKeys
from tidebook.operators.latest import to_summaries, merge_summaries
from tidebook.operators.revisions import (
    get_first_totals,
    build_trend_table,
    compute_trend_updates,
)
from tidebook.operators.shape import coerce_long, coerce_wide
from tidebook.plans.upkeep import get_trend_table
from tidebook.session import materialize
from tidebook.settings import DEFAULT_CHART_SETTINGS
from tidebook.sources.layout import Layout, partition_by_bucket
from tidebook.sources.table import Table
from tidebook.streaming.landing import LandingZone


def maintain_trend_view(
    spark: SparkSession,
    landing: LandingZone,
    folder: str,
    keys: Keys = (),
    window: int = DEFAULT_CHART_SETTINGS.window,
) -> StreamingQuery:
    """Maintain the ``trend`` table from wide rows. A late-arriving week updates subsequent rows."""
    table = get_trend_table(spark, f"{folder}/trend", keys)

    def process_batch(batch_df: DataFrame) -> None:
        totals_df = get_first_totals(batch_df, keys)
        if table.exists():
            updates_df = compute_trend_updates(
                table.read(), materialize(totals_df), keys, window, same_feed=True
            )
            table.upsert(materialize(updates_df.drop("action")))
        else:
            table.replace(build_trend_table(totals_df, keys, window))

    stream = coerce_wide(landing.read(spark), keys).select(*keys, DATE, LINE_ID, TOTAL)
    return landing.start(stream, f"{folder}/streams/trend", process_batch)


def maintain_latest_view(
    spark: SparkSession, landing: LandingZone, folder: str, keys: Keys = ()
) -> StreamingQuery:
    """Maintain the ``latest`` table, holding the latest amount per category, from long rows.

    A micro-batch normally updates each category's summary row incrementally. Input rows are also
    logged in ``arrivals`` so that a category can be recomputed when a file arrives out of order or
    a batch is replayed.
    """
    key_cols = [*keys, CATEGORY]
    latest_table = Table(
        spark,
        f"{folder}/latest",
        Layout(key_cols, partition_by_bucket(spark, key_cols)),
    )
    arrivals_table = Table(
        spark, f"{folder}/arrivals", Layout((), partition_by_bucket(spark, key_cols))
    )

    def process_batch(batch_df: DataFrame) -> None:
        arrivals_table.append(_exclude_logged_lines(arrivals_table, batch_df))
        if latest_table.exists():
            latest_table.upsert(
                materialize(
                    merge_summaries(
                        _summarize_with_history(batch_df, latest_table, arrivals_table),
                        key_cols,
                    )
                )
            )
        else:
            latest_table.replace(
                merge_summaries(to_summaries(arrivals_table.read()), key_cols)
            )

    lines_df = drop_null_dates(coerce_long(landing.read(spark), keys)).where(
        col(CATEGORY).isNotNull()
    )
    stream = lines_df.select(*key_cols, LINE_ID, DATE, AMOUNT)
    return landing.start(stream, f"{folder}/streams/latest", process_batch)


def _summarize_with_history(
    batch_df: DataFrame, latest_table: Table, arrivals_table: Table
) -> DataFrame:
    """Return partial summaries covering the full history of each category in the batch."""
    key_cols = list(latest_table.layout.key)
    min_line_ids_df = batch_df.groupBy(*key_cols).agg(
        F.min(LINE_ID).alias("_first_line")
    )
    affected_df = materialize(
        latest_table.beside(batch_df).join(min_line_ids_df, key_cols)
    )
    is_in_order = col("_first_line") > col("last_line_id")
    lines_df = batch_df
    out_of_order_df = affected_df.where(~is_in_order)
    if not out_of_order_df.isEmpty():
        history_df = arrivals_table.beside(out_of_order_df)
        recompute_keys_df = out_of_order_df.select(*key_cols)
        recompute_df = SaltedKeys.of(history_df, key_cols).join(
            history_df, recompute_keys_df, LINE_ID, "left_semi"
        )
        incremental_df = SaltedKeys.of(batch_df, key_cols).join(
            batch_df, recompute_keys_df, LINE_ID, "left_anti"
        )
        lines_df = incremental_df.unionByName(recompute_df)
    prior_summaries_df = affected_df.where(is_in_order).drop("_first_line")
    return materialize(to_summaries(lines_df).unionByName(prior_summaries_df))


def _exclude_logged_lines(log_table: Table, lines_df: DataFrame) -> DataFrame:
    """Drop rows whose ``line_id`` is already logged.

    The log is filtered to the batch's ``line_id`` range to enable Parquet data skipping.
    """
    if not log_table.exists():
        return lines_df
    min_line_id, max_line_id = lines_df.agg(F.min(LINE_ID), F.max(LINE_ID)).first()
    return lines_df.join(
        log_table.read().where(col(LINE_ID).between(min_line_id, max_line_id)),
        LINE_ID,
        "left_anti",
    )
