"""Streaming ingestion into the store, keeping its wide and long tables in sync."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, struct
from pyspark.sql.streaming import StreamingQuery

from tidebook.columns import (
    DATE,
    LINE_ID,
    ORIGIN,
    REQUESTED_DATE,
    RESPONSE_ID,
    Keys,
    amount_columns,
    require_same_columns,
)
from tidebook.operators.dedupe import deduplicate_snapshots, keep_first
from tidebook.operators.payloads import (
    parse_responses,
    payload_rows,
    assign_request_date_if_missing,
)
from tidebook.operators.shape import coerce_wide
from tidebook.session import materialize, run_concurrently
from tidebook.sources.files import FILE_COLUMN
from tidebook.sources.layout import Layout
from tidebook.sources.store import ORIGIN_INCOMING, ORIGIN_STREAMED, Store
from tidebook.streaming.landing import LandingZone

REFUSED_RESPONSES = "refused_responses"
REFUSED_FILES = "refused_files"


def ingest_responses(
    spark: SparkSession,
    landing: LandingZone,
    folder: str,
    amounts: Sequence[str],
    keys: Keys = (),
) -> StreamingQuery:
    """Ingest responses, keeping the row with the lowest ``response_id`` per series and date.

    Failed responses, responses with schema drift and rows without a valid date are recorded in
    ``audit/refused_responses``.
    """
    store = _prepare_store(Store(spark, folder, keys), amounts)
    rejected_table = store.audit(REFUSED_RESPONSES, Layout((RESPONSE_ID, "row_no")))
    request_cols = [RESPONSE_ID, *keys, REQUESTED_DATE]

    def process_batch(responses_df: DataFrame) -> None:
        payloads_df = parse_responses(responses_df)
        rows = materialize(
            assign_request_date_if_missing(
                payload_rows(payloads_df, amounts, request_cols)
            )
        )
        is_valid = col("reason").isNull()
        deduped_df = keep_first(
            rows.where(is_valid), (*keys, DATE), (RESPONSE_ID, "row_no")
        )
        rejected_df = (
            rows.where(~is_valid).select(*request_cols, "row_no", "reason").distinct()
        )
        run_concurrently(
            spark,
            lambda: rejected_table.add_new(rejected_df),
            lambda: _upsert_batch(
                store, store.as_rows(deduped_df, amounts, ORIGIN_STREAMED, RESPONSE_ID)
            ),
        )

    return landing.start(
        landing.read(spark), f"{folder}/streams/responses", process_batch
    )


def ingest_rows(
    spark: SparkSession, landing: LandingZone, folder: str
) -> StreamingQuery:
    """Ingest wide rows into an existing store, keeping the lowest ``line_id`` for each new week.

    Files whose columns differ from the declared schema are skipped and recorded in
    ``audit/refused_files``.
    """
    store = Store.open(spark, folder)
    raw_stream = landing.read(spark)
    amounts = amount_columns(raw_stream, store.keys)
    _prepare_store(store, amounts)
    stream = coerce_wide(raw_stream, store.keys).withColumn(
        FILE_COLUMN, input_file_name()
    )

    def process_batch(batch_df: DataFrame) -> None:
        if drifted_files := landing.drifted_files(batch_df):
            rejected_files = pa.table(
                {"file": list(drifted_files), "columns": list(drifted_files.values())}
            )
            store.audit(REFUSED_FILES, Layout(["file"])).add_new(
                spark.createDataFrame(rejected_files)
            )
        deduped_df = deduplicate_snapshots(
            batch_df.where(~col(FILE_COLUMN).isin(*drifted_files)).drop(FILE_COLUMN),
            store.keys,
        )
        _upsert_batch(store, store.as_rows(deduped_df, amounts, ORIGIN_INCOMING))

    return landing.start(stream, f"{folder}/streams/rows", process_batch)


def _prepare_store(store: Store, amounts: Sequence[str]) -> Store:
    if store.wide.exists():
        require_same_columns(amounts, store.amounts())
        store.keep_long_form()
    return store


def _upsert_batch(store: Store, batch_df: DataFrame) -> None:
    """Upsert a batch that has one row per series and date.

    Files may arrive out of order, so an incoming row replaces a stored row that has the same
    origin and a higher ``line_id``.
    """
    if not store.wide.exists():
        store.add(batch_df)
        store.keep_long_form()
        return
    batch_df = materialize(batch_df)
    join_keys = [*store.keys, DATE]
    existing_row = col("_held")
    existing_df = store.wide.matching(batch_df).select(
        *join_keys, struct(ORIGIN, LINE_ID).alias("_held")
    )
    precedes_existing = (col(ORIGIN) == existing_row[ORIGIN]) & (
        col(LINE_ID) < existing_row[LINE_ID]
    )
    upserts_df = batch_df.join(existing_df, join_keys, "left").where(
        existing_row.isNull() | precedes_existing
    )
    store.upsert(materialize(upserts_df.drop("_held")))
