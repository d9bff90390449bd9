"""Explicit schema migration for columns that the source has added or renamed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tidebook.columns import (
    AMOUNT_TYPE,
    DATE,
    ORIGIN,
    REQUESTED_DATE,
    RESPONSE_ID,
    TOTAL,
)
from tidebook.operators.dedupe import keep_first
from tidebook.operators.payloads import (
    get_successful_payloads,
    migrate_payloads,
    payload_rows,
    assign_request_date,
)
from tidebook.session import materialize
from tidebook.sources.inputs import Input, read_input
from tidebook.sources.store import ORIGIN_FETCHED, Store

UNMIGRATED_RESPONSES = "unmigrated_responses"


def migrate_schema(
    spark: SparkSession,
    folder: str,
    responses: Input,
    added_cols: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> Store:
    """Add the ``added_cols`` components to the store and load the weeks rejected for schema drift.

    ``renames`` maps normalised source column names to store column names. Existing rows keep their
    amounts and get nulls in the new columns. The first row of each payload is stored under the
    requested date, deduplicated by lowest ``response_id``. Responses that still cannot be loaded
    are written to ``audit/unmigrated_responses``.
    """
    store = Store.open(spark, folder)
    existing_cols = store.amounts()
    request_cols = [RESPONSE_ID, *store.keys, REQUESTED_DATE]
    new_cols = [name for name in added_cols if name not in existing_cols]
    amount_cols = sorted([*existing_cols, *new_cols], key=lambda name: name == TOTAL)

    payloads = get_successful_payloads(read_input(spark, responses))
    migrated_df = migrate_payloads(payloads, amount_cols, added_cols, renames or {})
    df = materialize(
        assign_request_date(payload_rows(migrated_df, amount_cols, request_cols)).where(
            "row_no <= 1"
        )
    )
    is_valid = col("reason").isNull()
    store.audit(UNMIGRATED_RESPONSES).replace(
        df.where(~is_valid).select(*request_cols).distinct()
    )

    deduped_df = keep_first(df.where(is_valid), (*store.keys, DATE), [RESPONSE_ID])
    new_df = store.wide.absent(
        store.as_rows(deduped_df, amount_cols, ORIGIN_FETCHED, RESPONSE_ID)
    )
    if new_cols:
        widened_df = store.wide.read().withColumns(
            dict.fromkeys(new_cols, lit(None).cast(AMOUNT_TYPE))
        )
        store.replace(
            store.as_rows(widened_df, amount_cols, col(ORIGIN)).unionByName(new_df)
        )
    else:
        store.add(new_df)
    return store
