"""Queries on raw source payloads, before they are loaded into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.columns import DATE, REQUESTED_DATE, RESPONSE_ID
from tidebook.operators import payloads
from tidebook.plans.ingest import land_payloads
from tidebook.plans.validation import check_drift
from tidebook.queries.dataset import (
    AMOUNTS,
    KEYS,
    format_for_display,
    recorded_source,
    table,
)
from tidebook.session import new_scratch_path


def snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests with retries and read outcomes from the landing zone and audit log."""
    source = recorded_source(spark, data_dir)
    requests_df = source.responses.select(*KEYS, REQUESTED_DATE)
    return land_payloads(spark, new_scratch_path(spark, "landing"), source, requests_df)


def snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into cells using its own header, or an error row if it has no cells."""
    return payloads.explode_payload_cells(_read_response_payloads(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header name with its trimmed and normalized forms and collision count."""
    return payloads.build_header_catalogue(_read_response_payloads(spark, data_dir))


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers after trimming whitespace, with the first response to use each."""
    return payloads.summarize_trimmed_headers(_read_response_payloads(spark, data_dir))


def stamp_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the request date to the rows of conforming payloads, as a backfill does."""
    return _select_accepted_rows(payloads.assign_request_date(_rows(spark, data_dir)))


def stamp_date_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the request date only if a conforming payload has no date, as an update does."""
    return _select_accepted_rows(
        payloads.assign_request_date_if_missing(_rows(spark, data_dir))
    )


def stamp_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload rows to which a backfill and an update would assign different dates."""
    responses_df = table(spark, data_dir, "fetch_responses")
    return payloads.find_date_mismatches(
        payloads.get_successful_payloads(responses_df), KEYS
    )


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payloads with missing, extra or duplicate columns relative to the store schema."""
    return check_drift(spark, table(spark, data_dir, "fetch_responses"), AMOUNTS, KEYS)


def _read_response_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = table(spark, data_dir, "fetch_responses")
    return payloads.get_successful_payloads(
        payloads.deduplicate_responses(responses_df, KEYS)
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_rows(
        _read_response_payloads(spark, data_dir),
        AMOUNTS,
        [RESPONSE_ID, *KEYS, REQUESTED_DATE],
    )


def _select_accepted_rows(rows: DataFrame) -> DataFrame:
    return format_for_display(
        rows.where(col("row_no") > 0), RESPONSE_ID, "row_no", *KEYS, DATE, *AMOUNTS
    )
