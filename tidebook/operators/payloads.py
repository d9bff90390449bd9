"""Parsing, validation and auditing of CSV payloads returned by the source.

*Responses* have an ``http_status`` and a ``body``. :func:`parse_responses` converts them to
*payloads*, the input to the other functions. A payload is *usable* if its ``error`` is null. It
*matches the schema* if its header lists the store's amount columns, with an optional date column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from tidebook.columns import (
    DATE,
    REQUESTED_DATE,
    RESPONSE_ID,
    Keys,
    column,
    require_no_name_conflicts,
)
from tidebook.functions.cells import parse_amount, parse_date
from tidebook.functions.csv_text import EMPTY, MALFORMED, cell, parse_csv
from tidebook.functions.names import (
    to_literal_array,
    normalize_name,
    normalized_name,
    trim_name,
)

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
SCHEMA_DRIFT = "schema_drift"
INVALID_DATE = "invalid_date"

HEALTH_CLASSES = (NO_ANSWER, HTTP_ERROR, "unusable", "drifted", "good")


def is_successful_response() -> Column:
    """Check whether the HTTP status is below 400. Evaluates to null after a timeout."""
    return col("http_status") < 400


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse bodies into ``header`` and ``records``, with the first failed check in ``error``."""
    error = (
        when(col("http_status").isNull(), NO_ANSWER)
        .when(~is_successful_response(), HTTP_ERROR)
        .when(col("defect") == EMPTY, "empty_body")
        .when(col("defect") == MALFORMED, MALFORMED)
        .when(size("records") == 0, "no_rows")
    )
    parsed_df = responses.select(
        "*", parse_csv(when(is_successful_response(), col("body")))
    )
    return parsed_df.withColumn("error", error).drop("defect")


def deduplicate_responses(responses: DataFrame, keys: Keys = ()) -> DataFrame:
    """Remove exact duplicates from a response log."""
    return responses.select(
        RESPONSE_ID, *keys, REQUESTED_DATE, "http_status", "body"
    ).distinct()


def get_successful_payloads(responses: DataFrame) -> DataFrame:
    """Return the parsed payloads of responses with a successful HTTP status."""
    return parse_responses(responses.where(is_successful_response()))


def header_names() -> Column:
    """Return a payload's normalized column names."""
    return transform("header", normalize_name)


def matches_schema(col_names: Column, amount_cols: Sequence[str]) -> Column:
    """Check that the names are exactly the amount columns and an optional date column.

    Order is ignored, but duplicates are not allowed.
    """
    expected_cols = [normalized_name(name) for name in amount_cols]
    expected_with_date = sorted([*expected_cols, DATE])
    return sort_array(col_names).isin(
        to_literal_array(expected_with_date), to_literal_array(sorted(expected_cols))
    )


def payload_rows(
    payloads: DataFrame, amount_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract typed rows from payloads by column name, preserving ``passthrough_cols``.

    A usable payload that matches the schema yields its data rows, with a 1-based ``row_no``. Any
    other yields one row with ``row_no`` 0 and a rejection ``reason``, so a single pass produces
    both data and audit records. Pass the result to :func:`assign_request_date` or
    :func:`assign_request_date_if_missing`.
    """
    require_no_name_conflicts(amount_cols, (*passthrough_cols, "row_no", "reason"))
    col_names = col("_names")
    fields = (DATE, *amount_cols)
    reason = coalesce(
        "error", when(~matches_schema(col_names, amount_cols), SCHEMA_DRIFT)
    )
    field_positions = [
        array_position(col_names, normalized_name(name)).alias(name) for name in fields
    ]
    indexed_df = payloads.withColumn("_names", header_names()).select(
        *passthrough_cols,
        reason.alias("reason"),
        col("records").alias("_records"),
        *field_positions,
    )
    valid_records = when(col("reason").isNull(), col("_records"))
    cells_df = indexed_df.select(
        "*", posexplode_outer(valid_records).alias("_index", "_record")
    ).select(
        *passthrough_cols,
        coalesce(col("_index") + 1, lit(0)).alias("row_no"),
        "reason",
        (col(DATE) > 0).alias("_has_date"),
        *(cell(col("_record"), column(name)).alias(name) for name in fields),
    )
    typed_cols = {DATE: parse_date(col(DATE))} | {
        name: parse_amount(column(name)) for name in amount_cols
    }
    return cells_df.withColumns(typed_cols)


def migrate_payloads(
    payloads: DataFrame,
    amount_cols: Sequence[str],
    added_cols: Sequence[str],
    renames: Mapping[str, str],
) -> DataFrame:
    """Migrate usable payloads that did not match the schema before ``added_cols`` were introduced.

    Apply ``renames`` to each header and append any missing added components as empty columns.
    """
    previous_cols = [name for name in amount_cols if name not in added_cols]
    rename_map = map_from_arrays(
        to_literal_array(list(renames)), to_literal_array(list(renames.values()))
    )
    renamed_header = transform(
        header_names(), lambda name: coalesce(rename_map[name], name)
    )
    missing_cols = array_except(
        to_literal_array([normalized_name(name) for name in added_cols]), "header"
    )
    drifted_df = _usable(payloads).where(~matches_schema(header_names(), previous_cols))
    return drifted_df.withColumn("header", renamed_header).withColumn(
        "header", concat("header", missing_cols)
    )


def assign_request_date(df: DataFrame) -> DataFrame:
    """Set each row's date to the requested date, overwriting any date in the payload."""
    return df.withColumn(DATE, col(REQUESTED_DATE)).drop("_has_date")


def assign_request_date_if_missing(df: DataFrame) -> DataFrame:
    """Use the requested date only for rows whose payload has no date column.

    Empty or invalid date values are not filled. Those rows get a rejection ``reason`` instead.
    """
    resolved_date = when(col("_has_date"), col(DATE)).otherwise(col(REQUESTED_DATE))
    reason = coalesce("reason", when(resolved_date.isNull(), INVALID_DATE))
    return df.withColumns({DATE: resolved_date, "reason": reason}).drop("_has_date")


def explode_payload_cells(payloads: DataFrame) -> DataFrame:
    """Return one raw cell per record and header column, or one error row per unusable payload."""
    is_usable = col("error").isNull()
    records = posexplode_outer(when(is_usable, col("records"))).alias("_row", "_record")
    columns = posexplode_outer(when(is_usable, col("header"))).alias(
        "_column", "column_name"
    )
    column_no = coalesce(col("_column") + 1, lit(0))
    return (
        payloads.select(RESPONSE_ID, "error", "header", records)
        .select("*", columns)
        .select(
            RESPONSE_ID,
            coalesce(col("_row") + 1, lit(0)).alias("row_no"),
            column_no.alias("column_no"),
            "column_name",
            cell(col("_record"), column_no).alias("cell"),
            "error",
        )
    )


def build_header_catalogue(payloads: DataFrame) -> DataFrame:
    """List raw column names with their trimmed and normalized forms, usage and collision counts."""
    # Headers have low cardinality, so aggregate before exploding them.
    header_counts_df = _usable(payloads).groupBy("header").agg(count("*").alias("_n"))
    raw_name = col("raw_name")
    has_collision = (
        size(F.filter("_names", lambda name: name == col("normalized_name"))) > 1
    )
    return (
        header_counts_df.withColumn("_names", header_names())
        .withColumn("raw_name", explode(array_distinct("header")))
        .withColumns(
            {
                "trimmed_name": trim_name(raw_name),
                "normalized_name": normalize_name(raw_name),
            }
        )
        .groupBy("raw_name", "trimmed_name", "normalized_name")
        .agg(
            F.sum("_n").alias("n_responses"),
            F.sum(when(has_collision, col("_n")).otherwise(0)).alias("n_collisions"),
        )
    )


def summarize_trimmed_headers(payloads: DataFrame) -> DataFrame:
    """Return the response count and first response ID for each trimmed, ``|``-delimited header."""
    trimmed_header = array_join(transform("header", trim_name), "|").alias(
        "column_names"
    )
    return (
        _usable(payloads)
        .groupBy(trimmed_header)
        .agg(
            count("*").alias("n_responses"),
            F.min(RESPONSE_ID).alias("first_response_id"),
        )
    )


def find_date_mismatches(payloads: DataFrame, keys: Keys = ()) -> DataFrame:
    """Find rows whose date differs from the requested date, even in payloads with schema drift.

    Deduplication runs on the small set of mismatches to avoid shuffling response bodies.
    """
    stated_date = col("stated_date")
    requested_date = col(REQUESTED_DATE)
    mismatch_type = (
        when(stated_date.isNull(), "invalid")
        .when(stated_date < requested_date, "earlier")
        .when(stated_date > requested_date, "later")
    )
    indexed_df = _usable(payloads).withColumn(
        "_place", array_position(header_names(), DATE)
    )
    records = posexplode_outer(when(col("_place") > 0, col("records")))
    return (
        indexed_df.select("*", records.alias("_row", "_record"))
        .select(
            RESPONSE_ID,
            (col("_row") + 1).alias("row_no"),
            *keys,
            REQUESTED_DATE,
            parse_date(cell(col("_record"), col("_place"))).alias("stated_date"),
        )
        .where(col("row_no").isNotNull() & ~stated_date.eqNullSafe(requested_date))
        .distinct()
        .withColumn("finding", mismatch_type)
    )


def schema_drift(
    payloads: DataFrame, amount_cols: Sequence[str], keys: Keys = ()
) -> DataFrame:
    """Report missing, extra and duplicate columns for usable payloads with schema drift.

    Deduplication runs on the small set of drifted headers to avoid shuffling response bodies.
    """
    col_names = col("_names")
    expected_cols = [normalized_name(name) for name in amount_cols]
    schema_diffs = {
        "missing_columns": array_except(to_literal_array(expected_cols), col_names),
        "extra_columns": array_except(
            col_names, to_literal_array([*expected_cols, DATE])
        ),
        "repeated_columns": array_distinct(
            F.filter(
                col_names, lambda name, index: array_position(col_names, name) <= index
            )
        ),
    }
    diff_cols = [
        array_join(sort_array(diff), "|").alias(name)
        for name, diff in schema_diffs.items()
    ]
    drifted_df = _usable(payloads).where(~matches_schema(header_names(), amount_cols))
    request_cols = (RESPONSE_ID, *keys, REQUESTED_DATE)
    headers_df = drifted_df.select(
        *request_cols, header_names().alias("_names")
    ).distinct()
    return headers_df.select(*request_cols, *diff_cols)


def classify_response_health(
    payloads: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Return each response's received date and health class, one of ``HEALTH_CLASSES``."""
    error = col("error")
    health = (
        when(error.isin(NO_ANSWER, HTTP_ERROR), error)
        .when(error.isNotNull(), "unusable")
        .when(matches_schema(header_names(), amount_cols), "good")
        .otherwise("drifted")
    )
    received_date = col("received_at").cast("date")
    return payloads.select(
        received_date.alias("received_date"), RESPONSE_ID, health.alias("health")
    )


def daily_health(classified_df: DataFrame) -> DataFrame:
    """Count responses per day and health class."""
    counts = (
        count_if(col("health") == name).alias(f"n_{name}") for name in HEALTH_CLASSES
    )
    return classified_df.groupBy("received_date").agg(
        count("*").alias("n_responses"), *counts
    )


def _usable(payloads: DataFrame) -> DataFrame:
    return payloads.where(col("error").isNull())
