"""Streaming jobs that maintain data quality and source health metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tidebook.columns import RESPONSE_ID, Keys
from tidebook.operators.findings import rule_counts
from tidebook.operators.payloads import (
    daily_health,
    classify_response_health,
    parse_responses,
)
from tidebook.session import materialize
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance
from tidebook.sources.layout import Layout
from tidebook.sources.table import Table
from tidebook.streaming.landing import LandingZone


def monitor_quality(
    spark: SparkSession,
    landing: LandingZone,
    folder: str,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Maintain the ``rule_counts`` table from wide rows, which may contain arbitrary strings.

    Counts are kept in Spark's state store, one row per series. Each micro-batch writes only the
    rows it updated.
    """
    table = Table(spark, f"{folder}/rule_counts", Layout(keys))
    counts_df = rule_counts(landing.read(spark), keys, tolerance)
    write_batch = table.upsert if keys else table.replace
    return landing.start(
        counts_df,
        f"{folder}/streams/quality",
        lambda batch_df: write_batch(materialize(batch_df)),
        "update",
    )


def monitor_source(
    spark: SparkSession, landing: LandingZone, folder: str, amounts: Sequence[str]
) -> StreamingQuery:
    """Maintain the ``daily_health`` table from responses, deduplicated by ``response_id``.

    Duplicates can arrive arbitrarily late, so processed responses are tracked in the ``seen`` table
    rather than in executor memory. Each micro-batch recomputes the affected dates from that table.
    """
    monthly_partitions = {
        "received_month": "coalesce(date_format(received_date, 'yyyyMM'), '0')"
    }
    seen_table = Table(
        spark,
        f"{folder}/seen",
        Layout(("received_date", RESPONSE_ID), monthly_partitions),
    )
    health_table = Table(spark, f"{folder}/daily_health", Layout(("received_date",)))

    def process_batch(responses_df: DataFrame) -> None:
        classified_df = materialize(
            classify_response_health(parse_responses(responses_df), amounts).distinct()
        )
        date_filter = _build_batch_date_filter(classified_df)
        new_df = classified_df
        if seen_table.exists():
            new_df = classified_df.join(
                seen_table.beside(classified_df).where(date_filter),
                RESPONSE_ID,
                "left_anti",
            )
        seen_table.append(new_df)
        health_table.upsert(
            daily_health(seen_table.beside(classified_df).where(date_filter))
        )

    return landing.start(landing.read(spark), f"{folder}/streams/health", process_batch)


def _build_batch_date_filter(classified_df: DataFrame) -> Column:
    """Build a filter listing the batch's dates as literals, to enable Parquet data skipping."""
    dates = classified_df.agg(collect_set("received_date")).first()[0]
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"received_date IN ({date_literals})") if dates else lit(False)
