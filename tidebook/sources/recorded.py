"""Sources that replay a response log for offline reprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, row_number, when

from tidebook.columns import REQUESTED_DATE, RESPONSE_ID
from tidebook.operators.dedupe import keep_last
from tidebook.operators.hot_groups import with_position
from tidebook.operators.joins import probably_among
from tidebook.operators.payloads import parse_responses
from tidebook.session import materialize
from tidebook.settings import RetryPolicy
from tidebook.sources.fetch import SnapshotSource

_RESPONSE_COLUMNS = (RESPONSE_ID, "http_status", "body")


@dataclass(frozen=True)
class RecordedSource(SnapshotSource):
    """Replay distinct responses in ``response_id`` order, one per attempt, without waiting."""

    responses: DataFrame

    def answers(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        attempt = row_number().over(
            Window.partitionBy(*requests_df.columns).orderBy(RESPONSE_ID)
        )
        attempts_df = (
            _prefilter_responses(self.responses, requests_df)
            .distinct()
            .withColumn("attempt", attempt)
        )
        # Spark applies this limit per task before the shuffle, which reduces skew from hot keys.
        return attempts_df.where(col("attempt") <= policy.attempts)

    def repeated_answers(
        self, requests_df: DataFrame, policy: RetryPolicy, amount_cols: Sequence[str]
    ) -> DataFrame:
        distinct_df = materialize(
            _prefilter_responses(self.responses, requests_df).distinct()
        )
        response_index = col("position") - 1
        return with_position(distinct_df, requests_df.columns, [RESPONSE_ID]).select(
            *distinct_df.columns,
            (floor(response_index / policy.attempts) + 1).cast("int").alias("round_no"),
            (response_index % policy.attempts + 1).cast("int").alias("attempt"),
        )


@dataclass(frozen=True)
class LatestRecordedSource(SnapshotSource):
    """Replay each request's latest successful response, falling back to its latest failure."""

    responses: DataFrame

    def answers(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        payloads_df = parse_responses(_prefilter_responses(self.responses, requests_df))
        flagged_df = payloads_df.select(
            *requests_df.columns, *_RESPONSE_COLUMNS, isnull("error").alias("_usable")
        )
        latest_df = keep_last(flagged_df, requests_df.columns, ["_usable", RESPONSE_ID])
        # A request with no successful response would fail identically on every attempt.
        attempt = when(col("_usable"), 1).otherwise(policy.attempts)
        return latest_df.withColumn("attempt", attempt).drop("_usable")

    def repeated_answers(
        self, requests_df: DataFrame, policy: RetryPolicy, amount_cols: Sequence[str]
    ) -> DataFrame:
        return self.answers(requests_df, policy).withColumn("round_no", lit(1))


def _prefilter_responses(responses_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Filter responses by request key before shuffling any bodies. May keep false positives."""
    min_date, max_date = requests_df.agg(
        F.min(REQUESTED_DATE), F.max(REQUESTED_DATE)
    ).first()
    in_range_df = responses_df.where(col(REQUESTED_DATE).between(min_date, max_date))
    return probably_among(
        in_range_df.select(*requests_df.columns, *_RESPONSE_COLUMNS), requests_df
    )
