"""Fetch snapshots from a source, with retries.

*Requests* are a DataFrame of series keys and ``requested_date``, one row per request. Failures are
returned as rows rather than raised, so one failed week does not abort the others.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, lit, replace, size, url_encode, when

from tidebook.columns import REQUESTED_DATE, RESPONSE_ID
from tidebook.errors import ConfigurationError
from tidebook.operators.dedupe import keep_first
from tidebook.operators.payloads import (
    NO_ANSWER,
    matches_schema,
    header_names,
    parse_responses,
)
from tidebook.settings import DEFAULT_RETRY_POLICY, RetryPolicy

# URL template for a weekly summary report: product 30, single-day date range, CSV format.
SUMMARY_URL = (
    "https://source.example/read?portfolio={id}"
    "&productCode=30&query=summary&startDt={date}&endDt={date}&format=csv"
)


class SnapshotSource(ABC):
    """Base class for sources whose responses have ``response_id``, ``http_status`` and ``body``."""

    @abstractmethod
    def answers(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return responses numbered by ``attempt``.

        Requests with no response may be omitted. Responses that match no request are ignored.
        """

    @abstractmethod
    def repeated_answers(
        self, requests_df: DataFrame, policy: RetryPolicy, amount_cols: Sequence[str]
    ) -> DataFrame:
        """Return responses from repeated retry rounds, with a ``round_no`` per set of attempts.

        A source may stop retrying a request once it has a valid payload.
        """

    def fetch(
        self, requests_df: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
    ) -> DataFrame:
        """Return each request's first successful payload, or a ``'skipped'`` row with the error."""
        results_df = _join_requests_to_payloads(
            requests_df,
            select_final_payloads(
                self.answers(requests_df, policy), requests_df.columns
            ),
        )
        succeeded = col("error").isNull()
        attempts = when(succeeded, col("attempt")).otherwise(policy.attempts)
        cumulative_waits = [
            policy.waited_before(attempt + 1) for attempt in range(policy.attempts)
        ]
        responses_exhausted = ~succeeded & (col("attempt") < policy.attempts)
        return results_df.select(
            *requests_df.columns,
            when(succeeded, "ok").otherwise("skipped").alias("status"),
            attempts.alias("attempts"),
            when(responses_exhausted, NO_ANSWER).otherwise(col("error")).alias("error"),
            element_at(lit(cumulative_waits), attempts).alias("wait_seconds"),
            when(succeeded, col(RESPONSE_ID)).alias(RESPONSE_ID),
            when(succeeded, size("records")).cast("long").alias("n_rows"),
            when(succeeded, col("body")).alias("body"),
            "header",
            "records",
        )

    def refetch(
        self,
        requests_df: DataFrame,
        amount_cols: Sequence[str],
        policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    ) -> DataFrame:
        """Return each request's payload from its first valid retry round, or else its last."""
        responses_df = self.repeated_answers(requests_df, policy, amount_cols)
        round_payloads_df = select_final_payloads(
            responses_df, [*requests_df.columns, "round_no"]
        )
        final_df = _select_first_match_or_last(
            round_payloads_df,
            requests_df.columns,
            "round_no",
            is_valid_payload(amount_cols),
        )
        payloads_df = final_df.withColumnRenamed("round_no", "n_rounds")
        return _join_requests_to_payloads(requests_df, payloads_df).fillna(
            {"n_rounds": 0}
        )


def select_final_payloads(
    responses_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the first successful payload per set of attempts, falling back to the last attempt."""
    return _select_first_match_or_last(
        parse_responses(responses_df), request_keys, "attempt", col("error").isNull()
    )


def is_valid_payload(amount_cols: Sequence[str]) -> Column:
    """Return a predicate for payloads that have no error and match the expected schema."""
    return col("error").isNull() & matches_schema(header_names(), amount_cols)


def get_series_keys(requests_df: DataFrame) -> list[str]:
    """Return the request columns that identify a series."""
    return [name for name in requests_df.columns if name != REQUESTED_DATE]


def with_urls(requests_df: DataFrame, template: str = SUMMARY_URL) -> DataFrame:
    """Add a ``url`` column by filling in the template for each request.

    In the template, ``{date}`` is the requested date, ``{name}`` the key column of that name and
    ``{id}`` the first key column. The date and every key must appear, or distinct requests would
    share a URL.
    """
    keys = get_series_keys(requests_df)
    if keys and "id" not in keys:
        template = template.replace("{id}", f"{{{keys[0]}}}")
    substitutions = {
        f"{{{name}}}": url_encode(col(name).cast("string")) for name in keys
    }
    substitutions["{date}"] = col(REQUESTED_DATE).cast("string")
    url = lit(template)
    for placeholder, value in substitutions.items():
        if placeholder not in template:
            raise ConfigurationError(f"the address template lacks {placeholder}")
        url = replace(url, lit(placeholder), value)
    return requests_df.withColumn("url", url)


def _join_requests_to_payloads(
    requests_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Left join requests to payloads, setting the ``NO_ANSWER`` error on unmatched requests."""
    # Payloads are already sorted by request and much larger in memory than on disk, so a
    # sort-merge join is both cheaper and safer than a broadcast join.
    joined_df = requests_df.join(payloads_df.hint("merge"), requests_df.columns, "left")
    error = when(col("attempt").isNull(), NO_ANSWER).otherwise(col("error"))
    return joined_df.withColumn("error", error)


def _select_first_match_or_last(
    df: DataFrame, keys: Sequence[str], order_col: str, condition: Column
) -> DataFrame:
    """Return the first matching row per key by ``order_col``, or the last row if none match."""
    priority = when(condition, col(order_col)).otherwise(2**62 - col(order_col))
    ranked_df = df.withColumn("_preference", priority)
    return keep_first(ranked_df, keys, ["_preference"]).drop("_preference")
