"""A source that downloads snapshots concurrently over HTTP."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from tidebook.columns import RESPONSE_ID
from tidebook.operators.payloads import parse_responses
from tidebook.session import materialize
from tidebook.settings import RetryPolicy
from tidebook.sources.download import Transport, fetch_urls, http_get
from tidebook.sources.fetch import (
    SnapshotSource,
    is_valid_payload,
    select_final_payloads,
    with_urls,
)


@dataclass(frozen=True)
class WebSource(SnapshotSource):
    """Fetches the URL built from ``template`` for each request; see ``fetch.with_urls``.

    Each attempt runs one Spark job over the pending requests, with at most ``max_connections``
    in flight. Responses are materialized so that downstream recomputation never resends a request.
    Backoff happens between jobs to avoid blocking executors. A live source can be queried
    indefinitely, so ``refetch_rounds`` limits how many times missing data is refetched.
    """

    template: str
    max_connections: int = 8
    refetch_rounds: int = 2
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def answers(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        attempt_dfs = [self._call(requests, policy, attempt=1)]
        for attempt in range(2, policy.attempts + 1):
            failed_df = parse_responses(attempt_dfs[-1]).where(col("error").isNotNull())
            if failed_df.isEmpty():
                break
            self.sleep(policy.pause_after(attempt - 1))
            attempt_dfs.append(
                self._call(failed_df.select(*requests.columns), policy, attempt)
            )
        return reduce(DataFrame.unionByName, attempt_dfs)

    def repeated_answers(
        self, requests: DataFrame, policy: RetryPolicy, amounts: Sequence[str]
    ) -> DataFrame:
        request_cols, round_dfs = requests.columns, []
        for round_no in range(1, self.refetch_rounds + 1):
            responses_df = self.answers(requests, policy)
            round_dfs.append(responses_df.withColumn("round_no", lit(round_no)))
            requests = (
                select_final_payloads(responses_df, request_cols)
                .where(~is_valid_payload(amounts))
                .select(*request_cols)
            )
            if requests.isEmpty():
                break
        return reduce(DataFrame.unionByName, round_dfs)

    def _call(
        self, requests: DataFrame, policy: RetryPolicy, attempt: int
    ) -> DataFrame:
        urls_df = with_urls(requests, self.template).repartition(self.max_connections)
        schema = f"{urls_df.schema.toDDL()}, http_status int, body string"
        fetch_partition = partial(
            fetch_urls, transport=self.transport, timeout=policy.timeout
        )
        # A live source provides no response IDs, so use the fetch timestamp as the arrival order.
        metadata_cols = {
            RESPONSE_ID: unix_micros(current_timestamp()),
            "attempt": lit(attempt),
        }
        return materialize(
            urls_df.mapInArrow(fetch_partition, schema)
            .withColumns(metadata_cols)
            .drop("url")
        )
