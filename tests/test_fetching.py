"""Tests for sources and retries, using mock URLs and responses with no network access."""

from datetime import date
from pathlib import Path
from urllib.error import HTTPError

import pytest

from tests.builders import RESPONSES_SCHEMA, create_df, values
from tidebook.errors import ConfigurationError
from tidebook.plans.ingest import backfill, land_payloads
from tidebook.settings import RetryPolicy
from tidebook.sources import download
from tidebook.sources.fetch import with_urls
from tidebook.sources.recorded import LatestRecordedSource, RecordedSource
from tidebook.sources.table import Table
from tidebook.sources.web import WebSource

GOOD = (200, "Total\n10\n")
DRIFTED = (200, "Sum\n10\n")
ERROR = (500, "Total\n10\n")
MOCK_RESPONSES = {
    1: [GOOD],
    2: [(None, None), ERROR, GOOD],
    3: [(200, "")] * 6,
    4: [ERROR, ERROR, (200, "Total\n"), GOOD],
    5: [(200, 'Total\n"10'), DRIFTED, DRIFTED],
}
OUTCOME_COLUMNS = ("fund", "status", "attempts", "error", "wait_seconds", "n_rows")
EXPECTED = [
    (1, "ok", 1, None, 0, 1),
    (2, "ok", 3, None, 3.75, 1),
    (3, "skipped", 3, "empty_body", 3.75, None),
    (4, "skipped", 3, "no_rows", 3.75, None),
    (5, "ok", 2, None, 1.5, 1),
]


@pytest.fixture
def requests(spark):
    return create_df(
        spark,
        "fund int, requested_date date",
        *((f, "2025-01-01") for f in MOCK_RESPONSES),
    )


@pytest.fixture
def recorded(spark):
    rows = [
        (100 * attempt + fund, fund, "2025-01-01", *response)
        for fund, responses in MOCK_RESPONSES.items()
        for attempt, response in enumerate(responses)
    ]
    return RecordedSource(create_df(spark, RESPONSES_SCHEMA, *rows, *rows))


@pytest.fixture
def pauses():
    return []


@pytest.fixture
def web(tmp_path, pauses):
    """A WebSource that returns mock responses and logs each call's timeout to a file per fund."""
    responses = dict(MOCK_RESPONSES)

    def transport(url, timeout):
        with open(url, "a") as log:
            print(timeout, file=log)
        fund = int(Path(url).name.partition(".")[0])
        return responses[fund][len(Path(url).read_text().split()) - 1]

    template = f"{tmp_path}/{{id}}.{{date}}.calls"
    return WebSource(template, 2, transport=transport, sleep=pauses.append)


def calls(tmp_path):
    return [len(path.read_text().split()) for path in sorted(tmp_path.glob("*.calls"))]


@pytest.fixture(params=["few_requests", "so_many_that_the_bloom_filter_is_full"])
def either_filter(request, monkeypatch):
    if request.param != "few_requests":
        monkeypatch.setattr(
            "tidebook.sources.recorded.probably_among", lambda df, keys: df
        )


def test_replay_ignores_duplicates_and_stops_at_first_success(
    recorded, requests, either_filter
):
    assert values(recorded.fetch(requests), *OUTCOME_COLUMNS) == EXPECTED


def test_latest_recorded_source_returns_last_valid_response(
    recorded, requests, either_filter
):
    outcomes = LatestRecordedSource(recorded.responses).fetch(
        requests.where("fund > 2")
    )
    assert values(outcomes, "fund", "response_id", "error") == [
        (3, None, "empty_body"),
        (4, 304, None),
        (5, 205, None),
    ]


def test_recorded_refetch_retries_until_log_is_exhausted(
    recorded, requests, either_filter
):
    outcomes = recorded.refetch(requests, ["total"], RetryPolicy(attempts=1))
    assert values(outcomes, "fund", "n_rounds") == [
        (1, 1),
        (2, 3),
        (3, 6),
        (4, 4),
        (5, 3),
    ]


def test_rereading_web_results_does_not_repeat_requests(
    web, requests, tmp_path, pauses
):
    outcomes = web.fetch(requests)
    assert (
        values(outcomes, *OUTCOME_COLUMNS)
        == values(outcomes, *OUTCOME_COLUMNS)
        == EXPECTED
    )
    assert calls(tmp_path) == [1, 3, 3, 3, 2]
    assert pauses == [1.5, 2.25]


def test_retry_policy_is_configurable(web, recorded, requests, tmp_path, pauses):
    policy = RetryPolicy(timeout=5, attempts=4, backoff=2)
    for source in (web, recorded):
        assert (4, "ok", 4, None, 14, 1) in values(
            source.fetch(requests, policy), *OUTCOME_COLUMNS
        )
    assert pauses == [2, 4, 8]
    assert (tmp_path / "1.2025-01-01.calls").read_text() == "5\n"


def test_web_refetch_retries_only_unresolved_requests(web, requests, tmp_path):
    outcomes = web.refetch(requests, ["total"])
    assert values(outcomes, "fund", "n_rounds", "error") == [
        (1, 1, None),
        (2, 1, None),
        (3, 2, "empty_body"),
        (4, 2, None),
        (5, 2, None),
    ]
    assert calls(tmp_path) == [1, 3, 6, 4, 3]


def test_landed_payloads_are_not_refetched(spark, web, requests, tmp_path):
    assert (
        values(land_payloads(spark, tmp_path, web, requests), *OUTCOME_COLUMNS)
        == EXPECTED
    )
    rerun_df = land_payloads(spark, tmp_path, web, requests)
    assert [status for _, status in values(rerun_df, "fund", "status")].count("ok") == 4
    assert rerun_df.count() == 5
    assert calls(tmp_path) == [1, 3, 6, 4, 2]
    assert values(Table(spark, tmp_path / "payloads").read(), "fund", "body") == [
        (1, GOOD[1]),
        (2, GOOD[1]),
        (4, GOOD[1]),
        (5, DRIFTED[1]),
    ]


def test_url_template_encodes_keys_and_preserves_percent_signs(spark):
    requests = create_df(
        spark, "desk string, fund int, requested_date date", ("a&b", 7, "2025-01-01")
    )
    manifest = with_urls(
        requests, "https://x.example/%20{id}/{fund}?from={date}&to={date}"
    )
    assert values(manifest, "url") == [
        ("https://x.example/%20a%26b/7?from=2025-01-01&to=2025-01-01",)
    ]


@pytest.mark.parametrize(
    "template", ["https://x.example/{id}", "https://x.example/{date}"]
)
def test_url_template_missing_key_or_date_is_rejected(requests, template):
    with pytest.raises(ConfigurationError):
        with_urls(requests, template)


@pytest.mark.parametrize(
    ("failure", "status"),
    [(HTTPError("", 404, "", None, None), 404), (TimeoutError(), None)],
)
def test_http_get_returns_failure_without_raising(monkeypatch, failure, status):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(download, "urlopen", failing_urlopen)
    assert download.http_get("https://x.example", 1) == (status, None)


def test_single_series_backfill_infers_columns_from_web_source(spark, tmp_path):
    header = "As Of Date, MBS ,Accr. Interest,Total\n"
    (tmp_path / "2025-01-01.csv").write_text(header + "2024-12-31,6,4,10\n")
    (tmp_path / "2025-01-15.csv").write_text(
        header + "2025-01-15,8,4,12\n2025-01-15,9,4,13\n"
    )
    source = WebSource(tmp_path.as_uri() + "/{date}.csv", 2, sleep=lambda seconds: None)
    store = backfill(
        spark, tmp_path / "store", source, date(2025, 1, 1), date(2025, 1, 21)
    )
    assert store.amounts() == ["mbs", "accr._interest", "total"]
    assert values(store.snapshots()) == [
        ("2025-01-01", 6, 4, 10),
        ("2025-01-15", 8, 4, 12),
    ]
    assert values(store.audit("skipped_weeks").read()) == [
        ("2025-01-08", 0, "no_answer")
    ]
