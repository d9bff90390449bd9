"""Tests for invariants across operators and across jobs, using synthetic payloads."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, max_by, min_by

from tests.builders import RESPONSES_SCHEMA, create_df, write_landing_file, values
from tests.comparison import assert_same_rows
from tidebook.models import forecast, segments
from tidebook.operators import (
    audits,
    charts,
    composition,
    deliveries,
    findings,
    movements,
    periods,
    reconcile,
    revisions,
    trends,
)
from tidebook.plans import ingest
from tidebook.queries.dataset import KEYS, load_holdings, format_for_display, table
from tidebook.sources.recorded import RecordedSource
from tidebook.sources.store import Store
from tidebook.streaming.ingest import ingest_responses
from tidebook.streaming.landing import LandingZone

OPERATORS = {
    "series": [
        trends.weekly_trend,
        charts.build_chart_points,
        composition.compute_change_attribution,
        movements.period_end_summary,
        movements.outlier_weeks,
        movements.trend_runs,
        periods.explode_range_presets,
        periods.find_missing_weeks,
        segments.find_trend_segments,
        segments.downsample,
        forecast.project_trends,
    ],
    "holdings_wide": [
        revisions.find_discarded_revisions,
        revisions.build_version_history,
        deliveries.compute_delivery_lag,
    ],
    "holdings_long": [
        trends.category_trend,
        composition.compute_category_shares,
        reconcile.reconcile_long,
        audits.rank_negative_categories,
        findings.long_findings,
    ],
    "wide_text": [findings.wide_findings, findings.rule_counts, audits.audit_dates],
}


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        (name, operator)
        for name, operators in OPERATORS.items()
        for operator in operators
    ],
)
def test_grouped_result_matches_single_series_result(
    spark, awkward_dir, name, operator
):
    df = (
        load_holdings(spark, awkward_dir)
        if name == "series"
        else table(spark, awkward_dir, name)
    )
    keys = {
        "desk": expr("'desk ' || portfolio_id % 3"),
        "fund": expr("portfolio_id div 3"),
    }
    grouped_df = operator(df.withColumns(keys).drop(*KEYS), list(keys))
    expected = format_for_display(
        operator(df.where("portfolio_id = 1").drop(*KEYS))
    ).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(
        format_for_display(
            grouped_df.where("desk = 'desk 1' AND fund = 0").drop(*keys)
        ),
        expected,
    )


def test_weekly_changes_and_trend_runs_sum_to_net_change(spark, awkward_dir):
    series = load_holdings(spark, awkward_dir)
    net_change = max_by("total", "as_of_date") - min_by("total", "as_of_date")
    expected = dict(series.groupBy(*KEYS).agg(net_change).collect())
    for df, change_col in (
        (trends.weekly_trend(series, KEYS).dropna(), "weekly_change"),
        (movements.trend_runs(series, KEYS), "net_change"),
    ):
        sums = dict(df.groupBy(*KEYS).sum(change_col).collect())
        assert {portfolio: sums.get(portfolio, 0) for portfolio in expected} == expected


def test_full_incremental_and_streaming_loads_are_equivalent(spark, tmp_path):
    dates = [date(2024, 12, 18) + timedelta(weeks=week) for week in range(6)]
    response_rows = [
        (
            10 * week + fund,
            fund,
            day,
            500 if week == fund else 200,
            f"Total\n{week}.0{fund}",
        )
        for week, day in enumerate(dates)
        for fund in (1, 2, 4)
    ]
    responses_df = create_df(spark, RESPONSES_SCHEMA, *response_rows)
    source = RecordedSource(responses_df)
    funds_df = responses_df.select("fund")

    ingest.backfill(spark, tmp_path / "whole", source, dates[0], dates[-1], funds_df)
    ingest.backfill(spark, tmp_path / "updated", source, dates[0], dates[2], funds_df)
    ingest.update(spark, tmp_path / "updated", source, dates[-1])
    write_landing_file(tmp_path / "landing", "all", responses_df)
    landing = LandingZone(tmp_path / "landing", RESPONSES_SCHEMA)
    ingest_responses(
        spark, landing, tmp_path / "streamed", ["total"], ["fund"]
    ).awaitTermination()

    full_rows, incremental_rows, streamed_rows = (
        values(Store.open(spark, tmp_path / name).snapshots())
        for name in ("whole", "updated", "streamed")
    )
    assert len(full_rows) == 15
    assert full_rows == incremental_rows == streamed_rows
