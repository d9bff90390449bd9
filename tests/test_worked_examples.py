"""Small test cases with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from tests.builders import MONEY, RESPONSES_SCHEMA, create_df, values
from tidebook.operators import (
    audits,
    charts,
    composition,
    deliveries,
    movements,
    payloads,
    periods,
    reconcile,
    revisions,
    trends,
)
from tidebook.settings import ChartSettings

KEYS = ["fund"]
TOTALS_SCHEMA = f"fund int, as_of_date date, total {MONEY}"
LONG_SCHEMA = f"line_id bigint, as_of_date date, category string, amount {MONEY}"
LOG_SCHEMA = (
    f"line_id bigint, loaded_at date, as_of_date date, mbs {MONEY}, total {MONEY}"
)
W1, W2, W3, W4, W5, W6 = (str(date.fromordinal(739252 + 7 * week)) for week in range(6))


def series(spark, *totals):
    return create_df(
        spark, TOTALS_SCHEMA, *zip([1] * 6, (W1, W2, W3, W4, W5, W6), totals)
    )


def test_trend_uses_per_series_settings_unless_invalid(spark):
    history = [("2023-01-04", 10), (W1, 20), (W2, 40), (W3, 100)]
    df = create_df(
        spark, TOTALS_SCHEMA, *((fund, *row) for fund in (1, 2) for row in history)
    )
    schema = "fund int, anchor_date date, roll_weeks int, zoom_years int"
    settings_df = create_df(spark, schema, (1, W2, 2, 1), (2, None, 0))
    assert values(trends.compute_configured_trend(df, settings_df, KEYS)) == [
        (1, W1, 20, 10, 10, None),
        (1, W2, 40, 20, 15, 0),
        (1, W3, 100, 60, 40, 60),
        (2, "2023-01-04", 10, None, None, 0),
        (2, W1, 20, 10, 10, 10),
        (2, W2, 40, 20, 15, 30),
        (2, W3, 100, 60, 30, 90),
    ]


def test_combined_trend_forward_fills_gaps_but_not_past_series_end(spark):
    df = create_df(spark, TOTALS_SCHEMA, (1, W1, 10), (1, W3, 30), (2, "2025-01-07", 5))
    assert values(trends.compute_combined_trend(df, KEYS)) == [
        (W1, 1, 0, 10, None, None),
        (W2, 2, 1, 15, 5, 5),
        (W3, 1, 0, 30, 15, 10),
    ]


def test_trend_is_computed_per_category(spark):
    rows = [(1, W1, "a", 5), (3, W2, "a", 99), (2, W2, "a", None), (4, W3, "a", 7)]
    long_df = create_df(
        spark, LONG_SCHEMA, *rows, (5, W1, "A", 1), (6, W1, None, 1), (7, None, "a", 1)
    )
    assert values(
        trends.category_trend(long_df, settings=ChartSettings(date(2025, 1, 2)))
    ) == [
        ("A", W1, 1, None, None, 0),
        ("a", W1, 5, None, None, None),
        ("a", W2, 0, -5, -5, 0),
        ("a", W3, 7, 7, 1, 7),
    ]


def test_category_shares_use_first_total_matched_case_insensitively(spark):
    first_week_rows = [
        (1, W1, "TOTAL", 8),
        (2, W1, "total", 4),
        (3, W1, "a", 2),
        (4, W1, "b", -4),
    ]
    other_rows = [
        (5, W2, "a", 3),
        (6, W3, "total", 0),
        (7, W3, "a", 1),
        (8, "2020-01-14", "a", 1),
    ]
    long_df = create_df(
        spark, LONG_SCHEMA, *first_week_rows, *other_rows, (9, "2020-01-15", "a", None)
    )
    assert values(composition.compute_category_shares(long_df)) == [
        ("2020-01-15", "a", 0, 0),
        (W1, "a", 2, 0.25),
        (W1, "b", -4, -0.5),
        (W2, "a", 3, 0),
        (W3, "a", 1, 0),
    ]


def test_component_changes_and_residual_sum_to_total_change(spark):
    schema = f"as_of_date date, mbs {MONEY}, tips {MONEY}, total {MONEY}"
    df = create_df(spark, schema, (W1, 0, 0, 0), (W2, 10, 10, 20), (W3, 40, 5, 40))
    assert values(
        composition.compute_change_attribution(df, anchor=date(2025, 1, 2))
    ) == [
        ("mbs", W2, W3, 30, 1.5),
        ("residual", W2, W3, -5, -0.25),
        ("tips", W2, W3, -5, -0.25),
    ]


def test_marker_impact_is_null_outside_series_date_range(spark):
    raw_markers = enumerate([" 2025-01-09", W1, W6, "soon"], start=1)
    markers_df = create_df(spark, "marker_id int, marker_date string", *raw_markers)
    assert values(
        charts.marker_impact(series(spark, 10, 30, 70, 150), markers_df, KEYS, days=7)
    ) == [
        (1, 1, "2025-01-09", 30, 20, 40),
        (1, 2, W1, 10, None, 20),
    ]


def test_period_summary_closes_on_last_row_and_compares_to_previous_nonempty_period(
    spark,
):
    df = create_df(
        spark, TOTALS_SCHEMA, (1, W1, 30), (1, W2, 10), (1, "2025-03-05", 50)
    )
    assert values(movements.period_end_summary(df, KEYS, ["month", "year"])) == [
        (1, "month", "2025-01-01", 2, W2, 10, 10, 30, 20, None),
        (1, "month", "2025-03-01", 1, "2025-03-05", 50, 50, 50, 50, 40),
        (1, "year", "2025-01-01", 3, "2025-03-05", 50, 10, 50, 30, None),
    ]


@pytest.mark.parametrize(("last", "expected"), [(18, []), (18.5, [(1, W6, 8.5, 3, 1)])])
def test_change_is_outlier_only_above_five_median_absolute_deviations(
    spark, last, expected
):
    assert (
        values(movements.outlier_weeks(series(spark, 0, 1, 3, 6, 10, last), KEYS))
        == expected
    )


def test_range_presets_include_start_date(spark):
    df = create_df(
        spark,
        TOTALS_SCHEMA,
        (1, "2023-08-30", 1),
        (1, "2025-02-28", 2),
        (1, "2025-08-31", 3),
    )
    assert values(
        periods.explode_range_presets(df, KEYS), "preset", "range_start", "total"
    ) == [
        *(("1Y", "2024-08-31", total) for total in (2, 3)),
        *(("2Y", "2023-08-31", total) for total in (2, 3)),
        *(("6M", "2025-02-28", total) for total in (2, 3)),
        *(("All", "2023-08-30", total) for total in (1, 2, 3)),
    ]


def test_reconcile_long_tolerance_is_inclusive(spark):
    at_tolerance = [
        (1, W1, "Total", 1000),
        (2, W1, "total", 1),
        (3, W1, "a", 2005),
        (4, W1, "b", None),
    ]
    above_tolerance = [(5, W2, "total", 1000), (6, W2, "a", 2005.01), (7, W2, "a", 0)]
    long_df = create_df(
        spark, LONG_SCHEMA, *at_tolerance, *above_tolerance, (8, W3, "a", 1)
    )
    assert values(reconcile.reconcile_long(long_df)) == [
        (W1, 2, 2005, 1000, 1005, "ok"),
        (W2, 1, 2005.01, 1000, 1005.01, "off"),
        (W3, 1, 1, None, None, "no_total"),
    ]


def test_details_roll_up_by_exact_prefix(spark):
    details = [("mbs", 1), ("mbs_1y", 2000), ("mbs_1y", 9)]
    details += [("mbsx", 4), ("MBS", None), ("Total", 8)]
    long_df = create_df(
        spark,
        LONG_SCHEMA,
        *((n, W1, *row) for n, row in enumerate(details)),
        (9, W2, "mbs", 1),
    )
    wide_df = create_df(spark, LOG_SCHEMA, (1, W1, W1, 1000, 0), (2, W1, W1, 0, 0))
    assert values(reconcile.roll_up_details(long_df, wide_df)) == [
        (W1, "mbs", 2, 2001, 1000, False),
        (W1, "unmapped", 2, 4, None, None),
        (W2, "mbs", 1, 1, None, None),
    ]


def test_total_mismatches_are_limited_to_overlapping_date_range(spark):
    totals = [(W1, 1), (W2, None), (W3, 3), (W5, 5)]
    wide_df = create_df(
        spark,
        LOG_SCHEMA,
        *((n, day, day, 0, total) for n, (day, total) in enumerate(totals)),
    )
    long_df = create_df(
        spark,
        LONG_SCHEMA,
        (1, W2, "total"),
        (2, W4, "TOTAL", 4),
        (3, W5, "total", 6),
        (4, W6, "total", 7),
    )
    assert values(reconcile.find_total_mismatches(wide_df, long_df)) == [
        (W3, "wide_only", 3, None),
        (W4, "long_only", None, 4),
        (W5, "differs", 5, 6),
    ]


def test_date_audit_checks_arrival_order_skipping_invalid_dates(spark):
    raw_dates = [W2, "2025-02-30", W1, f" {W1} ", None, W3]
    df = create_df(
        spark, "line_id int, as_of_date string", *reversed(list(enumerate(raw_dates)))
    )
    assert values(audits.audit_dates(df)) == [(6, 2, 1, 1, False)]


def test_non_numeric_cells_are_reported_with_reason(spark):
    rows = [(1, " ", "1e3"), (2, "1,000", ".5")]
    wide_df = create_df(spark, "line_id int, mbs string, total string", *rows)
    long_df = create_df(spark, "line_id int, amount string", (1, "NaN"), (2, " -5 "))
    assert values(audits.find_non_numeric_cells(wide_df, long_df)) == [
        ("long", 1, "amount", "NaN", "not_numeric", 1),
        ("wide", 1, "mbs", " ", "blank", 2),
        ("wide", 2, "mbs", "1,000", "not_numeric", 2),
    ]


def test_categories_with_equal_negative_counts_share_rank(spark):
    amounts = [("a", -1), ("a", -3), ("b", -2), ("b", -2), ("c", -9)]
    amounts += [("c", 0), (None, -1), ("Total", -1)]
    long_df = create_df(
        spark,
        LONG_SCHEMA,
        *((line_id, W1, *row) for line_id, row in enumerate(amounts)),
    )
    assert values(audits.rank_negative_categories(long_df)) == [
        ("a", 2, -3, 1),
        ("b", 2, -2, 1),
        ("c", 1, -9, 3),
    ]


def test_payload_dates_are_compared_with_requested_date(spark):
    body = f"As Of Date,Total\n{W2},1\n2025-01-07,1\n2025-01-09,1\n,1"
    responses = [(1, 1, W2, 200, body)] * 2 + [
        (2, 1, W2, 200, "Total\n1"),
        (3, 1, W2, 500, body),
    ]
    mismatches_df = payloads.find_date_mismatches(
        payloads.parse_responses(create_df(spark, RESPONSES_SCHEMA, *responses))
    )
    assert values(mismatches_df) == [
        (1, 2, W2, "2025-01-07", "earlier"),
        (1, 3, W2, "2025-01-09", "later"),
        (1, 4, W2, None, "invalid"),
    ]


@pytest.fixture
def log(spark):
    """Return a delivery log: W1 is duplicated, revised and partly reverted; W2 arrives once, late."""
    first_week_rows = [
        (1, W2, W1, None, 5),
        (2, W3, W1, None, 5),
        (3, W4, W1, 1, 6),
        (4, W5, W1, 1, 5),
    ]
    return create_df(
        spark,
        LOG_SCHEMA,
        *first_week_rows,
        (5, "2025-01-16", W2, 2, 2),
        (6, W1, None, 0, 0),
    )


def test_discarded_revisions_report_only_latest_delivery(log):
    assert values(revisions.find_discarded_revisions(log)) == [
        (W1, "mbs", None, 1, None, 4)
    ]


def test_duplicate_delivery_does_not_create_new_version(log):
    assert values(revisions.build_version_history(log)) == [
        (W1, 1, 1, None, 5, W2, W4),
        (W1, 2, 3, 1, 6, W4, W5),
        (W1, 3, 4, 1, 5, W5, None),
        (W2, 1, 5, 2, 2, "2025-01-16", None),
    ]


def test_point_in_time_query_excludes_rows_loaded_on_cutoff_date(log):
    snapshots_df = deliveries.get_snapshots_as_of(log, date.fromisoformat(W5))
    assert values(snapshots_df, "as_of_date", "total") == [(W1, 6), (W2, 2)]


def test_delivery_is_overdue_when_lag_exceeds_seven_days(log):
    assert values(deliveries.compute_delivery_lag(log)) == [(2025, 2, 1, 7.5, 8)]


def test_period_is_stale_only_while_all_amounts_are_unchanged(spark):
    dates = (W1, W2, W3, W4, W5, W6)
    mbs = (1, None, None, None, None, 1)
    wide_df = create_df(
        spark, LOG_SCHEMA, *((n, dates[n], dates[n], mbs[n], 9) for n in range(6))
    )
    assert values(deliveries.find_stale_periods(wide_df)) == [(W2, W5, 4, 9)]
