"""Test calendars, trends and charts for a single unkeyed series against hand-computed values."""

from datetime import date

import pytest

from tests.builders import MONEY, create_df, values
from tidebook.operators import charts, composition, movements, periods, trends
from tidebook.settings import ChartSettings

WIDE_SCHEMA = (
    f"as_of_date date, mbs {MONEY}, tips {MONEY}, other_assets {MONEY}, total {MONEY}"
)


@pytest.fixture(scope="module")
def series(spark):
    return create_df(
        spark,
        WIDE_SCHEMA,
        ("2017-06-28", 640, 320, 120, 1080),
        ("2017-05-24", 600, 300, 100, 1000),
        ("2017-06-07", 620, 310, 110, 1040),
        ("2017-05-31", 610, 300, 100, 1010),
        ("2017-07-05", 630, 320, 120, 1070),
        ("2017-06-14", 600, 310, 110, 1020),
    )


def collect_values_by_date(df, column):
    return [value for _, value in values(df, "as_of_date", column)]


def test_weekly_change_uses_previous_row_across_date_gaps(series):
    trend_df = trends.weekly_trend(series)
    assert collect_values_by_date(trend_df, "weekly_change") == [
        None,
        10,
        30,
        -20,
        60,
        -10,
    ]
    assert collect_values_by_date(trend_df, "rolling_change") == [
        None,
        10,
        20,
        20 / 3,
        20,
        15,
    ]


def test_rolling_window_is_configurable(series):
    trend_df = trends.weekly_trend(series, window=2)
    assert collect_values_by_date(trend_df, "rolling_change") == [
        None,
        10,
        20,
        5,
        20,
        25,
    ]


def test_cumulative_change_starts_at_first_row_on_or_after_anchor(series):
    change_df = trends.cumulative_change(series)
    assert collect_values_by_date(change_df, "cumulative_change") == [0, -20, 40, 30]
    assert set(collect_values_by_date(change_df, "anchor_date")) == {"2017-06-07"}


def test_cumulative_change_falls_back_to_first_row_when_series_ends_before_anchor(
    series,
):
    change_df = trends.cumulative_change(series, anchor=date(2030, 1, 1))
    assert collect_values_by_date(change_df, "cumulative_change") == [
        0,
        10,
        40,
        20,
        80,
        70,
    ]


def test_components_stack_in_column_order(series):
    first_day_df = composition.stacked_bands(series).where("as_of_date = '2017-05-24'")
    bound_cols = ("level_lower", "level_upper", "share_upper")
    assert values(first_day_df, "position", "category", *bound_cols) == [
        (1, "mbs", 0, 600, 0.6),
        (2, "tips", 600, 900, 0.9),
        (3, "other_assets", 900, 1000, 1),
    ]


@pytest.mark.parametrize(
    "chart",
    [
        composition.composition_levels,
        composition.composition_shares,
        composition.stacked_bands,
    ],
)
def test_composition_without_components_is_empty_and_preserves_columns(series, chart):
    result_df = chart(series.select("as_of_date", "total"))
    assert result_df.isEmpty()
    assert result_df.columns == chart(series).columns


@pytest.mark.parametrize(
    "operator",
    [
        trends.weekly_trend,
        trends.cumulative_change,
        composition.compute_change_attribution,
        charts.build_chart_points,
        movements.period_end_summary,
        periods.get_high_water_mark,
        periods.find_missing_weeks,
        periods.explode_range_presets,
    ],
)
def test_empty_series_returns_empty_result(spark, operator):
    assert values(operator(create_df(spark, WIDE_SCHEMA))) == []


def test_chart_settings_apply_to_all_charts(spark):
    dates = ("2020-01-01", "2022-01-05", "2022-06-01")
    series = create_df(
        spark, WIDE_SCHEMA, *((day, 1, 1, 1, 2**i) for i, day in enumerate(dates))
    )
    points_df = charts.build_chart_points(
        series, settings=ChartSettings(date(2022, 1, 1), 1, 1)
    )
    assert collect_values_by_date(
        points_df.where("series = 'rolling_change'"), "value"
    ) == [None, 1, 2]
    assert collect_values_by_date(
        points_df.where("series = 'cumulative_change'"), "value"
    ) == [0, 2]
    assert collect_values_by_date(
        points_df.where("report = 'total_recent'"), "value"
    ) == [2, 4]


def test_markers_are_filtered_to_inclusive_series_date_range(spark, series):
    dates = [
        "2017-05-23",
        "2017-05-24",
        " 2017-06-01",
        "2017-07-05",
        "2017-07-06",
        "June",
        None,
    ]
    markers_df = create_df(
        spark, "marker_id int, marker_date string, label string", *enumerate(dates)
    )
    visible_df = charts.get_visible_markers(series, markers_df).where(
        "chart = 'weekly_trend'"
    )
    assert values(visible_df, "marker_id") == [(1,), (2,), (3,)]


def test_largest_moves_breaks_ties_by_category_then_date(spark):
    long_df = create_df(
        spark,
        f"line_id int, category string, as_of_date date, amount {MONEY}",
        (1, "a", "2025-01-06", 0),
        (2, "a", "2025-01-07", 5),
        (3, "B", "2025-01-06", 0),
        (4, "B", "2025-01-09", -5),
        (5, "B", "2025-01-12", 0),
    )
    assert values(movements.largest_moves(long_df, top=2)) == [
        ("2025-01-06", 1, "B", "2025-01-09", -5),
        ("2025-01-06", 2, "B", "2025-01-12", 5),
    ]


def test_trailing_years_from_leap_day_start_on_feb_28(spark):
    df = create_df(
        spark, "as_of_date date", ("2019-02-27",), ("2019-02-28",), ("2024-02-29",)
    )
    assert values(periods.filter_trailing_years(df)) == [
        ("2019-02-28",),
        ("2024-02-29",),
    ]


def test_finds_missing_week(series):
    assert values(periods.find_missing_weeks(series)) == [
        ("2017-06-21", False, "2017-06-14")
    ]


@pytest.mark.parametrize(
    ("last", "today", "expected"),
    [
        ("2025-01-01", date(2025, 1, 15), [("2025-01-08",), ("2025-01-15",)]),
        ("2025-01-01", date(2025, 1, 7), []),
        ("2025-01-07", date(2025, 1, 8), [("2025-01-08",)]),
        ("2025-02-05", date(2025, 1, 8), []),
    ],
)
def test_finds_pending_weeks_after_last_date_through_today(
    spark, last, today, expected
):
    pending_df = periods.find_pending_weeks(
        create_df(spark, "as_of_date date", (last,)), today
    )
    assert values(pending_df, "requested_date") == expected


def test_weekly_calendar_uses_per_series_date_range_and_weekday(spark):
    portfolios_df = create_df(
        spark,
        "fund int, start_date date, end_date date, report_weekday int",
        (1, "2025-01-01", None, None),
        (2, "2025-01-02", "2025-01-07", 2),
        (3, "2025-01-01", "2025-01-13", 0),
    )
    assert values(
        periods.weekly_calendar(portfolios_df, date(2025, 1, 8), ["fund"])
    ) == [
        (1, "2025-01-01", 1),
        (1, "2025-01-08", 2),
        (3, "2025-01-06", 1),
        (3, "2025-01-13", 2),
    ]
