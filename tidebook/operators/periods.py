"""Reporting calendars, high-water marks, gap detection and date range filters for time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tidebook.columns import DATE, REQUESTED_DATE, Keys
from tidebook.functions.dates import (
    WEDNESDAY,
    week_start,
    weekday_or_default,
    weekly_dates,
    years_before,
)
from tidebook.operators.dedupe import drop_null_dates
from tidebook.operators.shape import typed_date
from tidebook.session import repartition_for_fanout
from tidebook.settings import DEFAULT_CHART_SETTINGS

# Lookback in months for each chart range preset; None means the full history.
RANGE_PRESETS = {"6M": 6, "1Y": 12, "2Y": 24, "All": None}


def date_window(keys: Keys = ()) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date.

    Use it on data with one row per series and date, so that partition size stays bounded.
    """
    return Window.partitionBy(*keys).orderBy(DATE)


def cumulative_window(keys: Keys = ()) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_series_window(keys: Keys = ()) -> WindowSpec:
    """Return a window over the entire series that shares its sort with :func:`date_window`."""
    return date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_run_start(series: DataFrame, value: Column, keys: Keys = ()) -> DataFrame:
    """Add ``start_date``, the first date of the current run of consecutive equal values."""
    has_changed = ~value.eqNullSafe(lag(value).over(date_window(keys)))
    with_change_dates = series.withColumn("start_date", when(has_changed, col(DATE)))
    return with_change_dates.withColumn(
        "start_date", F.max("start_date").over(cumulative_window(keys))
    )


def weekly_calendar(portfolios: DataFrame, today: date, keys: Keys = ()) -> DataFrame:
    """Generate reporting dates per series from ``start_date`` to ``end_date`` (today if null)."""
    end_date = coalesce("end_date", lit(today))
    report_dates = weekly_dates(
        col("start_date"), end_date, weekday_or_default(col("report_weekday"))
    )
    weeks = portfolios.select(*keys, posexplode(report_dates).alias("_index", DATE))
    return weeks.select(*keys, DATE, (col("_index") + 1).alias("week_no"))


def build_weekly_requests(
    series: DataFrame, start: Column | date, end: Column | date, keys: Keys = ()
) -> DataFrame:
    """Build one request per series for each Wednesday from ``start`` to ``end``, inclusive."""
    return series.select(
        *keys, explode(weekly_dates(lit(start), lit(end))).alias(REQUESTED_DATE)
    )


def build_active_requests(
    portfolios: DataFrame, start: date, end: date, keys: Keys = ()
) -> DataFrame:
    """Build weekly requests for a date range, clamped to each series' start and end dates."""
    clamped_start = greatest("start_date", lit(start))
    clamped_end = least("end_date", lit(end))
    return build_weekly_requests(portfolios, clamped_start, clamped_end, keys)


def get_stored_dates(rows: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the distinct non-null dates of each series."""
    return drop_null_dates(rows).select(*keys, DATE).distinct()


def get_high_water_mark(rows: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the latest date per series, from which ingestion resumes. Omit undated series."""
    high_water_marks = (
        drop_null_dates(rows).groupBy(*keys).agg(F.max(DATE).alias("last_date"))
    )
    return high_water_marks.where(col("last_date").isNotNull())


def date_bounds(
    rows: DataFrame, keys: Keys = (), anchor: date = DEFAULT_CHART_SETTINGS.anchor
) -> DataFrame:
    """Return each series' first and last date, date count and cumulative chart heading date."""
    first_date = F.min(DATE)
    return (
        get_stored_dates(rows, keys)
        .groupBy(*keys)
        .agg(
            first_date.alias("first_date"),
            F.max(DATE).alias("last_date"),
            count("*").alias("n_dates"),
            when(first_date < anchor, anchor)
            .otherwise(first_date)
            .alias("heading_date"),
        )
    )


def find_pending_weeks(
    rows: DataFrame, today: date, keys: Keys = (), portfolios: DataFrame | None = None
) -> DataFrame:
    """Return the Wednesdays after each series' high-water mark, through ``today``.

    If ``portfolios`` is provided, each series is also capped at its ``end_date``.
    """
    high_water_marks = repartition_for_fanout(get_high_water_mark(rows, keys), keys)
    end_date = lit(today)
    if portfolios is not None:
        high_water_marks = high_water_marks.join(
            portfolios.select(*keys, "end_date"), list(keys), "left"
        )
        end_date = least(end_date, typed_date(portfolios, "end_date"))
    pending_dates = weekly_dates(date_add("last_date", 1), end_date)
    return high_water_marks.select(
        *keys, explode(pending_dates).alias(REQUESTED_DATE), "last_date"
    )


def find_missing_weeks(
    rows: DataFrame, keys: Keys = (), portfolios: DataFrame | None = None
) -> DataFrame:
    """Return the reporting dates missing between each series' first and last date.

    Reports are due on Wednesdays unless ``portfolios`` specifies a ``report_weekday``. ``is_moved``
    flags a report dated on another day of the same week, as happens around holidays.
    """
    intervals = get_stored_dates(rows, keys).select(
        *keys,
        col(DATE).alias("previous_date"),
        lead(DATE).over(date_window(keys)).alias("_next")
    )
    weekday = lit(WEDNESDAY)
    if portfolios is not None:
        intervals = intervals.join(
            portfolios.select(*keys, "report_weekday"), list(keys), "left"
        )
        weekday = weekday_or_default(col("report_weekday"))
    missing_dates = weekly_dates(
        date_add("previous_date", 1), date_sub("_next", 1), weekday
    )
    adjacent_weeks = [week_start(col(name)) for name in ("previous_date", "_next")]
    is_moved = week_start(col(DATE)).isin(adjacent_weeks)
    missing_weeks = intervals.withColumn(DATE, explode(missing_dates))
    return missing_weeks.select(
        *keys, DATE, is_moved.alias("is_moved"), "previous_date"
    )


def flag_holidays(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, which is true when the row's date matches a ``holiday_date``."""
    holiday_dates = holidays.select("holiday_date").distinct()
    return (
        rows.join(holiday_dates, col(DATE) == col("holiday_date"), "left")
        .withColumn("is_holiday", col("holiday_date").isNotNull())
        .drop("holiday_date")
    )


def is_recent(
    keys: Keys = (), years: Column | int = DEFAULT_CHART_SETTINGS.years
) -> Column:
    """Return whether a row is within ``years`` calendar years of its series' latest date."""
    return col(DATE) >= years_before(F.max(DATE).over(full_series_window(keys)), years)


def is_since_anchor(
    keys: Keys = (), anchor: Column | date = DEFAULT_CHART_SETTINGS.anchor
) -> Column:
    """Return whether a row is on or after ``anchor``, or its series ends before ``anchor``."""
    return (col(DATE) >= anchor) | (F.max(DATE).over(full_series_window(keys)) < anchor)


def filter_trailing_years(
    series: DataFrame,
    keys: Keys = (),
    years: Column | int = DEFAULT_CHART_SETTINGS.years,
) -> DataFrame:
    """Keep the trailing ``years`` of each series, relative to its latest date rather than today."""
    return _filter_windowed(series, is_recent(keys, years))


def filter_since_anchor(
    series: DataFrame, keys: Keys = (), anchor: date = DEFAULT_CHART_SETTINGS.anchor
) -> DataFrame:
    """Keep rows on or after ``anchor``, or the entire series if it ends before that date."""
    return _filter_windowed(series, is_since_anchor(keys, anchor))


def explode_range_presets(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Emit each row once per range preset that includes it, with the preset's ``range_start``."""
    with_bounds = series.withColumns(
        {
            "_first": F.min(DATE).over(full_series_window(keys)),
            "_last": F.max(DATE).over(full_series_window(keys)),
        }
    )
    preset_structs = [
        struct(
            lit(preset).alias("preset"),
            (add_months("_last", -months) if months else col("_first")).alias(
                "range_start"
            ),
        )
        for preset, months in RANGE_PRESETS.items()
    ]
    return (
        with_bounds.select("*", inline(array(*preset_structs)))
        .where(col(DATE) >= col("range_start"))
        .drop("_first", "_last")
    )


def _filter_windowed(rows: DataFrame, condition: Column) -> DataFrame:
    return rows.withColumn("_keep", condition).where("_keep").drop("_keep")
