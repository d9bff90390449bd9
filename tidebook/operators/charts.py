"""Datasets for the dashboard's five charts and their date markers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tidebook.columns import DATE, TOTAL, Keys, column, component_columns
from tidebook.functions.amounts import safe_divide
from tidebook.functions.names import label, to_literal_array
from tidebook.operators.joins import join_days_within
from tidebook.operators.periods import date_window, is_recent, get_stored_dates
from tidebook.operators.shape import typed_date
from tidebook.operators.trends import (
    change_since_baseline,
    rolling_change,
    weekly_change,
)
from tidebook.settings import DEFAULT_CHART_SETTINGS, ChartSettings

QUARTER_DAYS = 91

# The charts in page order.
REPORTS = (
    "weekly_trend",
    "cumulative_change",
    "composition_levels",
    "composition_shares",
    "total_recent",
)


def build_chart_points(
    series: DataFrame, keys: Keys = (), settings: ChartSettings = DEFAULT_CHART_SETTINGS
) -> DataFrame:
    """Build all five charts as rows of ``report``, ``series``, date and ``value``, in one pass."""
    components = component_columns(series, keys)
    changes = {
        "_weekly": weekly_change(keys),
        "_rolling": rolling_change(keys, settings.window),
        "_cumulative": change_since_baseline(keys, settings.anchor),
    }
    levels = {name: column(name) for name in (*components, TOTAL)}
    metrics = {name: value.cast("double") for name, value in (changes | levels).items()}
    metrics_df = series.withColumns(
        {**metrics, "_recent": is_recent(keys, settings.years)}
    )

    always = lit(True)
    recent = col("_recent")
    total = col(TOTAL)
    cumulative = col("_cumulative")
    points = [
        _point_struct("weekly_trend", "weekly_change", col("_weekly"), always),
        _point_struct("weekly_trend", "rolling_change", col("_rolling"), always),
        _point_struct(
            "cumulative_change", "cumulative_change", cumulative, cumulative.isNotNull()
        ),
        *(
            _point_struct("composition_levels", name, column(name), recent)
            for name in components
        ),
        *(
            _point_struct(
                "composition_shares", name, safe_divide(column(name), total), recent
            )
            for name in components
        ),
        _point_struct("total_recent", TOTAL, total, recent),
    ]
    return (
        metrics_df.select(*keys, DATE, inline(array(*points)))
        .where("shown")
        .select(*keys, "report", "series", DATE, "value")
    )


def build_chart_annotations(
    points_df: DataFrame,
    amount_names: Sequence[str],
    keys: Keys = (),
    settings: ChartSettings = DEFAULT_CHART_SETTINGS,
) -> DataFrame:
    """Return the page, label, date range and marker for each line of :func:`build_chart_points`.

    The cumulative chart marks its baseline. The trend and total charts mark the anchor date if it
    falls within their date range.
    """
    labels = {name: label(name) for name in amount_names} | {
        "weekly_change": "Weekly Δ (WoW)",
        "rolling_change": f"Rolling {settings.window}-week",
        "cumulative_change": "Cumulative Δ",
    }
    label_map = map_from_arrays(
        to_literal_array(list(labels)), to_literal_array(list(labels.values()))
    )
    report = col("report")
    first_date = col("first_date")
    last_date = col("last_date")
    has_baseline = report == "cumulative_change"
    anchor = lit(settings.anchor)
    has_anchor = report.isin("weekly_trend", "total_recent") & anchor.between(
        first_date, last_date
    )
    baseline_label = concat(lit("Anchor: "), first_date.cast("string"))
    ranges_df = points_df.groupBy(*keys, "report", "series").agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    return ranges_df.select(
        *keys,
        report,
        "series",
        array_position(to_literal_array(REPORTS), report).cast("int").alias("chart_no"),
        label_map[col("series")].alias("label"),
        first_date,
        last_date,
        when(has_baseline, first_date).when(has_anchor, anchor).alias("marker_date"),
        when(has_baseline, baseline_label)
        .when(has_anchor, "QT start")
        .alias("marker_label"),
    )


def get_visible_markers(
    df: DataFrame,
    markers_df: DataFrame,
    keys: Keys = (),
    years: int = DEFAULT_CHART_SETTINGS.years,
) -> DataFrame:
    """Return the markers within the date ranges of each series' full and recent charts."""
    bounds_df = (
        get_stored_dates(df, keys)
        .withColumn("_recent", is_recent(keys, years))
        .groupBy(*keys)
        .agg(
            F.min(DATE).alias("weekly_trend"),
            F.min(when(col("_recent"), col(DATE))).alias("total_recent"),
            F.max(DATE).alias("_last"),
        )
    )
    ranges_df = bounds_df.unpivot(
        [*keys, "_last"], ["weekly_trend", "total_recent"], "chart", "_first"
    )
    visible_df = join_days_within(
        ranges_df, _coerce_markers(markers_df), "_first", "_last", "marker_date", 365
    )
    return visible_df.select(*keys, "chart", "marker_id", "marker_date", "label")


def marker_impact(
    series: DataFrame, markers_df: DataFrame, keys: Keys = (), days: int = QUARTER_DAYS
) -> DataFrame:
    """Compute the change in total over ``days`` before and after each marker in a series' range.

    Totals are forward-filled until the next row. A change is null if its period extends beyond the
    series.
    """
    day_before_next = date_sub(lead(DATE).over(date_window(keys)), 1)
    ranges_df = series.select(
        *keys, DATE, TOTAL, coalesce(day_before_next, DATE).alias("_until")
    )
    lookup_dates_df = (
        _coerce_markers(markers_df)
        .select(
            "marker_id", "marker_date", explode(lit([-days, 0, days])).alias("_offset")
        )
        .withColumn("_day", date_add("marker_date", "_offset"))
    )
    total_before, total_at_marker, total_after = (
        F.max(when(col("_offset") == offset, col(TOTAL))) for offset in (-days, 0, days)
    )
    return (
        join_days_within(ranges_df, lookup_dates_df, DATE, "_until", "_day", 28)
        .groupBy(*keys, "marker_id", "marker_date")
        .agg(
            total_at_marker.alias("total_at_marker"),
            (total_at_marker - total_before).alias("change_before"),
            (total_after - total_at_marker).alias("change_after"),
        )
        .where(col("total_at_marker").isNotNull())
    )


def _point_struct(
    report: str, series_name: str, value: Column, is_visible: Column
) -> Column:
    return struct(
        lit(report).alias("report"),
        lit(series_name).alias("series"),
        value.alias("value"),
        is_visible.alias("shown"),
    )


def _coerce_markers(markers_df: DataFrame) -> DataFrame:
    """Parse manually entered marker dates. Invalid dates become null and never match in a join."""
    return markers_df.withColumn("marker_date", typed_date(markers_df, "marker_date"))
