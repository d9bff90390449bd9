"""DuckDB SQL equivalents of the chart queries."""

from tidebook.queries.dataset import COMPONENTS
from tidebook.queries.dataset_sql import (
    COMPONENT_SUM_EXPR,
    AMOUNTS_AS_DOUBLE,
    MERGED_ENTRIES_CTE,
    RECENT_CTE,
    SERIES_CTE,
    TYPED_WIDE_CTE,
    ZERO_FILLED_AMOUNTS,
    select_with_baseline,
    try_cast_date,
    select_first_per_key,
    unpivot_columns,
    select_recent_years,
    select_with_trend,
)

_LEVELS = f"levels AS ({unpivot_columns('recent', COMPONENTS)})"
_MARKERS = f"""markers AS (
    SELECT marker_id, {try_cast_date("marker_date")} AS marker_date, label FROM chart_markers)"""


def _share(numerator: str, denominator: str = "total") -> str:
    return f"coalesce(nullif({numerator}, 0)::DOUBLE / nullif({denominator}, 0)::DOUBLE, 0)"


REPORT_TABLES = f"""WITH {TYPED_WIDE_CTE},
series AS (SELECT portfolio_id, as_of_date, {ZERO_FILLED_AMOUNTS} FROM ({select_first_per_key("typed_wide")})),
trend AS ({select_with_trend("series")}), recent AS ({select_recent_years("series")}), {_LEVELS}
SELECT portfolio_id, 'weekly_trend' AS report, 'weekly_change' AS series, as_of_date,
       weekly_change::DOUBLE AS value FROM trend
UNION ALL SELECT portfolio_id, 'weekly_trend', 'rolling_change', as_of_date, rolling_change
FROM trend
UNION ALL SELECT portfolio_id, 'cumulative_change', 'cumulative_change', as_of_date,
       cumulative_change FROM ({select_with_baseline("series")}) WHERE as_of_date >= baseline_date
UNION ALL SELECT portfolio_id, 'composition_levels', category, as_of_date, amount FROM levels
UNION ALL SELECT portfolio_id, 'composition_shares', category, as_of_date, {_share("amount")}
FROM levels
UNION ALL SELECT portfolio_id, 'total_recent', 'total', as_of_date, total FROM recent"""

CHART_ANNOTATIONS = f"""SELECT portfolio_id, report, series,
    list_position(['weekly_trend', 'cumulative_change', 'composition_levels', 'composition_shares',
                   'total_recent'], report) AS chart_no,
    CASE series WHEN 'weekly_change' THEN 'Weekly Δ (WoW)'
         WHEN 'rolling_change' THEN 'Rolling 4-week'
         WHEN 'cumulative_change' THEN 'Cumulative Δ'
         ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(series, '_')], ' ')
    END AS label, first_date, last_date,
    CASE WHEN chart_no = 2 THEN first_date
         WHEN chart_no IN (1, 5) AND DATE '2017-06-01' BETWEEN first_date AND last_date
         THEN DATE '2017-06-01' END AS marker_date,
    CASE WHEN chart_no = 2 THEN 'Anchor: ' || first_date
         WHEN marker_date IS NOT NULL THEN 'QT start' END AS marker_label
FROM (SELECT portfolio_id, report, series, min(as_of_date) AS first_date,
             max(as_of_date) AS last_date
      FROM ({REPORT_TABLES}) GROUP BY ALL)"""

COMPOSITION_LEVELS = f"""WITH {RECENT_CTE}, {_LEVELS}
SELECT portfolio_id, as_of_date, category,
       array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(category, '_')], ' ') AS label,
       amount::DOUBLE AS amount
FROM levels"""

COMPOSITION_SHARES = f"""WITH {RECENT_CTE}, {_LEVELS}
SELECT portfolio_id, as_of_date, category, {_share("amount")} AS share FROM levels"""

STACKED_BANDS = f"""WITH {RECENT_CTE}, {_LEVELS},
stacked AS (
    SELECT *, list_position({list(COMPONENTS)}, category) AS position,
           sum(amount) OVER (PARTITION BY portfolio_id, as_of_date ORDER BY position) AS edge
    FROM levels)
SELECT portfolio_id, as_of_date, position, category,
       (edge - amount)::DOUBLE AS level_lower, edge::DOUBLE AS level_upper,
       {_share("edge - amount")} AS share_lower, {_share("edge")} AS share_upper
FROM stacked"""

CATEGORY_SHARES = f"""WITH {MERGED_ENTRIES_CTE},
totalled AS (
    SELECT *, max(amount) FILTER (category = 'total')
              OVER (PARTITION BY portfolio_id, as_of_date) AS total
    FROM ({select_recent_years("entries")}))
SELECT portfolio_id, as_of_date, category, coalesce(amount, 0)::DOUBLE AS amount,
       {_share("totalled.amount")} AS share
FROM totalled WHERE category != 'total'"""

CHANGE_ATTRIBUTION = f"""WITH {SERIES_CTE},
since AS (
    SELECT *, total - {COMPONENT_SUM_EXPR} AS residual
    FROM ({select_with_baseline("series")}) WHERE as_of_date >= baseline_date),
ends AS (
    SELECT portfolio_id, category, min(as_of_date) AS anchor_date, max(as_of_date) AS last_date,
           arg_max(amount, as_of_date) - arg_min(amount, as_of_date) AS moved,
           arg_max(cumulative_change, as_of_date) AS total_moved
    FROM ({unpivot_columns("since", (*COMPONENTS, "residual"))}) GROUP BY ALL)
SELECT portfolio_id, category, anchor_date, last_date, moved::DOUBLE AS change,
       {_share("moved", "total_moved")} AS contribution
FROM ends"""

TOTAL_RECENT = f"WITH {RECENT_CTE} SELECT portfolio_id, as_of_date, total::DOUBLE AS total FROM recent"

TRAILING_YEARS = f"WITH {RECENT_CTE} SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE} FROM recent"

SINCE_ANCHOR = f"""WITH {SERIES_CTE}
SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE}
FROM ({select_with_baseline("series")}) WHERE as_of_date >= baseline_date"""

RANGE_PRESETS = f"""WITH {SERIES_CTE},
views AS (
    SELECT portfolio_id, unnest(['6M', '1Y', '2Y', 'All']) AS preset,
           unnest([max(as_of_date) - INTERVAL 6 MONTH, max(as_of_date) - INTERVAL 1 YEAR,
                   max(as_of_date) - INTERVAL 2 YEAR, min(as_of_date)])::DATE AS range_start
    FROM series GROUP BY portfolio_id)
SELECT portfolio_id, preset, as_of_date, range_start, total::DOUBLE AS total
FROM series JOIN views USING (portfolio_id) WHERE as_of_date >= range_start"""

ANCHOR_MARKER = f"""WITH {RECENT_CTE}, {_MARKERS},
spans AS (
    SELECT portfolio_id, 'weekly_trend' AS chart,
           min(as_of_date) AS opens, max(as_of_date) AS closes
    FROM series GROUP BY portfolio_id
    UNION ALL SELECT portfolio_id, 'total_recent', min(as_of_date), max(as_of_date)
    FROM recent GROUP BY portfolio_id)
SELECT portfolio_id, chart, marker_id, marker_date, label
FROM spans JOIN markers ON marker_date BETWEEN opens AND closes"""

MARKER_IMPACT = f"""WITH {SERIES_CTE}, {_MARKERS},
spans AS (
    SELECT portfolio_id, min(as_of_date) AS opens, max(as_of_date) AS closes
    FROM series GROUP BY portfolio_id),
levels AS (
    SELECT portfolio_id, marker_id, marker_date,
           arg_max(total, as_of_date) FILTER (as_of_date <= marker_date - 91) AS earlier,
           arg_max(total, as_of_date) FILTER (as_of_date <= marker_date) AS marked,
           arg_max(total, as_of_date)
               FILTER (as_of_date <= marker_date + 91 AND marker_date + 91 <= closes) AS later
    FROM spans JOIN markers ON marker_date BETWEEN opens AND closes JOIN series USING (portfolio_id)
    GROUP BY portfolio_id, marker_id, marker_date)
SELECT portfolio_id, marker_id, marker_date, marked::DOUBLE AS total_at_marker,
       (marked - earlier)::DOUBLE AS change_before, (later - marked)::DOUBLE AS change_after
FROM levels"""
