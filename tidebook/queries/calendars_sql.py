"""DuckDB SQL equivalents of the calendar queries."""

from tidebook.queries.dataset_sql import STORE_CTE, explode_date_range

_TODAY = "DATE '2025-12-31'"
_IS_REPORT_DAY = (
    "isodow(day) - 1 = if(report_weekday BETWEEN 0 AND 6, report_weekday, 2)"
)
_BOUNDS = """bounds AS (
    SELECT portfolio_id, min(as_of_date) AS first_date, max(as_of_date) AS last_date,
           count(DISTINCT as_of_date) AS n_dates
    FROM holdings_wide WHERE as_of_date IS NOT NULL GROUP BY portfolio_id)"""

WEEKLY_CALENDAR = f"""
SELECT portfolio_id, day AS as_of_date,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY day)::INT AS week_no
FROM (SELECT *, {explode_date_range("start_date", f"coalesce(end_date, {_TODAY})")} AS day
      FROM portfolios)
WHERE {_IS_REPORT_DAY}"""

FETCH_MANIFEST = f"""
SELECT portfolio_id, day AS requested_date,
       'https://source.example/read?portfolio=' || portfolio_id || '&productCode=30&query=summary'
       || '&startDt=' || day || '&endDt=' || day || '&format=csv' AS url
FROM (SELECT *, {explode_date_range("DATE '2025-01-01'", _TODAY)} AS day FROM portfolios)
WHERE isodow(day) = 3 AND day >= start_date AND (end_date IS NULL OR day <= end_date)"""

HIGH_WATER_MARK = f"WITH {_BOUNDS} SELECT portfolio_id, last_date FROM bounds"

DATE_BOUNDS = f"""WITH {_BOUNDS}
SELECT portfolio_id, first_date, last_date, coalesce(n_dates, 0) AS n_dates,
       if(first_date IS NULL, NULL, greatest(first_date, DATE '2017-06-01')) AS heading_date
FROM portfolios LEFT JOIN bounds USING (portfolio_id)"""

PENDING_WEEKS = f"""WITH {_BOUNDS}
SELECT portfolio_id, day AS requested_date, last_date
FROM (SELECT *, {explode_date_range("last_date + 1", _TODAY)} AS day FROM bounds)
LEFT JOIN portfolios USING (portfolio_id)
WHERE isodow(day) = 3 AND (end_date IS NULL OR day <= end_date)"""

MISSING_WEEKS = f"""WITH {_BOUNDS}, {STORE_CTE},
expected AS (
    SELECT portfolio_id, day
    FROM (SELECT *, {explode_date_range("first_date", "last_date")} AS day FROM bounds)
    LEFT JOIN portfolios USING (portfolio_id) WHERE {_IS_REPORT_DAY}),
missing AS (FROM expected EXCEPT SELECT portfolio_id, as_of_date FROM store)
SELECT portfolio_id, day AS as_of_date,
       day IN (SELECT holiday_date FROM market_holidays) AS is_holiday,
       bool_or(date_trunc('week', store.as_of_date) = date_trunc('week', day)) AS is_moved,
       max(store.as_of_date) FILTER (store.as_of_date < day) AS previous_date
FROM missing JOIN store USING (portfolio_id) GROUP BY portfolio_id, day"""
