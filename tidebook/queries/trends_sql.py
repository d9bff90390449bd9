"""DuckDB SQL equivalents of the trend queries."""

from tidebook.queries.dataset_sql import (
    ENTRIES_CTE,
    MEAN_CHANGE,
    SERIES_CTE,
    TREND_CTE,
    TREND_COLUMNS,
    select_with_baseline,
    explode_date_range,
    select_recent_years,
    select_with_trend,
)

WEEKLY_TREND = (
    f"WITH {TREND_CTE} SELECT portfolio_id, as_of_date, {TREND_COLUMNS} FROM trend"
)

WEEKLY_CHANGE = f"""WITH {TREND_CTE}
SELECT portfolio_id, as_of_date, weekly_change::DOUBLE AS weekly_change FROM trend"""

ROLLING_CHANGE = (
    f"WITH {TREND_CTE} SELECT portfolio_id, as_of_date, rolling_change FROM trend"
)

CHANGE_FROM_FIRST = f"""WITH {SERIES_CTE}
SELECT portfolio_id, as_of_date, total::DOUBLE AS total,
       (series.total - arg_min(series.total, as_of_date) OVER (PARTITION BY portfolio_id))::DOUBLE
           AS change_from_first
FROM series"""

CUMULATIVE_CHANGE = f"""WITH {SERIES_CTE}
SELECT portfolio_id, as_of_date, baseline_date AS anchor_date,
       cumulative_change::DOUBLE AS cumulative_change
FROM ({select_with_baseline("series")}) WHERE as_of_date >= baseline_date"""

CONFIGURED_REPORT = f"""WITH {TREND_CTE},
configured AS (
    SELECT trend.* EXCLUDE (rolling_change), coalesce(anchor_date, DATE '2017-06-01') AS anchor,
           if(roll_weeks BETWEEN 1 AND 1000, roll_weeks, 4) AS n_weeks,
           if(zoom_years BETWEEN 1 AND 1000, zoom_years, 5) AS n_years
    FROM trend LEFT JOIN portfolios USING (portfolio_id)),
rolled AS (
    SELECT *, {MEAN_CHANGE} AS rolling_change FROM ({select_with_baseline("configured", anchor="anchor")})
    WINDOW rolling AS (PARTITION BY portfolio_id ORDER BY as_of_date ROWS n_weeks - 1 PRECEDING))
SELECT portfolio_id, as_of_date, {TREND_COLUMNS}, cumulative_change::DOUBLE AS cumulative_change
FROM ({select_recent_years("rolled", "n_years")})"""

CATEGORY_TREND = f"""WITH {ENTRIES_CTE},
filled AS (SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM entries),
trend AS ({select_with_trend("filled", "portfolio_id, category", "amount")})
SELECT portfolio_id, category, as_of_date, amount::DOUBLE AS amount,
       weekly_change::DOUBLE AS weekly_change, rolling_change,
       cumulative_change::DOUBLE AS cumulative_change
FROM ({select_with_baseline("trend", "portfolio_id, category", "amount")})"""

COMBINED_TREND = f"""WITH {SERIES_CTE},
days AS (
    SELECT portfolio_id, {explode_date_range("min(as_of_date)", "max(as_of_date) + 6")} AS day
    FROM series GROUP BY portfolio_id),
weeks AS (
    SELECT day AS as_of_date, count(*) AS n_portfolios,
           count(*) FILTER (day - series.as_of_date >= 7) AS n_carried, sum(total) AS total
    FROM days ASOF JOIN series ON days.portfolio_id = series.portfolio_id AND day >= as_of_date
    WHERE isodow(day) = 3 GROUP BY day)
SELECT as_of_date, n_portfolios, n_carried, {TREND_COLUMNS} FROM ({select_with_trend("weeks", "true")})"""

ORDERS_WEEKLY_TREND = f"""WITH priced AS (
    SELECT o_orderdate::DATE + ((10 - isodow(o_orderdate)) % 7)::INT AS as_of_date,
           o_orderpriority AS priority,
           coalesce(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(24,2)), 0) AS price
    FROM orders WHERE o_orderdate IS NOT NULL),
weeks AS (
    SELECT as_of_date,
           sum(if(priority = '1-URGENT', price, 0))::DOUBLE AS urgent,
           sum(if(priority = '2-HIGH', price, 0))::DOUBLE AS high,
           sum(if(priority = '3-MEDIUM', price, 0))::DOUBLE AS medium,
           sum(if(priority = '4-NOT SPECIFIED', price, 0))::DOUBLE AS not_specified,
           sum(if(priority = '5-LOW', price, 0))::DOUBLE AS low,
           sum(price) AS total
    FROM priced GROUP BY as_of_date)
SELECT as_of_date, urgent, high, medium, not_specified, low, {TREND_COLUMNS}
FROM ({select_with_trend("weeks", "true")})"""

PERIOD_END_SUMMARY = f"""WITH {SERIES_CTE},
periods AS (
    SELECT portfolio_id, grain, date_trunc(grain, as_of_date)::DATE AS period_start,
           count(*) AS n_rows, max(as_of_date) AS close_date, arg_max(total, as_of_date) AS closing,
           min(total)::DOUBLE AS min_total, max(total)::DOUBLE AS max_total,
           sum(total)::DOUBLE / count(*) AS mean_total
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM series) GROUP BY ALL)
SELECT portfolio_id, grain, period_start, n_rows, close_date, closing::DOUBLE AS close_total,
       min_total, max_total, mean_total,
       (closing - lag(closing) OVER (
           PARTITION BY portfolio_id, grain ORDER BY period_start))::DOUBLE AS net_change
FROM periods"""

OUTLIER_WEEKS = f"""WITH {TREND_CTE},
changes AS (
    SELECT portfolio_id, as_of_date, weekly_change::DECIMAL(30,4) AS change
    FROM trend WHERE weekly_change IS NOT NULL),
centred AS (SELECT *, median(change) OVER (PARTITION BY portfolio_id) AS middle FROM changes),
scaled AS (
    SELECT *, median(abs(change - middle)) OVER (PARTITION BY portfolio_id) AS spread FROM centred)
SELECT portfolio_id, as_of_date, change::DOUBLE AS weekly_change, middle::DOUBLE AS median_change,
       spread::DOUBLE AS median_deviation
FROM scaled WHERE abs(change - middle) > 5 * spread"""

TREND_RUNS = f"""WITH {TREND_CTE},
directed AS (
    SELECT *, ['down', 'flat', 'up'][sign(rolling_change) + 2] AS direction
    FROM trend WHERE weekly_change IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY as_of_date)
              - row_number() OVER (PARTITION BY portfolio_id, direction ORDER BY as_of_date) AS run
    FROM directed)
SELECT portfolio_id, min(as_of_date) AS start_date, max(as_of_date) AS end_date, direction,
       count(*) AS n_rows, sum(weekly_change)::DOUBLE AS net_change
FROM numbered GROUP BY portfolio_id, direction, run"""

LARGEST_MOVES = f"""WITH {ENTRIES_CTE},
known AS (SELECT * FROM entries WHERE lower(category) != 'total' AND amount IS NOT NULL),
moves AS ({select_with_trend("known", "portfolio_id, category", "amount")})
SELECT date_trunc('week', as_of_date)::DATE AS week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY
           abs(moves.weekly_change) DESC, portfolio_id, category, as_of_date)::INT AS rank,
       portfolio_id, category, as_of_date, weekly_change::DOUBLE AS weekly_change
FROM moves WHERE moves.weekly_change != 0 QUALIFY rank <= 10"""
